"""Tests for the Bloom filter, standalone and as a prefilter for the benchmark item search."""

import numpy as np
import pyarrow as pa
import pytest

from calltone.llm import bloom
from calltone.llm.decontamination import flag_contamination
from calltone.operators import balance
from tests.llm.samples import make_documents_df, make_random_text

MEMBERS, STRANGERS = np.random.default_rng(3).integers(-(2**63), 2**63, (2, 20_000))


def make_bloom_filter(spark, hashes):
    return bloom.build_filter(spark.createDataFrame(pa.table({"hash": hashes})), "hash")


@pytest.mark.parametrize(
    ("max_words", "passing"), [(2**21, 0.001), (2**12, 0.02), (1, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_words, passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    bloom_filter = make_bloom_filter(spark, MEMBERS)
    assert len(bloom_filter) <= max_words
    assert bloom.might_contain(bloom_filter, MEMBERS).all()
    assert bloom.might_contain(bloom_filter, STRANGERS).mean() <= passing


def test_empty_filter_matches_nothing(spark):
    assert not bloom.might_contain(make_bloom_filter(spark, MEMBERS[:0]), MEMBERS).any()


@pytest.mark.parametrize("max_words", [2**21, 1])
def test_finds_all_items_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch, configure, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    monkeypatch.setattr(balance, "MAX_LOOKUP_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [(item_id, make_random_text(item_id, 3 + item_id)) for item_id in range(40)]
    # A third of the documents are duplicates containing item 7, and another third are clean.
    expected_item_ids = {
        doc_id: [[7], [doc_id // 3], []][doc_id % 3] for doc_id in range(120)
    }
    texts = {
        doc_id: " ".join(
            [
                make_random_text(100, 50),
                *(items[i][1] for i in item_ids),
                make_random_text(101, 50),
            ]
        )
        for doc_id, item_ids in expected_item_ids.items()
    }
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    flagged_df = flag_contamination(
        make_documents_df(spark, list(texts.items())), benchmark_df
    )
    assert dict(flagged_df.select("doc_id", "item_ids").collect()) == expected_item_ids
