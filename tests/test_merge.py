"""Tests for merging lexicon and classifier scores and backfilling missing classifier scores."""

import math
from collections import Counter

import pytest

from calltone import schemas
from calltone.jobs.merging import backfill_classifier_scores, read_backfilled_scores
from calltone.operators import merge
from calltone.sources.tables import InputError
from tests.builders import make_assets, make_block, append_parquet_file, make_df, values


def make_merge_inputs(spark, lexicon_rows, classifier_rows):
    return (
        make_df(spark, schemas.LEXICON_SCORED, lexicon_rows),
        make_df(spark, schemas.CLASSIFIER_SCORED, classifier_rows),
    )


def make_speaker_blocks(*speakers):
    return [make_block(speaker=speaker) for speaker in speakers]


def test_merge_is_null_safe_and_fans_out_duplicate_keys(spark):
    input_dfs = make_merge_inputs(
        spark,
        make_speaker_blocks("a", "a", None, "b"),
        make_speaker_blocks("a", "a", "a", None, "c"),
    )
    assert Counter(values(merge.merge_scores(*input_dfs), "speaker")) == {
        ("a",): 6,
        (None,): 1,
    }
    assert merge.reconcile(*input_dfs).first()[5:] == (4, 5, 1, 1, 2, 7)


def test_similar_join_keys_do_not_collide(spark):
    key_values = [
        None,
        "",
        " ",
        "a",
        "A",
        "a:",
        ":a",
        ":",
        "\\",
        "-1",
        "0:",
        "1:a",
        "null",
    ]
    blocks = [
        make_block(speaker=speaker, speaker_role=role)
        for speaker in key_values
        for role in key_values
    ]
    assert merge.merge_scores(*make_merge_inputs(spark, blocks, blocks)).count() == len(
        blocks
    )


def test_hot_key_produces_all_matching_pairs(spark):
    input_dfs = make_merge_inputs(
        spark,
        make_speaker_blocks(*"a" * 150, "b"),
        make_speaker_blocks(*"a" * 200, "b"),
    )
    counts_df = merge.merge_scores(*input_dfs).groupBy("speaker").count()
    assert dict(counts_df.collect()) == {"a": 30_000, "b": 1}


def test_deduplicating_merge_prefers_valid_values_regardless_of_order(spark):
    duplicates = [
        make_block(
            sentiment_vader=math.nan,
            finbert_sentiment="POSITIVE",
            finbert_confidence=0.99,
        ),
        make_block(
            sentiment_vader=0.3, finbert_sentiment="negative", finbert_confidence=0.8
        ),
        make_block(
            sentiment_vader=None,
            finbert_sentiment="positive",
            finbert_confidence=math.nan,
        ),
    ]
    for rows in (duplicates, duplicates[::-1] * 2):
        merged_df = merge.merge_scores_once(*make_merge_inputs(spark, rows, rows))
        assert [row[-3:] for row in merged_df.collect()] == [(0.3, "negative", 0.8)]


def test_backfill_appends_each_missing_row_once(spark, tmp_path):
    source = append_parquet_file(
        tmp_path / "lexicon",
        schemas.LEXICON_SCORED,
        make_speaker_blocks(None, "new", "new"),
    )
    target = append_parquet_file(
        tmp_path / "labels", schemas.CLASSIFIER_SCORED, make_speaker_blocks(None)
    )
    original_bytes = (tmp_path / "labels/delivery-0.parquet").read_bytes()
    model = make_assets(spark).model

    assert [
        backfill_classifier_scores(spark, source, target, model) for _ in range(2)
    ] == [2, 0]
    rows = values(read_backfilled_scores(spark, target), "speaker", "appended")
    assert Counter(rows) == {(None, False): 1, ("new", True): 2}
    assert (tmp_path / "labels/delivery-0.parquet").read_bytes() == original_bytes
    with pytest.raises(InputError, match="plain folder"):
        backfill_classifier_scores(spark, source, f"{target}/delivery-0.parquet", model)
