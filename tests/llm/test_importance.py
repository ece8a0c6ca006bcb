"""Tests for importance resampling against a reference that builds and hashes each n-gram separately."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone.llm import queries
from calltone.llm.importance import measure_divergence, resample_by_importance
from calltone.llm.word_payloads import hash_ngrams
from tests.llm.samples import (
    assert_query_matches_sql,
    make_documents_df,
    make_random_text,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def checksums(text, max_words):
    words = tokenize(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def reference_importance(rows, targets, fraction, max_words, buckets, min_words):
    def count_buckets(texts):
        return Counter(
            value % buckets for text in texts for value in checksums(text, max_words)
        )

    corpus_counts = count_buckets(text for _, text in rows)
    target_counts = count_buckets(targets)
    results = {}
    for doc_id, text in rows:
        doc_counts = count_buckets([text])
        ratios = {
            b: (target_counts[b] + 1)
            * (corpus_counts.total() + buckets)
            / ((corpus_counts[b] + 1) * (target_counts.total() + buckets))
            for b in doc_counts
        }
        weight = sum(
            math.floor(1000 * math.log(ratios[b])) for b in doc_counts.elements()
        ) // max(doc_counts.total(), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        results[doc_id] = [
            doc_counts.total(),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        ]
    eligible = sorted(
        {(-results[d][2], d) for d, text in rows if len(tokenize(text)) >= min_words}
    )
    ranks = {
        d: rank
        for rank, (_, d) in enumerate(
            eligible[: int(fraction * len(eligible))], start=1
        )
    }
    return sorted((doc_id, *results[doc_id], ranks.get(doc_id)) for doc_id, _ in rows)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text("aAbW0 \n.é\x85\xa0İ😀\0")), st.integers(1, 4))
def test_ngram_hashes_match_reference_checksums(texts, max_words):
    hashes, ngram_counts, word_counts = hash_ngrams(
        pa.array(texts, pa.string()), max_words
    )
    expected = [checksums(text, max_words) for text in texts]
    assert hashes.tolist() == [value for doc_hashes in expected for value in doc_hashes]
    assert ngram_counts.tolist() == list(map(len, expected))
    assert word_counts.tolist() == [len(tokenize(text)) for text in texts]


def test_ngram_hashing_handles_words_of_any_length():
    texts = ["w0 " + "é" * 1_500_000 + " W0 " + "x" * 129, "x" * 129 + "-" + "x" * 128]
    assert hash_ngrams(pa.array(texts), 3)[0].tolist() == [
        v for text in texts for v in checksums(text, 3)
    ]


@pytest.mark.parametrize(
    "max_words, buckets, share", [(1, 1, 0.5), (3, 499, 0.25), (2, 2**16, 1.0)]
)
def test_resampling_matches_reference(spark, max_words, buckets, share):
    rows = [(doc_id, make_random_text(doc_id, doc_id % 9, 30)) for doc_id in range(900)]
    rows += [
        (900, None),
        (901, "?!"),
        (902, make_random_text(1, 200_000, 50)),
        rows[8],
        rows[8],
    ]
    targets = [make_random_text(seed, 40, 10) for seed in range(20)] + [None]
    target_df = spark.createDataFrame([(text,) for text in targets], "text string")
    resampled_df = resample_by_importance(
        make_documents_df(spark, rows),
        target_df,
        share,
        7,
        max_words,
        buckets,
        min_words=4,
    )
    expected = reference_importance(
        rows, targets, share, max_words, buckets, min_words=4
    )
    assert sorted(resampled_df.drop("text").collect()) == expected
    score_counts = Counter(row[3] for row in set(expected) if row[4])
    assert score_counts.most_common(1)[0][1] > 1, "the case should have ties"


def test_documents_similar_to_target_are_sampled_more_often(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 50, 20 if doc_id < 100 else 5000))
        for doc_id in range(1000)
    ]
    target_df = make_documents_df(
        spark, [(seed, make_random_text(seed, 2000, 20)) for seed in range(50)]
    )
    sampled_rows = (
        resample_by_importance(make_documents_df(spark, rows), target_df)
        .filter("rank IS NOT NULL")
        .collect()
    )
    assert (
        len(sampled_rows) == 100 and sum(row.doc_id < 100 for row in sampled_rows) >= 70
    )


def test_kl_divergence_matches_reference_and_decreases_after_resampling(spark):
    def compute_distribution(texts):
        counts = Counter(value % 997 for text in texts for value in checksums(text, 2))
        return [(counts[bucket] + 1) / (counts.total() + 997) for bucket in range(997)]

    rows = [
        (0, None),
        *((n, make_random_text(n, 50, 10 if n < 50 else 5000)) for n in range(1, 500)),
    ]
    targets = [(seed, make_random_text(seed, 500, 10)) for seed in range(20)]
    resampled_df = resample_by_importance(
        make_documents_df(spark, rows), make_documents_df(spark, targets), buckets=997
    )
    target_dist = compute_distribution(text for _, text in targets)
    result = resampled_df.collect()
    distributions = compute_distribution(
        row.text for row in result
    ), compute_distribution(row.text for row in result if row.rank)
    divergence = measure_divergence(
        resampled_df, make_documents_df(spark, targets), buckets=997
    )
    assert divergence == pytest.approx(
        [
            sum(p * math.log(p / q) for p, q in zip(target_dist, dist))
            for dist in distributions
        ]
    )
    assert divergence.drawn < divergence.corpus / 2
    assert measure_divergence(resampled_df.limit(0), resampled_df.limit(0)) == (0, 0)


def test_handles_null_ids_column_name_collisions_and_empty_tables(spark):
    rows = [(None, make_random_text(seed, 30), "x", "y") for seed in range(4)]
    documents_df = make_documents_df(spark, rows, ", features string, rank string")
    result = resample_by_importance(
        documents_df, documents_df.limit(0), share=0.5
    ).collect()
    assert sorted(row.rank or 0 for row in result) == [0, 0, 1, 2]
    assert len({row.score - row.weight for row in result}) == 4 and {
        row.features for row in result
    } == {"x"}
    assert resample_by_importance(documents_df.limit(0), documents_df).collect() == []


def test_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.importance_resampling, spark, archive)
