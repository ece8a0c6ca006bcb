"""Tests for word shingle fingerprinting and duplicate fingerprint detection."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone.llm import repeats
from calltone.llm.hashing import Words
from calltone.sources.scratch import Workspace
from tests.llm.samples import make_documents_df, words_of

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*"ab é\0\n\xa0\x1c", "x" * 8])).map("".join)
)


@settings(deadline=None)
@given(TEXTS.filter(len), st.integers(1, 4))
def test_fingerprints_are_equal_iff_shingles_are_equal(texts, width):
    fingerprints, sizes = Words.of(pa.array(texts, pa.string())).shingle_sets(
        width, keep_short=True
    )
    shingle_sets = [
        dict.fromkeys(
            tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))
        )
        for w in map(words_of, texts)
    ]
    shingles = [shingle for shingle_set in shingle_sets for shingle in shingle_set]
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert (
        len(set(zip(shingles, fingerprints)))
        == len(set(shingles))
        == len(set(fingerprints))
    )


@pytest.mark.parametrize("fan_out", [2048, 2])
def test_counts_and_first_occurrences_are_independent_of_partitioning(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(repeats, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 500)
    rng = random.Random(1)
    docs = {doc_id: [7, *rng.choices(range(900), k=9)] for doc_id in range(-5, 95)}

    def fingerprint_batch(batch):
        values = np.array([text.split() for text in batch["text"].to_pylist()]).astype(
            np.uint64
        )
        hashes = values.ravel() * np.uint64(0x9E3779B97F4A7C15)
        return (
            hashes,
            np.repeat(batch["doc_id"], 10),
            np.tile(np.arange(10), len(batch)),
        )

    df = make_documents_df(
        spark, [(doc_id, " ".join(map(str, tokens))) for doc_id, tokens in docs.items()]
    )
    with Workspace() as workspace:
        actual = (
            repeats.find_repeats(df, fingerprint_batch, workspace)
            .drop("fingerprint")
            .collect()
        )
    occurrences = [
        (token, doc_id, pos)
        for doc_id, tokens in docs.items()
        for pos, token in enumerate(tokens)
    ]
    counts = Counter(token for token, _, _ in occurrences)
    first_seen = {token: location for token, *location in reversed(occurrences)}
    expected = [
        (*location, counts[token], *first_seen[token])
        for token, *location in occurrences
    ]
    assert sorted(actual) == [row for row in expected if row[2] > 1]


def test_frequent_fingerprint_is_shuffled_once_per_chunk():
    ones = np.ones(1000, np.int32)
    chunk = repeats._Entries(np.full(1000, 5, np.uint64), np.arange(1000), ones, ones)
    partitioned = repeats._partition_chunk(chunk, 8)
    shuffled = repeats._unpack(
        partitioned.filter(partitioned["bucket"].to_numpy() >= 0)
    )
    assert (shuffled.doc_id.tolist(), shuffled.weight.tolist()) == ([0], [1000])
