"""Tests for substring deduplication against a brute-force sliding-window search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone.llm import queries, substring_dedup
from calltone.llm.substring_dedup import remove_repeated_passages
from calltone.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_query_matches_sql,
    make_documents_df,
    make_random_text,
    words_of,
)

LETTERS = st.text("ab", max_size=25)


def brute_force_dedup(rows, width):
    def get_windows(words):
        return [
            (start, tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]

    first_seen = {}
    for doc_id, text in rows:
        for start, window in get_windows(words_of(text)) if doc_id is not None else ():
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start, window in get_windows(words) if doc_id is not None else ():
            if first_seen[window] < (doc_id, start):
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@settings(deadline=None, max_examples=300)
@given(st.lists(LETTERS, max_size=4), st.text("abc", max_size=25), st.integers(1, 6))
def test_matching_statistics_return_longest_match_and_first_end_position(
    passages, query, limit
):
    automaton = SuffixAutomaton.of((-i, 0, text) for i, text in enumerate(passages))
    for end, (length, first_end) in enumerate(
        automaton.matching_statistics(query, limit), 1
    ):
        suffix_lengths = range(1, min(end, limit) + 1)
        assert length == sum(
            any(query[end - n : end] in text for text in passages)
            for n in suffix_lengths
        )
        match = query[end - length : end]
        end_positions = [
            (-n, text.find(match) + length - 1)
            for n, text in enumerate(passages)
            if match in text
        ]
        assert not length or first_end == min(end_positions)


@pytest.mark.parametrize("max_broadcast_bytes", [2**22, 0])
def test_broadcast_and_shuffled_automata_match_brute_force(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_BLOCKS", 16)
    monkeypatch.setattr(substring_dedup, "LOT_BLOCKS", 64)
    rng = random.Random(2)
    long_text = make_random_text(1, 30_000)
    rows = [
        (i, make_random_text(i, rng.randrange(400), vocabulary=4)) for i in range(30)
    ]
    rows += [
        (100 + i, f"{make_random_text(i + 50, 9)} {make_random_text(7, 8)}")
        for i in range(40)
    ]
    rows += [
        (200, long_text),
        (-3, long_text[90_000:]),
        (201, "é " * 700),
        (202, None),
        (203, ""),
    ]
    rows += [
        (None, long_text[:900]),
        (204, " \n"),
        rows[5],
        (6, make_random_text(99, 300, vocabulary=4)),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), 6, max_broadcast_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 6))


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c", "x", 9),
        (2, " p\tq a  b\nc r\n\ns", "y", 9),
        (3, None, None, None),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows, ", spans string, n_words int"), 3
    )
    assert result.columns == [
        "doc_id",
        "text",
        "spans",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(result.collect()) == [
        (1, "a b c", "x", 3, 0, []),
        (2, " p\tq r\n\ns", "y", 7, 3, [(2, 5)]),
        (3, None, None, 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.substring_dedup, spark, archive)
