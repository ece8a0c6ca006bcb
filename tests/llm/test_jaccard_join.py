"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone.llm import jaccard_join, queries
from calltone.llm.adaptive_prefix import PrefixIndex, ShingleSet, find_similar_sets
from calltone.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_query_matches_sql,
    make_documents_df,
    make_random_text,
    words_of,
)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(sets, threshold):
    return {
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.fixture
def crowd(monkeypatch):
    """Return near-duplicates of three texts that straddle the threshold and exceed one batch."""
    monkeypatch.setattr(jaccard_join, "LOT_SETS", 6)
    rng, texts = random.Random(5), set()
    for i in range(130):
        words = make_random_text(i % 7 // 3, 70).split()
        for _ in range(rng.randrange(1, 3)):
            words[rng.randrange(70)] = rng.choice("xy")
        texts.add(" ".join(words))
    return list(enumerate(sorted(texts)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_find_similar_sets_matches_brute_force(sets, threshold):
    counts = Counter(token for tokens in sets for token in tokens)
    token_order = sorted(
        (token for token in counts if counts[token] > 1), key=counts.get
    )
    shingle_sets = [
        ShingleSet(len(s), n, n, [t for t in token_order if t in s])
        for n, s in enumerate(sets)
    ]
    expected = brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    nodes = range(len(sets))
    assert {
        edge[:2] for edge in find_similar_sets(shingle_sets, threshold, spanning=False)
    } == expected
    forest = [
        edge[:2] for edge in find_similar_sets(shingle_sets, threshold, spanning=True)
    ]
    assert components(nodes, forest) == components(nodes, expected)
    assert len(forest) == len(sets) - len(set(components(nodes, forest).values()))


def test_prefix_is_extended_only_while_it_prunes_candidates():
    index = PrefixIndex(Fraction(4, 5))
    for i in range(1, 30):
        index.add(ShingleSet(100, i, i, [0, *range(100 * i, 100 * i + 99)]))
    assert index.candidates(ShingleSet(100, 0, 0, list(range(100))), set()) == ([], 2)
    assert index.candidates(ShingleSet(100, 0, 0, list(range(100, 199))), set()) == (
        [0],
        1,
    )


def test_components_match_brute_force_on_skewed_data(spark, crowd):
    sets = {doc_id: shingles(text) for doc_id, text in crowd}
    labels = components(sets, brute_force_similar_pairs(sets, Fraction(4, 5)))
    result = (
        group_near_duplicates(make_documents_df(spark, crowd)).drop("text").collect()
    )
    assert 3 < len(set(labels.values())) < len(crowd) / 2
    assert sorted(result) == [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets
    ]


def test_finds_all_pairs_and_maps_duplicates_to_representative(spark, crowd):
    pairs = similar_pairs(
        make_documents_df(spark, [*crowd, (900, crowd[3][1].upper())])
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in crowd}, Fraction(4, 5)
    )
    assert sorted(edge[:2] for edge in pairs.links.collect()) == sorted(expected)
    assert dict(pairs.members.collect()) == {doc_id: doc_id for doc_id, _ in crowd} | {
        900: 3
    }


def test_excerpts_of_long_document_are_not_cross_joined(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LOT_SETS", 8)
    tile_row_counts = []
    original_links = jaccard_join._SimilarityJoin._links

    def links_spy(join, tiles, *args, **kwargs):
        tile_row_counts.append(tiles.distinct().count())
        return original_links(join, tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_links", links_spy)
    words = make_random_text(1, 16_000).split()
    excerpts = [
        (n + 1, " ".join(words[n // 2 * 40 :][: 40 - n % 2])) for n in range(800)
    ]
    result = group_near_duplicates(
        make_documents_df(spark, [(0, " ".join(words)), *excerpts])
    ).collect()
    assert all(row.component_id == max(row.doc_id - 1 | 1, 0) for row in result)
    # Cross-joining 100 batches of 8 sets would produce 80,000 tile rows.
    assert sum(tile_row_counts) < 4 * len(excerpts)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    cases = [
        (1, "a b c d e f g h i", 5, 1),
        (2, "A b\nc d e f g h", 4, 1),
        (3, "two words", 1, 3),
        (4, "TWO  words", 1, 3),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, None, 0, 7),
        (8, "", 0, 8),
        (9, "", 0, 9),
        (None, "two words", 1, None),
        (10, long_text, 59_996, 10),
        (10, long_text, 59_996, 10),
        (11, f"{long_text} more", 59_997, 10),
        (11, "another text under a taken id", 2, 10),
    ]
    df = make_documents_df(
        spark, [(*case[:2], 7, "x") for case in cases], ", part int, n_shingles string"
    )
    result = group_near_duplicates(df).collect()
    assert_same_rows(result, [(*case[:2], 7, *case[2:]) for case in cases])
    expected_deduped = [(*cases[i][:2], 7, "x") for i in (0, 2, 4, 5, 6, 7, 8, 9, 10)]
    assert_same_rows(drop_near_duplicates(df).collect(), expected_deduped)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.jaccard_join, spark, archive)
