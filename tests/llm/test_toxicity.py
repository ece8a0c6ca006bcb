"""Tests for normalization, term matching, scoring and lexicon learning. Toxic examples are synthetic."""

import math
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone.llm import queries, toxicity
from calltone.llm.term_matching import TermMatcher, fold, term_to_pattern
from calltone.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.samples import make_documents_df, make_random_text

LEXICON = Lexicon({"idiot*": 3.0, "loser": 3.0, "trash": 2.0}, ["trash can"], bias=-2.0)


def hits(text):
    return TermMatcher(LEXICON.weights, LEXICON.exceptions).hits(fold(text))


@pytest.mark.parametrize(
    "text",
    [
        "IDIOTS!!",
        "1d10t",
        "id!ot",
        "1o$er",
        "l053r",
        "tr@sh",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "@loser",
    ],
)
def test_matches_obfuscated_terms(text):
    assert len(hits(f"what a {text}.")) == 1


@pytest.mark.parametrize(
    ("term", "text"),
    [
        ("дурак", "ДУРАК"),
        ("βλακας", "ΒΛΑΚΑΣ"),
        ("γουρουνι", "ΓΟΥΡΟΥΝΙ"),
        ("moron", "MORO\N{GREEK CAPITAL LETTER NU}"),
        ("vile", "\N{GREEK SMALL LETTER NU}i1e"),
        ("idiot", "İDİOT"),
        ("idiot", "\N{COMBINING LONG STROKE OVERLAY}".join("idiot")),
    ],
)
def test_matches_unicode_uppercase_homoglyphs_and_strikethrough(term, text):
    assert len(TermMatcher([term]).hits(fold(text))) == 1


@pytest.mark.parametrize(
    "text", ["Nile", "vi\N{COMBINING ACUTE ACCENT}le", "mud", "m1d"]
)
def test_normalization_does_not_conflate_distinct_letters(text):
    assert TermMatcher(["vile", "myd"]).hits(fold(text)) == []


@pytest.mark.parametrize(
    "text", ["closer", "ioser", "a Trash  can", "trashed", "10537", None]
)
def test_ignores_unlisted_words_and_exception_phrases(text):
    assert hits(text) == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["trash", "can", "idiotic", "loser", "x"])).map(" ".join)
)
def test_hits_match_per_term_regex_search(text):
    def find_offsets(term):
        return {
            match.start()
            for match in re.finditer(f"(?={term_to_pattern(term)})", fold(text))
        }

    expected = set().union(*map(find_offsets, LEXICON.weights)) - find_offsets(
        "trash can"
    )
    assert sorted(start for _, start, _ in hits(text)) == sorted(expected)


def test_scores_match_weighted_word_count_reference(spark):
    rng = random.Random(1)
    weights = {
        "idiotic": 3,
        "1D10T": 3,
        "loser": 3,
        "closer": 0,
        "trash": 2,
        "can": 0,
        "fine": 0,
    }
    word_lists = [
        rng.choices(list(weights), [1, 1, 1, 2, 3, 9, 30], k=length)
        for length in range(120)
    ]
    df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]
    )
    for row in score_toxicity(df, LEXICON).collect():
        words = word_lists[row.doc_id]
        total_weight = sum(
            weights[word]
            for n, word in enumerate(words)
            if words[n : n + 2] != ["trash", "can"]
        )
        expected = 1 / (1 + math.exp(2 - 100 * total_weight / (len(words) + 50)))
        assert (row.toxicity, row.is_toxic) == (
            pytest.approx(expected),
            expected >= 0.7,
        )


def test_scores_decrease_with_length_and_default_to_bias_for_missing_text(spark):
    texts = [f"loser {make_random_text(1, 49)}"] * 2 + [
        f"{make_random_text(1, 99_949)} loser",
        None,
        "",
    ]
    df = make_documents_df(
        spark, [(None, text, "x", 7) for text in texts], ", toxicity string, hits int"
    )
    result = score_toxicity(df, LEXICON).collect()
    log_odds = [math.log(row.toxicity / (1 - row.toxicity)) for row in result]
    assert log_odds == pytest.approx([1, 1, -1.997, -2, -2])
    assert [(row.is_toxic, row.hits) for row in result] == [(True, 7)] * 2 + [
        (False, 7)
    ] * 3
    assert [row.matched_terms for row in result] == [["loser"]] * 3 + [[]] * 2
    assert score_toxicity(df, Lexicon({}, bias=0), threshold=0.5).first().is_toxic
    assert score_toxicity(df.limit(0), LEXICON).collect() == []


def test_stems_and_exceptions_are_learned(spark):
    rows = [(1, f"you grobl{suffix} there") for suffix in "abcdefghijklmnop"]
    rows += [(1, f"you {word} muck there") for word in "abcdefghijklmnopqrstuvwxyz"]
    rows += [(0, f"you {word} muck spreader there") for word in "abc"]
    rows += [
        (0, f"you {first} {second} there")
        for first in "abcdefghijklm"
        for second in "nopqrstuvwxyz"
    ]
    rows += [(None, "you"), (1, None), rows[0]]
    train_df = spark.createDataFrame(rows, "toxic int, text string")
    lexicon = learn_lexicon(train_df)
    assert set(lexicon.weights) == {"grobl*", "muck"} and lexicon.exceptions == [
        "muck spreader"
    ]
    assert (
        learn_lexicon(train_df.filter("toxic = 0"))
        == learn_lexicon(train_df.limit(0))
        == Lexicon({})
    )


def test_large_lexicon_is_learned_in_full_or_raises(spark, monkeypatch):
    # Generate 729 synthetic words, each with six unique stems.
    words = ["".join(prefix) + "ozzle" for prefix in product("bcdfghjkm", repeat=3)]
    rows = [(1, f"{i} {word}") for word in words for i in range(24)]
    rows += [(0, f"{i} {word} spreader") for word in words for i in range(3)]
    rows += [(0, f"{i} {100 + j}") for j in range(729) for i in range(24)]
    train_df = spark.createDataFrame(rows, "toxic int, text string")
    lexicon = learn_lexicon(train_df, sample_per_label=len(rows))
    assert (len(lexicon.weights), len(lexicon.exceptions)) == (729, 729)
    assert set(lexicon.weights) == set(words)
    assert set(lexicon.exceptions) == {f"{word} spreader" for word in words}
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(words))), lexicon
    )
    assert all(row.is_toxic for row in scored_df.collect())
    monkeypatch.setattr(toxicity, "MAX_LEXICON_CHARS", 5_000)
    with pytest.raises(ValueError, match="more than 5000 characters"):
        learn_lexicon(train_df, sample_per_label=len(rows))


def test_query_is_accurate_on_held_out_documents(spark, archive):
    corpus_dir = archive.replace("sf0.01", "sf0.1")
    labels_df = queries.load(spark, corpus_dir, "labels")
    held_out = (
        queries.toxicity(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    # Low-quality documents in the sample keep their toxic label even when no toxic terms remain.
    for rows, max_miss_ratio in (
        (held_out, 0.1),
        ([row for row in held_out if row.quality == 1], 0.05),
    ):
        pairs = [(row.predicted, row.toxic) for row in rows]
        true_positives, false_negatives, false_positives = map(
            pairs.count, [(1, 1), (0, 1), (1, 0)]
        )
        assert (
            false_negatives <= max_miss_ratio * true_positives
            and false_positives <= 0.05 * true_positives
        )
