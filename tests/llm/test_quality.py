"""Tests for the quality rules against brute-force counts."""

import random
from collections import Counter

import pytest

from calltone.llm import queries
from calltone.llm.quality import Rule, assess_quality, drop_low_quality
from tests.llm.samples import (
    make_documents_df,
    get_executed_plan,
    make_random_text,
    words_of,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = f"The {make_random_text(1, 12)} of {make_random_text(2, 12)}."


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(6), ["a ", "b\n", "#😀\xa0", "\r\n"]
    texts = ["".join(rng.choices(fragments, [9, 2, 1, 1], k=n)) for n in range(90)]
    texts += [
        None,
        " \n ",
        "a " * 8,
        "a " * 9,
        "a " * 9,
        make_random_text(3, 100_000, vocabulary=6),
    ]
    result = assess_quality(make_documents_df(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert result.select(COUNT_COLUMNS).collect() == list(map(brute_force, texts))


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the {make_random_text(seed, 5)}" for seed in range(6)]
    violations = {
        "n_words": "the words are too few",
        "mean_word_length": CLEAN_TEXT + "x" * 200,
        "symbol_ratio": CLEAN_TEXT + " ###",
        "capital_ratio": CLEAN_TEXT.replace("w", "WWWW"),
        "stop_word_ratio": make_random_text(3, 30),
        "repeat_word_ratio": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "dup_line_ratio": CLEAN_TEXT + "\nagain" * 4,
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    df = make_documents_df(spark, list(enumerate([CLEAN_TEXT, *violations.values()])))
    result = (
        assess_quality(df).orderBy("doc_id").select("failed_rules", "kept").collect()
    )
    assert result == [([], True), *(([rule_name], False) for rule_name in violations)]


def test_counts_bullets_and_ellipses_despite_tabs_and_carriage_returns(spark):
    text = "\t- one...\r\n  • two… \r\n\r\nthree - ... four\r\n"
    counts = assess_quality(make_documents_df(spark, [(1, text)])).first()
    assert (counts.n_lines, counts.n_bullet_lines, counts.n_ellipsis_lines) == (3, 2, 2)


def test_bounds_are_inclusive_and_extra_columns_are_preserved(spark):
    rows = [(None, "a b", "x", 5), (2, "a", "y", 5), (3, None, None, None)]
    df = make_documents_df(spark, rows, ", kept string, words int")
    rules = [Rule("n_words", 2, 2)]
    assert drop_low_quality(df, rules).collect() == rows[:1]
    result = assess_quality(df, rules).select("kept", "words").collect()
    assert result == [(True, 5), (False, 5), (False, None)]
    assert assess_quality(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        assess_quality(df, [Rule("beauty", 1)])


def test_plan_has_no_python_udf_or_shuffle(spark, archive):
    plan = get_executed_plan(assess_quality(queries.load(spark, archive, "documents")))
    assert "Python" not in plan and "Exchange" not in plan


def test_query_matches_brute_force_and_labels(spark, archive):
    texts = dict(
        queries.load(spark, archive, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        queries.load(spark, archive, "labels").select("doc_id", "quality").collect()
    )
    result = queries.quality_rules(spark, archive).collect()
    assert {row.doc_id: row[1:6] for row in result} == {
        k: brute_force(t) for k, t in texts.items()
    }
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
    is_correct = [
        r.kept == labels[r.doc_id]
        for r in result
        if r.doc_id in labels and r.n_words >= 20
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
