"""Tests for character models against the Kneser-Ney formula and language ID on held-out texts."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from calltone.llm import queries
from calltone.llm.kneser_ney import cross_entropies, fit_models
from calltone.llm.language_id import train_identifier
from tests.llm.samples import make_documents_df

TRAINING = [(0, "the cat sat on the mat"), (0, "That hat"), (1, "der bär aß die tür")]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def extract_ngrams(text, order=3):
    padded = " " * (order - 1) + text.lower() + " " * order
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / 65_536
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 3) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 4
    )
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_cross_entropies_match_reference(spark):
    models = fit_models(
        spark.createDataFrame(TRAINING, "language int, text string"), 2, 3, 1000
    )
    texts = ["the hat", "Die Bären", "😀", ""]
    for language, actual in enumerate(cross_entropies(models, pa.array(texts)).T):
        counts = Counter(
            g
            for label, text in TRAINING
            if label == language
            for g in extract_ngrams(text)
        )
        bits = [
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in extract_ngrams(text)
            ]
            for text in texts
        ]
        assert actual.tolist() == pytest.approx(
            [sum(text_bits) / len(text_bits) for text_bits in bits]
        )


def test_exceeding_ngram_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 30"):
        fit_models(
            spark.createDataFrame(TRAINING, "language int, text string"), 2, 3, 30
        )


def test_downsamples_only_languages_above_sample_size(spark):
    rows = [("big", chr(0x4E00 + n)) for n in range(2000)] + [
        ("small", chr(0x430 + n)) for n in range(20)
    ]
    identifier = train_identifier(
        make_labelled_df(spark, rows), order=1, sample_per_language=40
    )
    big_count, small_count = (len(model[0][0][0]) - 1 for model in identifier.models)
    assert 20 < big_count < 60 and small_count == 20


def test_best_language_matches_reference(spark, archive):
    short_docs_df = queries.load(spark, archive, "documents").filter(
        "length(text) BETWEEN 20 AND 90"
    )
    rows = short_docs_df.orderBy("doc_id").select("lang", "text").dropna().take(24)
    train_rows = rows[:12]
    texts = [text for _, text in rows[12:]]
    counts = {lang: Counter() for lang, _ in train_rows}
    for lang, text in train_rows:
        counts[lang].update(extract_ngrams(text, 4))
    result = train_identifier(make_labelled_df(spark, train_rows)).identify(
        make_documents_df(spark, list(enumerate(texts)))
    )
    for row in result.filter("best_language != 'und'").collect():
        ngrams = extract_ngrams(row.text, 4)
        bits = {
            lang: -sum(math.log2(reference_probability(seen, g)) for g in ngrams)
            for lang, seen in counts.items()
        }
        assert row.best_language == min(sorted(bits), key=bits.get)
        assert row.cross_entropy == pytest.approx(min(bits.values()) / len(ngrams))


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        ("en", "the cat"),
        ("de", "die tür"),
        ("ch", "die tür"),
        (None, "the"),
        ("fr", None),
    ]
    identifier = train_identifier(make_labelled_df(spark, rows))
    texts = ["the cat " * 100_000, "tür", "tür", None, "", "12 + 3"]
    df = make_documents_df(
        spark, [(None, text, 7, 7) for text in texts], ", bits int, language int"
    )
    result = identifier.identify(df).collect()
    assert [row.language for row in result] == ["en", "ch", "ch", "und", "und", "und"]
    assert [round(row.confidence, 2) for row in result] == [1, 0.5, 0.5, 0, 0, 0]
    assert {row.bits for row in result} == {7}
    assert identifier.identify(df.limit(0)).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    result = train_identifier(make_labelled_df(spark, [])).identify(
        make_documents_df(spark, [(1, "text")])
    )
    assert result.collect() == [(1, "text", "und", "und", None, 0.0)]


def test_rejects_unknown_languages_with_low_false_rejection_rate(spark, archive):
    docs_df = queries.load(spark, archive, "documents")
    identifier = train_identifier(
        docs_df.filter("doc_id % 4 != 0"), false_rejection=0.02
    )
    known_rows = identifier.identify(docs_df.filter("doc_id % 4 = 0")).collect()
    assert sum(row.language == "und" for row in known_rows) <= 0.08 * len(known_rows)
    unknown_texts = [
        "Съешь же ещё этих мягких булок " * 5,
        "Hyvää päivää, kuinka voitte tänään? " * 5,
    ]
    unknown_rows = identifier.identify(
        make_documents_df(spark, list(enumerate(unknown_texts)))
    ).collect()
    assert all(row.language == "und" != row.best_language for row in unknown_rows)


def test_query_is_accurate_on_held_out_documents(spark, archive):
    labels = dict(
        queries.load(spark, archive, "documents").select("doc_id", "lang").collect()
    )
    result = queries.language_id(spark, archive).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100
