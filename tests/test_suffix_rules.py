"""Tests for learned suffix rules against a brute-force vote count per token, using synthetic words."""

import random
from collections import Counter
from os.path import commonprefix

from calltone import schemas
from calltone.jobs.repairs import extend_word_forms
from calltone.models.suffix_rules import SuffixRules
from calltone.operators.cleaning import TableLemmatizer, clean_turns
from calltone.sources.archive import table_path
from calltone.sources.tables import read_table
from tests.builders import append_parquet_file, make_df, make_transcript, values
from tests.compare import assert_same_rows


def guess(token, forms):
    examples = {**{lemma: lemma for lemma in forms.values()}, **forms}
    for suffix_len in range(len(token), 0, -1):
        votes = Counter()
        for form, lemma in examples.items():
            prefix_len = len(commonprefix([form, lemma]))
            if (
                form != token
                and form.endswith(token[-suffix_len:])
                and len(form) - prefix_len <= suffix_len
            ):
                votes[len(form) - prefix_len, lemma[prefix_len:]] += 1
        if votes:
            strip_len, replacement = min(votes, key=lambda edit: (-votes[edit], edit))
            return token[: len(token) - strip_len] + replacement or token
    return token


def test_predictions_match_leave_one_out_reference(spark):
    rng = random.Random(9)

    def make_random_word(max_len):
        return "".join(rng.choices("abc", k=rng.randrange(max_len + 1)))

    stems = {make_random_word(5) or "a" for _ in range(150)}
    forms = {
        token: token[: rng.randrange(6)] + make_random_word(1) or "b"
        for token in sorted(stems)
    }
    tokens = sorted(
        {
            *forms,
            *forms.values(),
            *(make_random_word(7) or "z" for _ in range(300)),
            "z" * 20_000 + "ab",
        }
    )
    rules = SuffixRules.learn(
        make_df(spark, "token string, lemma string", forms.items())
    )
    predictions_df = rules.guess(
        make_df(spark, "token string", [(token,) for token in tokens])
    )
    assert dict(predictions_df.collect()) == {
        token: token[:-9] + guess(token[-9:], forms) for token in tokens
    }
    empty_rules = SuffixRules.learn(make_df(spark, "token string, lemma string", []))
    assert empty_rules.guess(make_df(spark, "token string", [("abc",)])).collect() == [
        ("abc", "abc")
    ]


def test_cleaning_lemmatizes_with_extended_word_forms(spark, tmp_path):
    forms = [
        ("ponies", "pony", False),
        ("duties", "duty", False),
        ("went", "go", False),
    ]
    forms += [("the", "the", True)]
    text = "The RALLIES went up; duties, rallies. Safe harbor cities"
    feed_path = append_parquet_file(
        tmp_path / "feed",
        schemas.NESTED_TRANSCRIPTS,
        [make_transcript(1, [{"text": text}])],
    )
    forms_path = append_parquet_file(tmp_path / "forms", schemas.WORD_FORMS, forms)
    result = extend_word_forms(
        spark, feed_path, forms_path, str(tmp_path / "out"), nested=True
    )
    assert_same_rows(
        result.table.data.collect(),
        [
            ("rallies", 2, False, "rally", "rally"),
            ("went", 1, True, "went", "go"),
            ("duties", 1, True, "duty", "duty"),
        ],
    )
    assert result.figures == {
        "listed_tokens": 2,
        "right_when_guessed": 0.5,
        "right_when_unchanged": 0.0,
    }
    lemmatizer = TableLemmatizer(
        read_table(spark, str(tmp_path / "out/word_forms"), schemas.WORD_FORMS)
    )
    cleaned_df = clean_turns(make_df(spark, "text string", [(text,)]), lemmatizer)
    assert values(cleaned_df, "clean_text") == [("rally go duty rally",)]


def test_held_out_accuracy_beats_identity_baseline(spark, archive, tmp_path):
    feed_path, forms_path = (
        table_path(archive, name) for name in ("transcript_feed", "word_forms")
    )
    metrics = extend_word_forms(
        spark, feed_path, forms_path, str(tmp_path), nested=True
    ).figures
    assert metrics["listed_tokens"] > 500, "the sample should be large enough to tell"
    assert metrics["right_when_guessed"] > metrics["right_when_unchanged"] + 0.2
