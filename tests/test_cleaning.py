"""Tests for transcript text normalisation. All text is synthetic."""

from types import SimpleNamespace

import pytest

from calltone import schemas
from calltone.models.pretrained import LanguageModelLemmatizer
from calltone.operators.cleaning import (
    TableLemmatizer,
    clean_turns,
    cleaning_loss,
    speaker_blocks,
)
from calltone.vocabulary import DETERMINERS
from tests.builders import (
    WORD_FORMS,
    get_executed_plan,
    make_df,
    make_turn,
    make_transcript,
    values,
)

CLEANING_CASES = {
    "Revenue grew 12% and the margins grew!": "revenue grow margin grow",
    "Welcome. Forward-looking statements apply.\nRevenue grew": "welcome revenue grow",
    "Welcome. Safe Harbor applies.\rRevenue grew": "welcome",
    "Intro forward looking statements\N{LINE SEPARATOR}gone\nkept safe harbor gone": "intro kept",
    "safe harbour": "safe harbour",
    "not good": "good",
    "caf\xe9 Q3 went": "caf go",
    "ifs ands": "ifs and",
    "don't\xa0stop\U0001f4c8now": "don stop now",
    "12 34": "",
    "": "",
    None: "",
}


@pytest.fixture(
    params=[len(WORD_FORMS), len(WORD_FORMS) - 1], ids=["broadcast", "joined"]
)
def make_lemmatizer(spark, request):
    word_forms = make_df(spark, schemas.WORD_FORMS, WORD_FORMS)
    return lambda *determiners: TableLemmatizer(
        word_forms, determiners, max_broadcast=request.param
    )


def assert_cleans(spark, lemmatizer, expected):
    turns = make_df(spark, "text string", [(text,) for text in expected]).coalesce(1)
    cleaned = values(
        clean_turns(turns, lemmatizer), "text", "clean_text", "block_length"
    )
    assert {text: lemmas for text, lemmas, _ in cleaned} == expected
    assert all(length == len(lemmas.split()) for _, lemmas, length in cleaned)


def test_cleaning_rules(spark, make_lemmatizer):
    assert_cleans(spark, make_lemmatizer(), CLEANING_CASES)


def test_handles_batch_without_tokens(spark, make_lemmatizer):
    assert_cleans(spark, make_lemmatizer(*DETERMINERS), {"": "", None: ""})


def test_participle_after_determiner_is_not_lemmatized(spark, make_lemmatizer):
    expected = {
        "We are meeting at a meeting": "meet meeting",
        "the margins in the": "margin",
        "meeting": "meet",
    }
    assert_cleans(spark, make_lemmatizer(*DETERMINERS), expected)


def test_empty_word_forms_table_leaves_tokens_unchanged(spark):
    lemmatizer = TableLemmatizer(make_df(spark, schemas.WORD_FORMS, []))
    assert_cleans(spark, lemmatizer, {"The margins go up": "the margins"})


def test_language_model_supplies_lemmas_and_stop_words(spark):
    def load_stub_model():
        def make_token(word):
            return SimpleNamespace(
                text=word, lemma_=word.removesuffix("s"), is_stop=word == "the"
            )

        return SimpleNamespace(
            pipe=lambda texts: (map(make_token, text.split(" ")) for text in texts)
        )

    expected = {
        "The 3 margins, ups! Safe harbor notes": "margin up",
        "no": "",
        None: "",
    }
    assert_cleans(spark, LanguageModelLemmatizer(load_stub_model), expected)


def test_block_requires_thirty_words_after_cleaning(spark, make_lemmatizer):
    padded_turn = {"speaker": "Operator", "text": "gain the " * 29}
    calls = make_df(
        spark,
        schemas.TRANSCRIPTS,
        [make_transcript(7, repr([padded_turn, make_turn("grew")]))],
    )
    blocks = speaker_blocks(calls, make_lemmatizer())
    assert values(blocks, "block_idx", "speaker_role", "block_length") == [
        (1, "management", 30)
    ]


def test_speaker_blocks_decodes_and_cleans_once_without_shuffle(spark):
    calls = make_df(
        spark, schemas.TRANSCRIPTS, [make_transcript(1, repr([make_turn("gain")]))]
    )
    lemmatizer = TableLemmatizer(make_df(spark, schemas.WORD_FORMS, WORD_FORMS))
    plan = get_executed_plan(speaker_blocks(calls, lemmatizer))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 2


def test_cleaning_loss_accounts_for_every_token(spark, make_lemmatizer):
    turns = [
        make_turn("gain"),
        {"text": "The big if. Safe harbor applies"},
        {"text": " "},
    ]
    feed = make_df(
        spark,
        schemas.TRANSCRIPT_FEED,
        [make_transcript(1, turns), make_transcript(2, None)],
    )
    losses = sorted(map(tuple, cleaning_loss(feed, make_lemmatizer()).collect()))
    assert losses == [(1, 2, 1, 36, 3, 2, 1, 30), (2, 0, 0, 0, 0, 0, 0, 0)]
