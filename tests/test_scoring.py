"""Tests for lexicon scoring and classification, with both broadcast and join-based word lookups."""

import math
import random
import sys

import numpy as np
import pytest

from calltone import schemas
from calltone.models.linear import LinearModel
from calltone.models.pretrained import BatchModel
from calltone.operators.classifier import classify_blocks
from calltone.operators.lexicon import Lexicon
from calltone.sources.tables import InputError
from calltone.vocabulary import LABELS
from tests.builders import LEXICON, WEIGHTS, get_executed_plan, make_df
from tests.compare import assert_same_rows, assert_same_table

parametrize_join_strategy = pytest.mark.parametrize(
    "max_broadcast", [100, 1], ids=["broadcast", "joined"]
)


def texts(spark, passages):
    return make_df(
        spark, "clean_text string", [(passage,) for passage in passages]
    ).coalesce(1)


def lexicon(spark, max_broadcast):
    return Lexicon(make_df(spark, schemas.TONE_LEXICON, LEXICON), max_broadcast)


def compound_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


def max_softmax_probability(*logits):
    return 1 / sum(math.exp(logit - max(logits)) for logit in logits)


@parametrize_join_strategy
def test_lexicon_rules(spark, max_broadcast):
    expected = [
        ("gain", 0.4588),
        ("gain", 0.4588),
        (" GAIN\t\tgain\xa0", 0.7184),
        ("extremely gain", 0.5095),
        ("rarely gain", -0.357),
        ("extremely x x loss", compound_score(-1.5 - 0.293 * 0.9)),
        ("extremely x x x loss rarely", compound_score(-1.5)),
        ("gain extremely", 0.4588),
        ("extremely rarely gain", compound_score(2 * -0.74 - 0.293 * 0.95)),
        ("slightly slightly meh", compound_score(0.1 - 0.293 + 0.293 * 0.95)),
        ("gain, nothing rated", 0.0),
        (" \n", 0.0),
    ]
    scores_df = lexicon(spark, max_broadcast).score(
        texts(spark, [*(t for t, _ in expected), None])
    )
    assert_same_rows(scores_df.collect(), [*expected, ("", 0.0)])


@parametrize_join_strategy
def test_tokenization_splits_on_exactly_the_whitespace_characters(spark, max_broadcast):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    non_whitespace = ["\x00", "\x1b", "\u180e", "\u200b", "\u2060", "\ufeff"]
    expected = [
        (f"gain{c}gain", 0.7184 if c in whitespace else 0.0)
        for c in whitespace + non_whitespace
    ]
    scores_df = lexicon(spark, max_broadcast).score(
        texts(spark, [text for text, _ in expected])
    )
    assert_same_rows(scores_df.collect(), expected)


def test_broadcast_and_join_match_on_random_texts_with_small_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    words = [entry[0] for entry in LEXICON] + ["x", ""]
    passages = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(200)]
    blocks_df = texts(spark, passages)
    broadcast_lexicon = lexicon(spark, 100)
    joined_lexicon = lexicon(spark, 0)
    assert_same_table(
        broadcast_lexicon.score(blocks_df), joined_lexicon.score(blocks_df)
    )
    assert_same_table(
        broadcast_lexicon.rated_words(blocks_df), joined_lexicon.rated_words(blocks_df)
    )


@parametrize_join_strategy
def test_linear_classifier_rules(spark, max_broadcast):
    weights_df = make_df(spark, schemas.CLASSIFIER_WEIGHTS, WEIGHTS)
    model = LinearModel(weights_df, LABELS, max_words=3, max_broadcast=max_broadcast)
    expected = [
        (" Gain\n", "positive", max_softmax_probability(0, 0.25, 1)),
        ("gain loss", "negative", max_softmax_probability(1, 0.25, 1)),
        ("x <bias> x gain", "neutral", max_softmax_probability(0, 0.25, 0)),
        ("  x  x  loss", "negative", max_softmax_probability(1, 0.25, 0)),
        ("\xa0", "neutral", 0.0),
        ("", "neutral", 0.0),
        (None, "neutral", 0.0),
    ]
    labelled_df = classify_blocks(texts(spark, [row[0] for row in expected]), model)
    assert_same_rows(labelled_df.collect(), expected)


def test_large_logits_do_not_overflow(spark):
    weights_df = make_df(
        spark, schemas.CLASSIFIER_WEIGHTS, [("<bias>", 1000.0, 1000.0, 1000.0)]
    )
    labelled_df = classify_blocks(texts(spark, ["x"]), LinearModel(weights_df, LABELS))
    assert_same_rows(labelled_df.collect(), [("x", "negative", 1 / 3)])


def test_weight_table_requires_bias_row(spark):
    with pytest.raises(InputError, match="<bias>"):
        LinearModel(make_df(spark, schemas.CLASSIFIER_WEIGHTS, WEIGHTS[1:]), LABELS)


def test_custom_model_respects_batch_size_skips_blanks_and_runs_once(spark):
    def load_model():
        def predict(batch):
            if len(batch) > 2 or not all(text.strip() for text in batch):
                raise ValueError(batch)
            return np.array([[0.0, 0.0, math.log(2)]] * len(batch))

        return predict

    model = BatchModel(("positive", "neutral", "negative"), load_model, batch_size=2)
    labelled_df = classify_blocks(texts(spark, ["a", " ", None, "", "b"]), model)
    blank_rows = [(text, "neutral", 0.0) for text in (" ", None, "")]
    assert_same_rows(
        labelled_df.collect(),
        [("a", "negative", 0.5), ("b", "negative", 0.5), *blank_rows],
    )
    assert (
        get_executed_plan(labelled_df.filter("finbert_confidence > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )
