"""Classify blocks with a caller-supplied text model."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from calltone.functions.scores import top_label, top_probability
from calltone.functions.text import has_min_words
from calltone.vocabulary import NEUTRAL


class TextModel(Protocol):
    """Interface for text classifiers. See ``calltone.models`` for implementations."""

    # Class labels in the order of the model's logits. A wrong order fails silently, so
    # no model provides a default.
    labels: Sequence[str]

    def with_logits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add an array column with one logit per label. Null text skips inference and yields null."""


def predict(df: DataFrame, model: TextModel, text_col: str = "clean_text") -> DataFrame:
    """Add ``logits``, the ``predicted`` label and its ``confidence``; all null for blank text."""
    logits = col("logits")
    prediction_cols = {
        "predicted": top_label(logits, model.labels),
        "confidence": top_probability(logits, len(model.labels)),
    }
    non_blank_text = when(has_min_words(col(text_col)), col(text_col))
    return model.with_logits(df, non_blank_text, "logits").withColumns(prediction_cols)


def classify_blocks(
    blocks: DataFrame, model: TextModel, text_col: str = "clean_text"
) -> DataFrame:
    """Add ``finbert_sentiment`` and ``finbert_confidence``; blank text gets 'neutral' and 0."""
    score_cols = {
        "finbert_sentiment": coalesce("predicted", lit(NEUTRAL)),
        "finbert_confidence": coalesce("confidence", lit(0.0)),
    }
    predictions = predict(blocks, model, text_col)
    return predictions.withColumns(score_cols).drop("logits", "predicted", "confidence")
