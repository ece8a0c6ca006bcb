"""A bag-of-words linear classifier backed by a weight table."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_compact, col, lit, lower, when

from calltone.functions.text import split_lowercase_words
from calltone.operators.word_lists import (
    MAX_BROADCAST_WORDS,
    WordBatch,
    WordList,
    take_column,
)
from calltone.sources.tables import InputError, require_columns

BIAS_TOKEN = "<bias>"
# Maximum number of words per block that the pretrained classifier was designed for.
MAX_INPUT_WORDS = 256


class LinearModel:
    """A linear classifier whose weight table has a ``token`` column and one ``w_<label>`` column per label.

    Each logit is the weight in the '<bias>' row plus the weights of the text's lowercased words.
    Input is truncated to the first ``max_words`` words, unless ``max_words`` is None.
    """

    def __init__(
        self,
        weights: DataFrame,
        labels: Sequence[str],
        max_words: int | None = MAX_INPUT_WORDS,
        max_broadcast: int = MAX_BROADCAST_WORDS,
    ):
        self.labels = tuple(labels)
        self._max_words = max_words
        weight_cols = [f"w_{label}" for label in labels]
        require_columns(weights.columns, ["token", *weight_cols], "The weight table")
        is_bias = col("token") == BIAS_TOKEN
        bias_row = weights.filter(is_bias).select(*weight_cols).first()
        if bias_row is None:
            raise InputError(f"The weight table lacks the row {BIAS_TOKEN}")
        self._bias = bias_row.asDict()
        self._weights = WordList(
            weights.filter(~is_bias).select("token", *weight_cols), max_broadcast
        )

    def with_logits(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        if self._weights.is_broadcast:
            kernel = partial(_logits_batch, bias=self._bias, max_words=self._max_words)
            logits = self._weights.apply(rows, kernel, lower(text), "array<double>")
            return rows.withColumn(output, logits)
        return self._logits_by_join(rows, text, output)

    def _logits_by_join(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        words = split_lowercase_words(text)
        input_words = (
            words if self._max_words is None else F.slice(words, 1, self._max_words)
        )
        logits = [
            aggregate(
                array_compact(f"_weights.{name}"), lit(bias), lambda acc, x: acc + x
            )
            for name, bias in self._bias.items()
        ]
        return (
            self._weights.join(
                rows.withColumn("_words", input_words), "_words", "_weights"
            )
            .withColumn(output, when(text.isNotNull(), array(*logits)))
            .drop("_words", "_weights")
        )


def _logits_batch(
    texts: pa.Array, weights: pa.Table, bias: dict[str, float], max_words: int | None
) -> pa.Array:
    words = WordBatch.split(texts)
    if max_words is not None:
        words = words.keep(words.places() < max_words)
    row_indices = words.find(weights)
    weight_sums = [
        words.sum_per_text(take_column(weights, name, row_indices, 0.0))
        for name in bias
    ]
    logits = np.column_stack(weight_sums) + list(bias.values())
    offsets = np.arange(0, logits.size + 1, len(bias), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, logits.ravel(), mask=texts.is_null())
