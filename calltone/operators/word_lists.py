"""Look up the tokens of each text in a word list (lemmas, a lexicon or model weights).

Spark has no hash lookup within a row: map literals are scanned linearly, and a join requires
exploding each text and shuffling to regroup it. Lists within the size limits are therefore broadcast
and applied to slices of Arrow batches without a shuffle. Larger lists use a distributed join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    collect_list,
    desc,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from calltone.batches import MAX_SLICE_BYTES, apply_in_slices, limit_arrow_batches
from calltone.operators.balance import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    join_aggregate,
)
from calltone.sources.scratch import materialize

# Maximum number of entries in a broadcast word list (a few tens of megabytes).
MAX_BROADCAST_WORDS = 500_000
_HOT_TOKEN_COUNT = 10_000

_LETTERS_ONLY = bytes(
    code if "a" <= chr(code) <= "z" else ord(" ") for code in range(256)
)


class WordList:
    """A lookup table of token attributes, keyed by a unique ``token`` column."""

    def __init__(self, entries: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        self._entries = entries
        head = entries.limit(max_broadcast + 1).toArrow().combine_chunks()
        self.is_broadcast = (
            head.num_rows <= max_broadcast and head.nbytes <= MAX_BROADCAST_BYTES
        )
        if self.is_broadcast:
            self._shared = entries.sparkSession.sparkContext.broadcast(head)

    def apply(
        self,
        df: DataFrame,
        kernel: Callable[[pa.Array, pa.Table], pa.Array],
        text: Column,
        result_type: str,
    ) -> Column:
        """Apply ``kernel`` to each slice of ``text`` with the word list. Requires a broadcast list."""
        # A streaming query has its own session, separate from the one that loaded the word list.
        limit_arrow_batches(df.sparkSession)
        broadcast_entries = self._shared

        @arrow_udf(result_type)
        def apply_word_list(texts: pa.Array) -> pa.Array:
            entries = broadcast_entries.value
            # Each kernel call rehashes the list, so use larger slices for large lists to amortize the cost.
            slice_bytes = max(MAX_SLICE_BYTES, entries["token"].nbytes)
            return apply_in_slices(
                lambda text_slice: kernel(text_slice, entries), texts, slice_bytes
            )

        # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
        return apply_word_list.asNondeterministic()(text)

    def join(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add an array with each token's entry, or null if unmatched. Supports lists of any size."""
        entries = self._entries.select("token", struct("*").alias("entry"))
        # Keying by content hash avoids the need for a row id and deduplicates texts before the lookup.
        keyed = materialize(df.withColumn("_text_id", sha2(to_json(tokens_col), 256)))
        tokens = (
            keyed.select("_text_id", tokens_col)
            .dropDuplicates(["_text_id"])
            .select("_text_id", posexplode(tokens_col).alias("place", "token"))
        )
        entries_by_text = (
            _skew_aware_lookup(tokens, entries)
            .groupBy("_text_id")
            .agg(
                sort_array(collect_list(struct("place", "entry")))["entry"].alias(
                    output_col
                )
            )
        )
        joined = join_aggregate(keyed, entries_by_text, ["_text_id"], "left")
        return joined.withColumn(output_col, coalesce(output_col, array())).drop(
            "_text_id"
        )


def _skew_aware_lookup(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join tokens to entries, broadcasting the most frequent tokens' entries to avoid skew."""
    hot_tokens = (
        tokens.groupBy("token")
        .count()
        .orderBy(desc("count"), "token")
        .limit(_HOT_TOKEN_COUNT)
    )
    hot_df = materialize(hot_tokens.select("token").join(entries, "token", "left"))
    if not fits_broadcast(hot_df):
        return tokens.join(entries, "token", "left")
    rare_df = tokens.join(broadcast(hot_df.select("token")), "token", "left_anti")
    return tokens.join(broadcast(hot_df), "token").unionByName(
        rare_df.join(entries, "token", "left")
    )


@dataclass(frozen=True)
class WordBatch:
    """The flattened tokens of a batch of texts; ``owner`` holds each token's source text index."""

    words: pa.Array
    owner: np.ndarray
    texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Tokenize texts on whitespace."""
        return cls._flatten(pc.utf8_split_whitespace(texts))

    @classmethod
    def letter_runs(cls, texts: pa.Array) -> WordBatch:
        """Tokenize into maximal runs of a-z. These bytes never occur in other UTF-8 characters."""
        validity, offsets, data = texts.buffers()
        letters = pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY))
        buffers = [validity, offsets, letters]
        normalized = pa.Array.from_buffers(
            texts.type, len(texts), buffers, offset=texts.offset
        )
        return cls._flatten(pc.ascii_split_whitespace(normalized))

    @classmethod
    def _flatten(cls, token_lists: pa.ListArray) -> WordBatch:
        batch = cls(
            token_lists.flatten(),
            pc.list_parent_indices(token_lists).to_numpy(),
            len(token_lists),
        )
        return batch.keep(batch.lengths() > 0)

    def lengths(self) -> np.ndarray:
        """Return each token's length in bytes."""
        return pc.binary_length(self.words).to_numpy()

    def places(self) -> np.ndarray:
        """Return each token's zero-based position in its text."""
        return np.arange(len(self.owner)) - self._starts()[self.owner]

    def find(self, word_list: pa.Table) -> pa.Array:
        """Return each token's row index in the word list, or null if unmatched."""
        return pc.index_in(self.words, word_list["token"])

    def keep(self, mask: np.ndarray) -> WordBatch:
        """Filter tokens by a boolean mask."""
        return WordBatch(self.words.filter(mask), self.owner[mask], self.texts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.owner, values, self.texts).astype(np.float64)

    def list_per_text(self, values: pa.Array) -> pa.ListArray:
        """Group the per-token values into one list per text."""
        return pa.ListArray.from_arrays(self._starts(), values)

    def _starts(self) -> np.ndarray:
        return np.searchsorted(self.owner, np.arange(self.texts + 1)).astype(np.int32)


def take_column(
    word_list: pa.Table, column: str, indices: pa.Array, default: object
) -> np.ndarray:
    """Return column values at the indices from ``WordBatch.find``, filling nulls with ``default``."""
    return word_list[column].take(indices).fill_null(default).to_numpy()
