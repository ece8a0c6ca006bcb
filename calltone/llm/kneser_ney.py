"""Interpolated Kneser-Ney character models, one per language (Chen and Goodman, 1999).

Counting and smoothing run in Spark. For each language and n-gram length, a fitted model has two
lookup tables sorted by hash: discounted n-gram probabilities and context backoff weights.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, size

from calltone.batches import limit_arrow_batches, iter_slices
from calltone.llm.hashing import hash_rows, to_list_array, sliding_windows
from calltone.sources.scratch import Workspace

# Base probability that the model backs off to for unseen characters.
_UNIFORM_PROBABILITY = 1 / 65_536
# Limit on the distinct n-grams that a task pre-aggregates before flushing them.
_MAX_BUFFERED_NGRAMS = 500_000

# Sorted hashes and their values. A model has one table of n-grams and one of contexts per length.
LookupTable = tuple[np.ndarray, np.ndarray]
CharacterModel = list[tuple[LookupTable, LookupTable]]


def fit_models(
    texts: DataFrame, n_languages: int, order: int, max_grams: int
) -> list[CharacterModel]:
    """Fit the models on all rows of ``language`` (a zero-based index) and ``text``.

    No n-grams are pruned. Raises ``ValueError`` if there are more than ``max_grams``.
    """
    limit_arrow_batches(texts.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_ngrams(batches, order):
            ngrams = to_list_array(
                keys[:, 1:].astype(np.int32).ravel(), np.full(len(keys), order)
            )
            columns = {
                "language": keys[:, 0].astype(np.int32),
                "gram": ngrams,
                "seen": counts,
            }
            yield pa.record_batch(columns)

    with Workspace() as workspace:
        partial_counts = texts.mapInArrow(
            count_partition, "language int, gram array<int>, seen long"
        )
        counts = workspace.store(
            partial_counts.groupBy("language", "gram").agg(F.sum("seen").alias("seen"))
        )
        estimates = workspace.store(_compute_discounted_probabilities(counts, order))
        if (ngram_count := estimates.count()) > max_grams:
            raise ValueError(
                f"The texts have {ngram_count} n-grams, more than {max_grams}; learn from fewer"
            )
        collected = estimates.toArrow()
    lengths = range(1, order + 1)
    return [
        [_build_lookup_tables(collected, language, length) for length in lengths]
        for language in range(n_languages)
    ]


def cross_entropies(models: list[CharacterModel], texts: pa.Array) -> np.ndarray:
    """Return the bits per character of each text (rows) under each model (columns)."""
    order = len(models[0])
    ngrams, sizes = _extract_ngrams(texts, order)
    codes, unique_indices = _factorize_hashes(hash_rows(ngrams))
    unique_ngrams = ngrams[unique_indices]
    probs = np.full((len(models), len(unique_ngrams)), _UNIFORM_PROBABILITY)
    for length in range(1, order + 1):
        suffixes, suffix_codes = np.unique(
            hash_rows(unique_ngrams[:, -length:]), return_inverse=True
        )
        contexts, context_codes = np.unique(
            hash_rows(unique_ngrams[:, -length:-1]), return_inverse=True
        )
        for model, model_probs in zip(models, probs):
            ngram_table, backoff_table = model[length - 1]
            model_probs *= _look_up(backoff_table, contexts, 1.0)[context_codes]
            model_probs += _look_up(ngram_table, suffixes, 0.0)[suffix_codes]
    starts = np.cumsum(sizes) - sizes
    sums = [np.add.reduceat(bits[codes], starts) for bits in -np.log2(probs)]
    return np.column_stack(sums) / sizes[:, None]


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and the count per text. Texts are padded with spaces."""
    padded = [(text or "").lower() + " " * order for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer(
        (" " * (order - 1) + "".join(padded)).encode("utf-32-le"), np.uint32
    )
    return sliding_windows(code_points, order)[: sizes.sum()], sizes


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each hash, and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(hashes, size_hint=2**16)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct (language, code points) keys with their partial counts."""

    def merge_counts(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partials))
        codes, unique_indices = _factorize_hashes(hash_rows(keys))
        return keys[unique_indices], np.bincount(codes, counts).astype(np.int64)

    buffer = []
    for batch in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        ngrams, sizes = _extract_ngrams(batch["text"], order)
        language = np.repeat(batch["language"].to_numpy().astype(np.uint64), sizes)
        codes, unique_indices = _factorize_hashes(hash_rows(ngrams) + language)
        buffer.append(
            (
                np.column_stack([language[unique_indices], ngrams[unique_indices]]),
                np.bincount(codes),
            )
        )
        if sum(len(counts) for _, counts in buffer) > _MAX_BUFFERED_NGRAMS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0][1]) > _MAX_BUFFERED_NGRAMS // 2:
                yield buffer.pop()
    if buffer:
        yield merge_counts(buffer)


def _compute_discounted_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted ``probability`` of each n-gram of length 1 to ``order``."""
    levels = [counts.withColumnRenamed("seen", "count")]
    for length in range(order - 1, 0, -1):
        # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
        lower_order = levels[-1].groupBy(
            "language", F.slice("gram", 2, length).alias("gram")
        )
        levels.append(lower_order.count())
    ngrams = reduce(DataFrame.union, levels).withColumn("length", size("gram"))
    n1 = count_if(col("count") == 1) + 3
    n2 = count_if(col("count") == 2) + 0.5
    discounts = ngrams.groupBy("language", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one n-gram per distinct character.
    context_window = Window.partitionBy("language", expr("slice(gram, 1, length - 1)"))
    return ngrams.join(broadcast(discounts), ["language", "length"]).select(
        "language",
        "length",
        "gram",
        (expr("count - discount") / F.sum("count").over(context_window)).alias(
            "probability"
        ),
    )


def _build_lookup_tables(
    estimates: pa.Table, language: int, length: int
) -> tuple[LookupTable, LookupTable]:
    level = estimates.filter(
        (pc.field("language") == language) & (pc.field("length") == length)
    )
    ngrams = (
        pc.list_flatten(level["gram"]).to_numpy().astype(np.uint64).reshape(-1, length)
    )
    sort_order = np.argsort(hash_rows(ngrams))
    ngrams = ngrams[sort_order]
    probs = level["probability"].to_numpy()[sort_order]
    contexts, context_codes = np.unique(hash_rows(ngrams[:, :-1]), return_inverse=True)
    return (hash_rows(ngrams), probs), (contexts, 1 - np.bincount(context_codes, probs))


def _look_up(table: LookupTable, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(keys), default)
    indices = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[indices] == keys, values[indices], default)
