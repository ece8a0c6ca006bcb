"""Importance resampling of documents towards a target corpus (DSIR; Xie et al., 2023).

Both corpora are reduced to counts of hashed word n-grams. Each hash bucket gets the log ratio of
its target probability to its corpus probability (natural log, fixed point with a scale of 1000).
A document's importance weight is the mean log ratio of its features. Adding Gumbel noise and
taking the top k samples without replacement, in proportion to importance.

Texts are scanned once and never shuffled; their features are kept packed for counting and scoring.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    floor,
    format_string,
    isnotnull,
    lit,
    log,
    row_number,
    sha2,
    substring,
    when,
)

from calltone.llm.documents import (
    run_kernel,
    to_struct_array,
    text_hash,
    join_document_results,
)
from calltone.llm.word_payloads import hash_ngrams
from calltone.sources.scratch import Workspace, stored

SAMPLE_FRACTION = 0.1
MAX_WORDS = 2
BUCKETS = 10_000
MIN_WORDS = 20
# Bucket ids are stored in two bytes. This also bounds the in-memory counts and log ratios.
MAX_BUCKETS = 2**16

_BUCKET_DTYPE = np.dtype("<u2")
_FIXED_POINT_SCALE = 1000


class Divergence(NamedTuple):
    """KL divergence of the target's features from the full ``corpus`` and from the ``drawn`` sample."""

    corpus: float
    drawn: float


def resample_by_importance(
    documents: DataFrame,
    target: DataFrame,
    share: float = SAMPLE_FRACTION,
    seed: int = 0,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add ``n_features``, ``weight``, ``score`` and, for sampled documents, ``rank``.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. Features are all
    n-grams of 1 to ``max_words`` words, hashed with CRC-32, and bucket counts use add-one
    smoothing. The score is the weight plus noise that depends only on the seed and the id. Among
    documents with at least ``min_words`` words, the top ``share`` by score (rounded down) is
    sampled and ranked from 1. Ties go to the smaller id.

    Every row is returned and scored on its full text; empty input gives empty output. A null or
    wordless text has no features and weight 0. An empty ``target`` is treated as a uniform
    distribution. Duplicate rows each contribute to the corpus counts, but are sampled as one
    document and share its rank. Null ids sort last in ties, and their noise is seeded by the text hash.
    """
    if not (0 <= share <= 1 and max_words >= 1 and 1 <= buckets <= MAX_BUCKETS):
        raise ValueError(
            f"Expected a share in [0, 1], at least one word and 1 to {MAX_BUCKETS} buckets"
        )
    features = _extract_features(max_words, buckets).alias("features")
    with Workspace() as workspace:
        featurized = documents.select("doc_id", text_hash(), features)
        featurized = workspace.store(
            featurized.select("doc_id", "text_hash", "features.*")
        )
        target_counts = _bucket_counts(
            target.select(features).select("features.*"), buckets
        )
        weighted = featurized.select(
            "doc_id",
            "text_hash",
            "n_features",
            _importance_weight(
                featurized,
                _log_ratios(target_counts, _bucket_counts(featurized, buckets)),
            ).alias("weight"),
            (col("n_words") >= min_words).alias("is_eligible"),
        )
        scored = workspace.store(
            weighted.distinct().withColumn("score", col("weight") + _gumbel_noise(seed))
        )
        results = stored(
            _rank_by_score(scored, Fraction(share).limit_denominator(10**9))
        )
    return join_document_results(
        documents, results, lambda result: result.dropFields("doc_id", "text_hash")
    )


def measure_divergence(
    resampled: DataFrame,
    target: DataFrame,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
) -> Divergence:
    """Measure how well the output of ``resample_by_importance`` matches the target, without training.

    Both values are Kullback-Leibler divergences in nats, computed from the full text of every row
    with add-one smoothing. A good sample has a much lower divergence than the corpus. Null texts
    are ignored, and a dataset without features is treated as a uniform distribution.
    """
    if not (max_words >= 1 and 1 <= buckets <= MAX_BUCKETS):
        raise ValueError(f"Expected at least one word and 1 to {MAX_BUCKETS} buckets")
    features = _extract_features(max_words, buckets).alias("features")
    is_sampled = isnotnull("rank")
    target_counts, sampled_counts, unsampled_counts = (
        np.array(
            _bucket_counts(texts.select(features).select("features.*"), buckets), float
        )
        for texts in (
            target,
            resampled.filter(is_sampled),
            resampled.filter(~is_sampled),
        )
    )
    target_probs, *distributions = (
        (counts + 1) / (counts.sum() + buckets)
        for counts in (target_counts, sampled_counts + unsampled_counts, sampled_counts)
    )
    return Divergence(
        *(float(target_probs @ np.log(target_probs / probs)) for probs in distributions)
    )


def _extract_features(max_words: int, buckets: int) -> Column:
    def extract(texts: pa.Array) -> pa.Array:
        checksums, sizes, word_counts = hash_ngrams(texts, max_words)
        offsets = np.append(0, np.cumsum(sizes) * _BUCKET_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer((checksums % buckets).astype(_BUCKET_DTYPE)),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
        return to_struct_array(n_words=word_counts, n_features=sizes, buckets=packed)

    return run_kernel(
        extract, "n_words long, n_features long, buckets binary", col("text")
    )


def _unpack_buckets(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), _BUCKET_DTYPE)


def _bucket_counts(featurized: DataFrame, buckets: int) -> list[int]:
    """Count features per bucket. Each task emits one partial count per bucket, which avoids skew."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(_unpack_buckets(batch["buckets"]), minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
        )

    partial_counts = featurized.select("buckets").mapInArrow(
        count_partition, "bucket long, features long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("features").collect())
    return [totals.get(bucket, 0) for bucket in range(buckets)]


def _log_ratios(target_counts: list[int], corpus_counts: list[int]) -> np.ndarray:
    target_total, corpus_total = (
        float(sum(counts) + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (
        (n_target + 1) * corpus_total / ((n_corpus + 1) * target_total)
        for n_target, n_corpus in zip(target_counts, corpus_counts)
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def _importance_weight(featurized: DataFrame, log_ratios: np.ndarray) -> Column:
    broadcast_ratios = featurized.sparkSession.sparkContext.broadcast(log_ratios)

    def mean_log_ratio(packed: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(packed).to_numpy().astype(np.int64)
            // _BUCKET_DTYPE.itemsize
        )
        prefix_sums = np.append(
            0, np.cumsum(broadcast_ratios.value[_unpack_buckets(packed)])
        )
        return pa.array(
            np.diff(prefix_sums[np.cumsum(sizes)], prepend=0) // np.maximum(sizes, 1)
        )

    return run_kernel(mean_log_ratio, "long", col("buckets"))


def _gumbel_noise(seed: int) -> Column:
    doc_key = coalesce(
        col("doc_id").cast("string"), format_string("text %d", "text_hash")
    )
    digest = sha2(concat(lit(f"{seed}:"), doc_key), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def _rank_by_score(scored: DataFrame, share: Fraction) -> DataFrame:
    """Rank each sampled document as the count of higher-scoring ones plus its row number among ties."""
    # Scores are logarithms scaled by 1000, so there are under 120,000 distinct values at any corpus size.
    histogram = (
        scored.filter("is_eligible")
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    counts = histogram["count"].to_numpy()
    sample_size = math.floor(share * int(counts.sum()))
    offsets = np.cumsum(counts) - counts
    score_offsets = pa.table({"score": histogram["score"], "ahead": offsets}).filter(
        offsets < sample_size
    )
    is_candidate = col("is_eligible") & (
        col("score") >= min(score_offsets["score"].to_pylist(), default=math.inf)
    )
    tie_rank = row_number().over(
        Window.partitionBy("score").orderBy(asc_nulls_last("doc_id"), "text_hash")
    )
    candidates = (
        scored.filter(is_candidate)
        .join(broadcast(scored.sparkSession.createDataFrame(score_offsets)), "score")
        .withColumn("rank", col("ahead") + tie_rank)
        .withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    )
    all_rows = scored.filter(~is_candidate).unionByName(
        candidates, allowMissingColumns=True
    )
    return all_rows.drop("is_eligible", "ahead")
