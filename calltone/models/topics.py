"""Topic modelling of calls with probabilistic latent semantic analysis (Hofmann, 1999).

Words are hashed into a fixed number of features, which bounds the model size without truncating the
vocabulary. Each expectation-maximisation pass scans all blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from calltone.functions.text import has_min_words, split_lowercase_words
from calltone.operators.balance import join_aggregate
from calltone.operators.metrics import SCORES
from calltone.operators.ranking import top_per_group
from calltone.operators.word_counts import word_counts
from calltone.schemas import QUARTER
from calltone.sources.scratch import materialize

NUM_FEATURES = 2**18
# Sentinel topic ID for words that are too common to belong to any topic.
UNASSIGNED = -1

_ITERATIONS_PER_BLOCK = 8
_BLOCKS_PER_BATCH = 256


def learn_topics(
    blocks: DataFrame,
    topics: int = 10,
    max_block_share: float = 0.15,
    passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit the topic model and return the ``weight`` (expected count) of each ``word`` per ``topic``.

    A word in more than ``max_block_share`` of the blocks has all its weight in ``UNASSIGNED``.
    """
    spark = blocks.sparkSession
    text = col("clean_text")
    hashed_words = transform(split_lowercase_words(text), _feature_index).alias(
        "features"
    )
    documents = materialize(blocks.filter(has_min_words(text)).select(hashed_words))
    doc_features = documents.select(
        explode(array_distinct("features")).alias("feature")
    )
    selected = (
        doc_features.groupBy("feature")
        .count()
        .filter(col("count") <= max_block_share * blocks.count())
    )
    # Here and below, at most one row per feature is collected to the driver.
    features = np.sort(selected.toArrow()["feature"].to_numpy())
    weights = np.random.default_rng(seed).exponential(size=(len(features), topics))
    topic_cols = [f"topic_{topic}" for topic in range(topics)]
    schema = ", ".join(["feature long", *(f"{name} double" for name in topic_cols)])
    for _ in range(passes if len(features) else 0):
        model = spark.sparkContext.broadcast((features, weights / weights.sum(axis=0)))
        expected_counts = documents.mapInArrow(
            partial(_compute_expected_counts, model, topic_cols), schema
        )
        totals = (
            expected_counts.groupBy("feature")
            .sum(*topic_cols)
            .toArrow()
            .sort_by("feature")
        )
        weights = np.column_stack(totals.columns[1:]) + 1e-9
        model.destroy()

    shares = (weights / weights.sum(axis=1, keepdims=True)).T
    shares_df = spark.createDataFrame(
        pa.table([features, *shares], ["feature", *topic_cols]), schema
    )
    share_array = when(isnotnull(topic_cols[0]), array(*topic_cols))
    return materialize(
        word_counts(blocks, [])
        .join(shares_df, _feature_index(col("word")) == col("feature"), "left")
        .select(
            "word", "occurrences", posexplode_outer(share_array).alias("topic", "share")
        )
        .fillna({"topic": UNASSIGNED, "share": 1.0})
        .selectExpr("word", "topic", "occurrences * share AS weight")
    )


def topic_trend(
    facts: DataFrame,
    topic_words: DataFrame,
    by: Sequence[str] = QUARTER,
    shown_words: int = 8,
) -> DataFrame:
    """Return the ``top_words``, ``share`` of words and mean sentiment for each group and topic.

    Each word occurrence is split across topics in proportion to the word's weights and takes its
    block's scores. ``words`` sums these fractional counts. Topic ``UNASSIGNED`` holds the remainder.
    """
    topic_fraction = col("weight") / F.sum("weight").over(Window.partitionBy("word"))
    top_words = (
        top_per_group(topic_words, ["topic"], [desc("weight"), "word"], shown_words)
        .groupBy("topic")
        .agg(
            expr("listagg(word, ' ') WITHIN GROUP (ORDER BY position)").alias(
                "top_words"
            )
        )
    )
    word_count = F.sum(col("part") * col("occurrences"))
    means = {
        f"{name}_mean": F.sum(col("part") * col(s)) / word_count
        for name, s in SCORES.items()
    }
    share = col("words") / F.sum("words").over(Window.partitionBy(*by))
    word_stats = word_counts(facts, by, sums=list(SCORES.values()))
    return (
        join_aggregate(
            word_stats, topic_words.withColumn("part", topic_fraction), ["word"]
        )
        .groupBy(*by, "topic")
        .agg(
            word_count.alias("words"),
            *[mean.alias(name) for name, mean in means.items()],
        )
        .join(top_words, "topic")
        .select(*by, "topic", "top_words", "words", share.alias("share"), *means)
    )


def _feature_index(word: Column) -> Column:
    return pmod(xxhash64(word), lit(NUM_FEATURES))


def _compute_expected_counts(
    model: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step: fit each block's topic mixture and sum expected counts per feature and topic."""
    features, feature_probs = model.value
    feature_to_row = np.full(NUM_FEATURES, -1)
    feature_to_row[features] = np.arange(len(features))
    counts = np.zeros_like(feature_probs)
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
            feature_lists = batch["features"].slice(offset, _BLOCKS_PER_BATCH)
            row_indices = feature_to_row[feature_lists.flatten().to_numpy()]
            parent_indices = pc.list_parent_indices(feature_lists).to_numpy()[
                row_indices >= 0
            ]
            _, starts, block_indices = np.unique(
                parent_indices, return_index=True, return_inverse=True
            )
            likelihood = feature_probs[row_indices[row_indices >= 0]]
            posteriors = np.ones_like(likelihood)
            for _ in range(_ITERATIONS_PER_BLOCK):
                posteriors = (
                    likelihood * np.add.reduceat(posteriors, starts)[block_indices]
                )
                posteriors /= posteriors.sum(axis=1, keepdims=True)
            np.add.at(counts, row_indices[row_indices >= 0], posteriors)
    is_observed = counts.any(axis=1)
    yield pa.record_batch(
        [features[is_observed], *counts[is_observed].T], ["feature", *names]
    )
