"""Train a linear text classifier in a single pass using multinomial naive Bayes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln

from calltone.models.linear import BIAS_TOKEN
from calltone.operators.word_counts import word_counts
from calltone.sources.scratch import materialize

# Bias for a label with no training examples, low enough that the label is never predicted.
_UNSEEN_LABEL_BIAS = -1e9


def train_weights(
    train_df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    text_col: str = "clean_text",
    smoothing: float = 0.5,
) -> DataFrame:
    """Train a ``LinearModel`` weight table that predicts ``label_col`` from untruncated texts.

    Uses a uniform prior so that rare labels are detected as reliably as common ones.
    ``smoothing`` is the interpolation weight of the pooled word distribution in each label's
    distribution. Unlike a fixed pseudo-count, it treats small and large classes equally.
    """
    counts_df = materialize(
        word_counts(
            train_df.filter(col(label_col).isin(*labels)), [label_col], text_col
        )
        .filter(col("word") != BIAS_TOKEN)
        .groupBy(col("word").alias("token"))
        .pivot(label_col, list(labels))
        .sum("occurrences")
        .fillna(0)
    )
    label_totals = (
        counts_df.agg(*[F.sum(label).alias(label) for label in labels]).first().asDict()
    )
    pooled_prob = sum(map(col, labels)) / max(
        1, sum(total or 0 for total in label_totals.values())
    )
    weights, biases = [], []
    for label, total in label_totals.items():
        lift = col(label) / (total or 1) / pooled_prob
        weights.append(ln((1 - smoothing) * lift + smoothing).alias(f"w_{label}"))
        biases.append(lit(0.0 if total else _UNSEEN_LABEL_BIAS))
    bias_df = train_df.sparkSession.range(0, 1, 1, 1).select(lit(BIAS_TOKEN), *biases)
    return counts_df.select("token", *weights).union(bias_df)
