"""Exact running totals, ranks and medians over groups too large for one task.

A standard window function processes a whole group in one task. These operators split each group
into ordered buckets, apply the window within each, and add the preceding buckets' sum as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from calltone.functions.scores import settled
from calltone.operators.balance import join_aggregate
from calltone.sources.scratch import materialize

# ``settled`` rounds to multiples of 1e-9, so a bucket holds at most 100,000 distinct values.
# Scores and gaps lie between -2 and 2, so they span at most 40,001 buckets.
_SLICES_PER_UNIT = 10_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<col>`` (inclusive) and ``total_<col>`` for each of ``sum_cols``.

    ``bucket`` must be non-decreasing in ``order_col``, and neither it nor the keys may be null.
    Each window partition holds either one bucket of a group or one row per bucket.
    """
    bucketed_df = df.withColumn("_slice", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "_slice",
            *[
                zeroifnull(F.sum(name).over(preceding)).alias(f"running_{name}")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return (
        bucketed_df.join(offsets, [*keys, "_slice"])
        .withColumns(running_sums)
        .drop("_slice")
    )


def compute_rank_counts(
    population: DataFrame,
    keys: Sequence[str],
    score_col: str,
    outsiders: DataFrame | None = None,
) -> DataFrame:
    """Count the rows ``at_or_below`` each distinct score in a group, and its total ``population``.

    Null scores are excluded. Scores in ``outsiders`` are ranked but do not affect the counts.
    """

    def weight_scores(df: DataFrame, weight: int) -> DataFrame:
        scored_df = df.filter(isnotnull(score_col))
        return scored_df.select(
            *keys, settled(score_col).alias("point"), lit(weight).alias("members")
        )

    weighted_df = weight_scores(population, 1)
    if outsiders is not None:
        weighted_df = weighted_df.union(weight_scores(outsiders, 0))
    histogram = weighted_df.groupBy(*keys, "point").agg(
        F.sum("members").alias("members")
    )
    bucket = floor(col("point") * _SLICES_PER_UNIT)
    return running_totals(histogram, keys, "point", bucket, ["members"]).select(
        *keys,
        "point",
        col("running_members").alias("at_or_below"),
        col("total_members").alias("population"),
    )


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_counts: DataFrame
) -> DataFrame:
    """Left join the two counts from ``compute_rank_counts`` onto each row by group and score."""
    keyed_df = df.withColumn("point", settled(score_col))
    return join_aggregate(keyed_df, rank_counts, [*keys, "point"], "left").drop("point")


def sliced_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group, for groups of any size."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("members"))
    return histogram_medians(histogram, keys, value_col, "members").drop("members")


def histogram_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's total count and exact ``median`` from one row per group and value."""
    cumulative_df = _cumulative_counts(histogram, keys, value_col, count_col)
    cum_count = col(f"running_{count_col}")
    total = col(f"total_{count_col}")
    middle_df = cumulative_df.filter(
        (2 * cum_count >= total) & (2 * (cum_count - col(count_col)) <= total)
    )
    return middle_df.groupBy(*keys).agg(
        F.max(total).alias(count_col), avg(value_col).alias("median")
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Like ``histogram_medians``, but with one exact quantile column per ``probabilities`` key.

    Quantiles that fall between two observations are linearly interpolated.
    """
    if not all(0 <= prob <= 1 for prob in probabilities.values()):
        raise ValueError("The share of a quantile must lie in [0, 1]")
    cum_count = col(f"running_{count_col}")
    total = col(f"total_{count_col}")

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(cum_count > rank, col(value_col)))

    def quantile(prob: float) -> Column:
        low, high = (
            value_at_rank(round_fn(prob * (total - 1))) for round_fn in (floor, ceil)
        )
        return low + (prob * (F.max(total) - 1)) % 1 * (high - low)

    agg_exprs = [quantile(prob).alias(name) for name, prob in probabilities.items()]
    return (
        _cumulative_counts(histogram, keys, value_col, count_col)
        .groupBy(*keys)
        .agg(F.max(total).alias(count_col), *agg_exprs)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a one-based row number in ``position``.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so retries and both consumers see the same ones.
    partitioned_df = histogram.repartitionByRange(*keys, value_col).withColumn(
        "_range", spark_partition_id()
    )
    return running_totals(
        materialize(partitioned_df), keys, value_col, col("_range"), [count_col]
    )
