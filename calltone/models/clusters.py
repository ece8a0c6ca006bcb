"""Cluster companies by communication style using deterministic k-means.

MLlib's k-means initializes from a sample, so its result depends on the partitioning. Initializing
from the quantile buckets of one feature makes runs reproducible, and can only improve on those buckets.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from calltone.functions.scores import COMPARISON_DECIMALS, settled
from calltone.functions.values import compute_once, array_literal
from calltone.operators.ranking import compute_rank_counts, with_rank_counts
from calltone.reports.tallies import roll_up
from calltone.sources.scratch import materialize

log = logging.getLogger(__name__)

PROFILE_FEATURES = ("finbert_pos", "finbert_neg", "vader_mean", "finbert_avg_conf")

Centres = list[list[float]]


def cluster_companies(tallies_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each company's tone profile with its assigned ``cluster``."""
    profiles_df = materialize(
        roll_up(tallies_df, ["symbol"]).select("symbol", *PROFILE_FEATURES)
    )
    return k_means(profiles_df, PROFILE_FEATURES, num_clusters)


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Add a zero-based ``cluster`` column. No cluster is empty if there are enough distinct points.

    Converges when updating the centroids reassigns at most a ``tolerance`` fraction of the rows.
    Only the centroids are collected to the driver.
    """
    point = array(*map(settled, feature_cols))
    ranked_df = with_rank_counts(
        df, [], feature_cols[0], compute_rank_counts(df, [], feature_cols[0])
    )
    quantile_bucket = expr(f"(at_or_below - 1) * {num_clusters} DIV population").alias(
        "start"
    )
    points_df = materialize(ranked_df.select(point.alias("point"), quantile_bucket))

    means, _ = _recompute_centres(points_df, col("start"), col("start"))
    if not means:
        return df.withColumn("cluster", lit(0))
    # Convergence is checked one iteration later, once an assignment's own centroids show how many
    # rows get reassigned.
    accepted_centroids = means
    prev_assignment = lit(-1)
    all_nonempty = False
    for _ in range(max_iterations):
        centroids = _fill_missing_centres(points_df, means, num_clusters)
        assignment = _nearest_centre(col("point"), centroids)
        means, reassigned_fraction = _recompute_centres(
            points_df, assignment, prev_assignment
        )
        if all_nonempty and reassigned_fraction <= tolerance:
            break
        accepted_centroids = centroids
        prev_assignment = assignment
        all_nonempty = len(means) == len(centroids)
    else:
        log.warning("k-means has not converged after %d iterations", max_iterations)
    return df.withColumn("cluster", _nearest_centre(point, accepted_centroids))


def _distances(point: Column, centroids: Centres) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with(point, centroid, lambda a, b: a - b)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(array_literal(centroids, "array<array<double>>"), squared_distance)


def _nearest_centre(point: Column, centroids: Centres) -> Column:
    position = compute_once(
        _distances(point, centroids), lambda d: array_position(d, array_min(d))
    )
    return (position - 1).cast("int")


def _recompute_centres(
    points_df: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centres, float]:
    """Return the centroid of each non-empty cluster and the fraction of points that were reassigned."""
    axis_stats = (
        points_df.select(
            assignment.alias("group"), prev_assignment.alias("previous"), "point"
        )
        .select("group", "previous", posexplode("point").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(
            avg("value").alias("mean"),
            count("*").alias("size"),
            count_if(col("group") != col("previous")).alias("moved"),
        )
        .collect()
    )
    means: dict[int, list[float]] = {}
    for row in sorted(axis_stats):
        means.setdefault(row.group, []).append(round(row.mean, COMPARISON_DECIMALS + 3))
    reassigned_fraction = sum(row.moved for row in axis_stats) / max(
        1, sum(row.size for row in axis_stats)
    )
    return list(means.values()), reassigned_fraction


def _fill_missing_centres(
    points_df: DataFrame, centroids: Centres, num_clusters: int
) -> Centres:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while len(centroids) < num_clusters:
        distance = array_min(_distances(col("point"), centroids))
        max_distance, farthest_point = points_df.agg(
            F.max(struct(distance, "point"))
        ).first()[0]
        if max_distance == 0:
            break
        centroids = [*centroids, farthest_point]
    return centroids
