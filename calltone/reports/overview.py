"""KPIs and sentiment label distributions for any grouping."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from calltone.functions.scores import BADGE_TIERS, BadgeTier, confidence_badge
from calltone.operators.roles import SECTION
from calltone.reports.tallies import (
    KPI_COLUMNS,
    roll_up,
    roll_up_calls,
    sum_aggregates,
    with_means,
)
from calltone.schemas import CALL_FIELDS, COMPANY_QUARTER
from calltone.vocabulary import LABELS


def compute_kpis(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute call and block counts, both mean scores and mean confidence per group."""
    return roll_up_calls(tallies, by).select(*by, *KPI_COLUMNS)


def assign_reliability_badges(
    tallies: DataFrame, by: Sequence[str], tiers: Sequence[BadgeTier] = BADGE_TIERS
) -> DataFrame:
    """Assign each group a reliability badge based on sample size and mean confidence."""
    badge = confidence_badge(col("blocks"), col("finbert_avg_conf"), tiers).alias(
        "badge"
    )
    return roll_up_calls(tallies, by).select(
        *by, "calls", "blocks", "finbert_avg_conf", badge
    )


def compute_sentiment_distribution(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and label, with its block count and share of the group's blocks."""
    groups = roll_up(tallies, by).withColumnRenamed("blocks", "total")
    buckets = groups.unpivot([*by, "total"], list(LABELS), "bucket", "blocks")
    return buckets.select(
        *by, "bucket", "blocks", try_divide("blocks", "total").alias("share")
    )


def build_kpi_cube(tallies: DataFrame) -> DataFrame:
    """Build a KPI cube over symbol, year, quarter and section; a null dimension means all values.

    A call has one symbol, year and quarter, so call counts are additive across those dimensions.
    Only section must be resolved at call level; the cube then expands company-quarter aggregates.
    """
    call_section_keys = [*CALL_FIELDS, SECTION]
    calls = (
        roll_up(tallies, call_section_keys)
        .groupingSets([call_section_keys, list(CALL_FIELDS)], *call_section_keys)
        .agg(*sum_aggregates())
    )
    dimensions = [*COMPANY_QUARTER, SECTION]
    totals = (
        roll_up(calls, dimensions, count("*").alias("calls"))
        .groupingSets(
            [[*subset, SECTION] for subset in _subsets(COMPANY_QUARTER)], *dimensions
        )
        .agg(F.sum("calls").alias("calls"), *sum_aggregates())
    )
    return with_means(totals).select(*dimensions, *KPI_COLUMNS)


def _subsets(names: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]
