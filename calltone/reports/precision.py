"""Precision badges based on margin of error, and the block counts required to reach them.

The standard reliability badge uses fixed block count thresholds. Blocks within a call are
correlated, so their count says little about sampling error. Here a group's *margin* is the
half-width of its bootstrap confidence interval, using the scorer with the wider interval.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from calltone.functions.scores import BADGE_TIERS, LOWEST_BADGE, BadgeTier, settled
from calltone.operators.ranking import histogram_quantiles
from calltone.reports.uncertainty import BootstrapConfig, compute_tone_intervals


class PrecisionTier(NamedTuple):
    """A badge and the maximum margin of error that qualifies for it."""

    badge: str
    max_margin: float


PRECISION_TIERS = (PrecisionTier("High", 0.1), PrecisionTier("Medium", 0.2))
# With fewer calls, bootstrap resamples vary too little and give misleadingly narrow intervals.
MIN_CALLS = 10
# Fraction of groups for which a calibrated threshold must be sufficient.
TARGET_PASS_RATE = 0.9


def assign_precision_badges(
    tallies: DataFrame,
    by: Sequence[str],
    tiers: Sequence[PrecisionTier] = PRECISION_TIERS,
    min_calls: int = MIN_CALLS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute each group's ``margin``, first qualifying ``badge`` and ``calls_needed`` for the top tier.

    Margins scale with 1 / sqrt(calls). Groups with fewer than ``min_calls`` calls get the lowest
    badge, with null ``margin`` and ``calls_needed``.
    """
    margin = col("margin")
    badge_cases = [
        when(settled(margin) <= max_margin, badge) for badge, max_margin in tiers
    ]
    required_calls = _required_sample_size(col("calls"), lit(tiers[0].max_margin))
    return _compute_error_margins(tallies, by, min_calls, bootstrap).withColumns(
        {
            "badge": coalesce(*badge_cases, lit(LOWEST_BADGE)),
            "calls_needed": when(
                margin.isNotNull(), greatest(required_calls, lit(min_calls))
            ),
        }
    )


def estimate_badge_thresholds(
    tallies: DataFrame,
    by: Sequence[str],
    tiers: Sequence[PrecisionTier] = PRECISION_TIERS,
    pass_rate: float = TARGET_PASS_RATE,
    min_calls: int = MIN_CALLS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Estimate the ``min_blocks`` at which a ``pass_rate`` fraction of groups would qualify for each badge.

    Only groups with at least ``min_calls`` calls are measured and counted in ``groups``. If there are
    none, the result is empty.
    """
    tier_structs = [
        struct(*[lit(v).alias(name) for name, v in tier._asdict().items()])
        for tier in tiers
    ]
    histogram = (
        _compute_error_margins(tallies, by, min_calls, bootstrap)
        .filter(isnotnull("margin"))
        .select("blocks", "margin", inline(array(*tier_structs)))
        .groupBy(
            *PrecisionTier._fields,
            _required_sample_size(col("blocks"), col("max_margin")).alias("needed")
        )
        .agg(count("*").alias("groups"))
    )
    thresholds = histogram_quantiles(
        histogram, PrecisionTier._fields, "needed", "groups", {"min_blocks": pass_rate}
    )
    return thresholds.withColumn("min_blocks", ceil(settled("min_blocks")))


def calibrate_grades(
    thresholds: DataFrame, tiers: Sequence[BadgeTier] = BADGE_TIERS
) -> tuple[BadgeTier, ...]:
    """Return ``tiers`` with ``min_blocks`` taken from ``estimate_badge_thresholds`` where available."""
    estimates = dict(thresholds.select("badge", "min_blocks").collect())
    return tuple(
        tier._replace(min_blocks=estimates.get(tier.badge, tier.min_blocks))
        for tier in tiers
    )


def _compute_error_margins(
    tallies: DataFrame, by: Sequence[str], min_calls: int, bootstrap: BootstrapConfig
) -> DataFrame:
    width = expr("greatest(vader_high - vader_low, finbert_high - finbert_low)")
    margin = when(col("calls") >= min_calls, width / 2).alias("margin")
    return compute_tone_intervals(tallies, by, bootstrap).select(
        *by, "calls", "blocks", margin
    )


def _required_sample_size(sample_size: Column, max_margin: Column) -> Column:
    return ceil(settled(sample_size * F.pow(col("margin") / max_margin, 2)))
