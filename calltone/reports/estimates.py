"""Approximate metrics from fixed-size sketches, for datasets where exact ones are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    percentile_approx,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from calltone.functions.scores import settled
from calltone.functions.values import compute_once, array_literal
from calltone.operators.metrics import SCORES
from calltone.reports.gaps import compute_gaps_per_call
from calltone.schemas import CALL_FIELDS, QUARTER
from calltone.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2 ** SKETCH_BITS, with a standard error of 0.8% above that.
SKETCH_BITS = 14


def score_quantiles(
    facts: DataFrame, by: Sequence[str], percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute the block count and approximate percentiles (``vader_p<percent>``) per group."""
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = percentile_approx("sentiment_vader", probabilities, QUANTILE_ACCURACY)
    return facts.groupBy(*by).agg(
        count("*").alias("blocks"),
        *[
            quantiles[i].alias(f"vader_p{percent}")
            for i, percent in enumerate(percentiles)
        ],
    )


def distinct_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct companies, calls and speakers per quarter, per year and overall.

    A null key marks a rollup total. Theta sketches are built once per quarter and then merged.
    They retain the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    entity_hashes = {
        "companies": xxhash64("symbol"),
        "calls": xxhash64(*CALL_FIELDS),
        "speakers": when(isnotnull("speaker"), xxhash64("speaker")),
    }
    quarterly_sketches = facts.groupBy(*QUARTER).agg(
        count("*").alias("blocks"),
        *[
            theta_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in entity_hashes.items()
        ],
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in entity_hashes
    ]
    return quarterly_sketches.rollup(*QUARTER).agg(
        F.sum("blocks").alias("blocks"), *estimates
    )


def gap_percentile(tallies: DataFrame, steps: int = 200) -> DataFrame:
    """Estimate the percentile rank of each call's gaps to within about ``1 / steps``.

    A sketch provides evenly spaced quantiles, and a call's rank is the fraction of them at or
    below its gap. This avoids both a sort and a join.
    """
    gaps = materialize(compute_gaps_per_call(tallies))
    probabilities = array_literal(
        [step / steps for step in range(1, steps + 1)], "array<double>"
    )
    quantile_grids = gaps.agg(
        *[
            percentile_approx(settled(f"{s}_gap"), probabilities, QUANTILE_ACCURACY)
            for s in SCORES
        ]
    ).first()
    percentile_cols = {
        f"{scorer}_percentile": _count_at_or_below(grid or [], settled(f"{scorer}_gap"))
        / steps
        for scorer, grid in zip(SCORES, quantile_grids)
    }
    return gaps.withColumns(percentile_cols)


def _count_at_or_below(grid: list[float], value: Column) -> Column:
    quantiles = array_literal(grid, "array<double>")
    return compute_once(value, lambda x: size(F.filter(quantiles, lambda q: q <= x)))
