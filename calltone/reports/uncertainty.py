"""Confidence intervals for group sentiment, using a Poisson bootstrap over calls.

Blocks within a call are correlated, so whole calls are resampled. Each resample gives a call a
Poisson weight derived from its hash. No task needs to see a whole group, and resamples are sums
that can be partially aggregated before the shuffle.

Scores are summed in fixed point. These sums are order-independent, so results are identical
across reruns, row orders and partitionings.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    rint,
    sequence,
    when,
    xxhash64,
)

from calltone.functions.scores import settled
from calltone.operators.balance import get_target_partitions
from calltone.operators.roles import ROLE
from calltone.reports.trends import qoq_change
from calltone.schemas import CALL_FIELDS, QUARTER
from calltone.vocabulary import ANALYST, MANAGEMENT

# Fixed-point scales: a lexicon score is split into coarse units and a remainder in fine units.
_COARSE_PER_ONE, _FINE_PER_COARSE = 10**4, 10**8
_SUM_COLUMNS = ("blocks", "coarse", "fine", "finbert_sum")
_MEAN_EXPRESSIONS = {
    "vader": f"(coarse + fine / {_FINE_PER_COARSE}) / {_COARSE_PER_ONE} / blocks",
    "finbert": "finbert_sum / blocks",
}
# The probability of a larger count is below 1e-10.
_MAX_POISSON_COUNT = 12


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings: confidence ``level``, number of resamples and random seed."""

    level: float = 0.95
    resamples: int = 1_000
    seed: int = 0

    def means(self, tallies: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute the ``vader`` and ``finbert`` means for each group and non-empty ``resample``.

        Resample 0 is the original sample. A call has the same weight in every group it belongs to.
        """
        spark = tallies.sparkSession
        scaled = col("vader_sum") * _COARSE_PER_ONE
        fixed_point_cols = {
            "coarse": rint(scaled),
            "fine": rint((scaled - rint(scaled)) * _FINE_PER_COARSE),
        }
        calls_df = (
            tallies.withColumns(fixed_point_cols)
            .groupBy(*dict.fromkeys([*by, *CALL_FIELDS]))
            .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
            .select(
                *by,
                *_SUM_COLUMNS,
                xxhash64(lit(self.seed), *CALL_FIELDS).alias("_call"),
            )
        )
        return (
            # Range partitioning splits large groups and co-locates small ones for map-side aggregation.
            calls_df.repartitionByRange(get_target_partitions(spark), *by, "_call")
            .withColumn("resample", explode(sequence(lit(0), lit(self.resamples))))
            .withColumn("_draw", xxhash64("_call", "resample"))
            .withColumn(
                "_count",
                when(col("resample") == 0, 1).otherwise(_poisson(col("_draw"))),
            )
            .groupBy(*by, "resample")
            .agg(
                F.count("*").alias("calls"),
                *[expr(f"sum(_count * {name}) AS {name}") for name in _SUM_COLUMNS],
            )
            .filter("blocks > 0")
            .withColumns(
                {
                    scorer: expr(mean_expr)
                    for scorer, mean_expr in _MEAN_EXPRESSIONS.items()
                }
            )
        )

    def bounded(
        self, resampled_df: DataFrame, by: Sequence[str], statistic: str
    ) -> DataFrame:
        """Return each group's size and per-scorer estimate and percentile bounds (null if ``calls`` is 1)."""
        is_observed = col("resample") == 0
        quantiles = [(1 - self.level) / 2, (1 + self.level) / 2]
        aggregates = [
            F.max("calls").alias("calls"),
            F.max(when(is_observed, col("blocks"))).alias("blocks"),
        ]
        for scorer in _MEAN_EXPRESSIONS:
            bounds = when(
                F.max("calls") > 1,
                percentile(when(~is_observed, col(scorer)), quantiles),
            )
            aggregates.append(
                F.max(when(is_observed, col(scorer))).alias(f"{scorer}_{statistic}")
            )
            aggregates += [
                bounds[0].alias(f"{scorer}_low"),
                bounds[1].alias(f"{scorer}_high"),
            ]
        return resampled_df.groupBy(*by).agg(*aggregates)


def compute_tone_intervals(
    tallies: DataFrame,
    by: Sequence[str],
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute ``calls``, ``blocks`` and each scorer's mean and confidence interval per group.

    Empty resamples are excluded. Groups with a single call have null bounds.
    """
    return bootstrap.bounded(bootstrap.means(tallies, by), by, "mean")


def compute_company_and_quarter_intervals(tallies: DataFrame) -> DataFrame:
    """Compute confidence intervals per company and per fiscal quarter, keyed by ``scope`` and ``item``."""
    scopes = create_map(
        lit("company"), col("symbol"), lit("quarter"), concat_ws("Q", *QUARTER)
    )
    return compute_tone_intervals(
        tallies.select("*", explode(scopes).alias("scope", "item")), ["scope", "item"]
    )


def compute_gap_intervals(
    tallies: DataFrame,
    by: Sequence[str],
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute each scorer's pooled management-minus-analyst gap and its interval per group with both roles.

    Both roles of a call are resampled together, so shared call-level sentiment does not widen the
    interval. ``calls`` is the smaller of the two roles' call counts. ``is_clear`` is true when both
    scorers' intervals lie entirely on the same side of zero.
    """

    def get_role_value(role: str, column: str) -> Column:
        return F.max(when(col(ROLE) == role, col(column)))

    gaps_df = (
        bootstrap.means(
            tallies.filter(col(ROLE).isin(MANAGEMENT, ANALYST)), [*by, ROLE]
        )
        .groupBy(*by, "resample")
        .agg(
            F.min("calls").alias("calls"),
            F.sum("blocks").alias("blocks"),
            *[
                (
                    get_role_value(MANAGEMENT, scorer) - get_role_value(ANALYST, scorer)
                ).alias(scorer)
                for scorer in _MEAN_EXPRESSIONS
            ],
        )
        .filter(isnotnull("finbert"))
    )
    return _with_significance_flag(bootstrap.bounded(gaps_df, by, "gap"))


def compute_momentum_intervals(
    tallies: DataFrame,
    by: Sequence[str] = (),
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute each scorer's QoQ change and its confidence interval per group and fiscal quarter.

    A quarter is omitted if the previous one is missing. ``calls`` is the smaller of the two
    quarters' call counts, and ``blocks`` is the current quarter's block count. See
    ``compute_gap_intervals`` for ``is_clear``.
    """
    partition_keys = [*by, "resample"]
    previous_calls = col("calls") - qoq_change("calls", partition_keys)
    qoq_cols = {
        scorer: qoq_change(scorer, partition_keys) for scorer in _MEAN_EXPRESSIONS
    }
    qoq_df = (
        bootstrap.means(tallies, [*by, *QUARTER])
        .withColumns({**qoq_cols, "calls": least("calls", previous_calls)})
        .filter(isnotnull("finbert"))
    )
    return _with_significance_flag(bootstrap.bounded(qoq_df, [*by, *QUARTER], "qoq"))


def _with_significance_flag(intervals_df: DataFrame) -> DataFrame:
    lower_bound = least("vader_low", "finbert_low")
    upper_bound = greatest("vader_high", "finbert_high")
    is_significant = (settled(lower_bound) > 0) | (settled(upper_bound) < 0)
    return intervals_df.withColumn("is_clear", is_significant.eqNullSafe(True))


def _poisson(draw: Column) -> Column:
    """Map a uniform signed 64-bit integer to a Poisson(1) variate by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = [
        when(draw < int(probability * 2**64) - 2**63, count)
        for count, probability in enumerate(cdf)
    ]
    return coalesce(*cases, lit(_MAX_POISSON_COUNT))
