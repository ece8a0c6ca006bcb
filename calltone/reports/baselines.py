"""Tone compared with a baseline: the company's own history or its peers in the same quarter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, sqrt, try_divide

from calltone.functions.keys import fiscal_period
from calltone.functions.scores import settled
from calltone.operators.balance import join_aggregate
from calltone.operators.ranking import compute_rank_counts, with_rank_counts
from calltone.reports.tallies import MEAN_COLUMNS, SHARE_COLUMNS, roll_up
from calltone.schemas import CALL_FIELDS, COMPANY_QUARTER, QUARTER
from calltone.sources.scratch import materialize
from calltone.vocabulary import NEGATIVE, NEUTRAL, POSITIVE

_DELTA_COLUMNS = {POSITIVE: "pos_delta", NEUTRAL: "neu_delta", NEGATIVE: "neg_delta"}
# A square root amplifies floating-point error, so deviations are compared at lower precision.
_DEVIATION_DECIMALS = 6


def mix_vs_baseline(tallies: DataFrame, period: Sequence[str] = QUARTER) -> DataFrame:
    """Compute each company's label shares per period and their deltas from its all-time shares."""
    company_window = Window.partitionBy("symbol")
    total_blocks = F.sum("blocks").over(company_window)
    return roll_up(tallies, ["symbol", *period]).select(
        "symbol",
        *period,
        "blocks",
        *[col(measure).alias(share) for measure, share in SHARE_COLUMNS.items()],
        *[
            (
                col(MEAN_COLUMNS[label])
                - F.sum(label).over(company_window) / total_blocks
            ).alias(delta)
            for label, delta in _DELTA_COLUMNS.items()
        ],
    )


def tone_vs_company(tallies: DataFrame, by: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Compare each group's net tone (positive minus negative share) with the company-wide value."""
    groups = roll_up(tallies, by)
    companies = roll_up(groups, ["symbol"]).selectExpr(
        "symbol", "finbert_mean AS company_tone"
    )
    return join_aggregate(groups, companies, ["symbol"]).selectExpr(
        *by,
        "blocks",
        "finbert_mean AS net_tone",
        "company_tone",
        "finbert_mean - company_tone AS tone_delta",
    )


def peer_benchmark(tallies: DataFrame) -> DataFrame:
    """Compare each company's mean FinBERT score with all other companies in the same quarter."""
    metric_cols = ["blocks", "finbert_sum", "finbert_mean"]
    companies = materialize(
        roll_up(tallies, COMPANY_QUARTER).select(*COMPANY_QUARTER, *metric_cols)
    )
    market_totals = companies.groupBy(*QUARTER).agg(
        F.sum("blocks").alias("market_blocks"), F.sum("finbert_sum").alias("market_sum")
    )
    rank_counts = compute_rank_counts(companies, QUARTER, "finbert_mean")
    ranked = with_rank_counts(companies, QUARTER, "finbert_mean", rank_counts)
    peer_mean = expr("try_divide(market_sum - finbert_sum, market_blocks - blocks)")
    return join_aggregate(ranked, market_totals, QUARTER).select(
        *COMPANY_QUARTER,
        "blocks",
        "finbert_mean",
        (col("population") - 1).alias("peers"),
        peer_mean.alias("peer_mean"),
        (col("finbert_mean") - peer_mean).alias("peer_delta"),
        (col("population") - col("at_or_below") + 1).alias("peer_rank"),
    )


def unusually_negative_calls(
    tallies: DataFrame,
    lookback_quarters: int = 8,
    min_history: int = 4,
    max_z: float = -2.0,
) -> DataFrame:
    """Find calls with a FinBERT z-score at or below ``max_z`` against the company's prior quarters.

    History is pre-aggregated by quarter, so the window never buffers a company's individual calls.
    """
    calls = roll_up(tallies, CALL_FIELDS).select(*CALL_FIELDS, "finbert_mean")
    tone = col("finbert_mean")
    moments = calls.groupBy(*COMPANY_QUARTER).agg(
        count("*").alias("n"),
        F.sum(tone).alias("total"),
        F.sum(tone * tone).alias("squares"),
    )
    history_window = (
        Window.partitionBy("symbol")
        .orderBy(fiscal_period())
        .rangeBetween(-lookback_quarters, -1)
    )
    n, total, sum_squares = (
        F.sum(name).over(history_window) for name in ("n", "total", "squares")
    )
    variance = try_divide(sum_squares - total * total / n, n - 1)
    history = moments.select(
        *COMPANY_QUARTER,
        n.alias("history_calls"),
        (total / n).alias("history_mean"),
        sqrt(greatest(variance, lit(0.0))).alias("history_sd"),
    ).filter(
        (col("history_calls") >= min_history)
        & (settled("history_sd", _DEVIATION_DECIMALS) > 0)
    )
    z_score = try_divide(tone - col("history_mean"), "history_sd").alias("z_score")
    return (
        join_aggregate(calls, history, COMPANY_QUARTER)
        .select(*calls.columns, "history_calls", "history_mean", "history_sd", z_score)
        .filter(settled("z_score", _DEVIATION_DECIMALS) <= max_z)
    )
