"""Sentiment trends by fiscal quarter. Windows run over quarterly aggregates, never call-level rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    max_by,
    min_by,
    row_number,
    when,
)

from calltone.functions.keys import fiscal_period
from calltone.functions.scores import confidence_badge, settled
from calltone.operators.metrics import SCORES
from calltone.reports.extremes import best_call, worst_call
from calltone.reports.tallies import (
    KPI_COLUMNS,
    SHARE_COLUMNS,
    roll_up,
    roll_up_calls,
    sum_aggregates,
    with_means,
)
from calltone.schemas import CALL_FIELDS, COMPANY_QUARTER, QUARTER


def qoq_change(column: str, by: Sequence[str]) -> Column:
    """Return the change from the previous fiscal quarter, or null if that quarter is missing."""
    previous_quarter = (
        Window.partitionBy(*by).orderBy(fiscal_period()).rangeBetween(-1, -1)
    )
    return col(column) - F.max(column).over(previous_quarter)


def sentiment_trend(tallies: DataFrame) -> DataFrame:
    """Compute quarterly KPIs per company, plus overall totals with scope 'all' and symbol ''."""
    quarterly_df = (
        roll_up(tallies, CALL_FIELDS)
        .groupingSets([list(COMPANY_QUARTER), list(QUARTER)], *COMPANY_QUARTER)
        .agg(
            grouping("symbol").alias("is_total"),
            count("*").alias("calls"),
            *sum_aggregates(),
        )
    )
    scope = when(col("is_total") == 1, "all").otherwise("company").alias("scope")
    return (
        with_means(quarterly_df)
        .select(scope, *COMPANY_QUARTER, *KPI_COLUMNS)
        .fillna({"symbol": ""})
    )


def compute_momentum(tallies: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute mean VADER and FinBERT scores and their QoQ changes per group and quarter."""
    quarterly_df = _with_qoq_changes(roll_up(tallies, [*by, *QUARTER]), by)
    return quarterly_df.select(
        *by,
        *QUARTER,
        "blocks",
        "vader_mean",
        "finbert_mean",
        "vader_qoq",
        "finbert_qoq",
    )


def build_momentum_overview(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize each quarter's volume, QoQ changes, label shares, best and worst calls, and confidence badge."""
    quarterly_df = roll_up_calls(tallies, [*by, *QUARTER], best_call(), worst_call())
    return _with_qoq_changes(quarterly_df, by).select(
        *by,
        *QUARTER,
        "calls",
        "blocks",
        "vader_qoq",
        "finbert_qoq",
        *[col(measure).alias(share) for measure, share in SHARE_COLUMNS.items()],
        col("best.call_key").alias("best_call_key"),
        col("worst.call_key").alias("worst_call_key"),
        confidence_badge(col("blocks"), col("finbert_avg_conf")).alias("badge"),
    )


def review_queue(
    tallies: DataFrame, limit: int = 20, min_blocks: int = 10
) -> DataFrame:
    """Return the company quarters with the largest absolute FinBERT QoQ change, each with its worst call."""
    quarterly_df = _with_qoq_changes(
        roll_up_calls(tallies, COMPANY_QUARTER, worst_call()), ["symbol"]
    )
    sort_order = [F.abs(settled("finbert_qoq")).desc(), *COMPANY_QUARTER]
    return (
        quarterly_df.filter(isnotnull("finbert_qoq") & (col("blocks") >= min_blocks))
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            *COMPANY_QUARTER,
            "blocks",
            "finbert_qoq",
            col("worst.call_key").alias("worst_call_key"),
            col("worst.finbert_mean").alias("worst_finbert_mean"),
        )
    )


def find_decline_streaks(tallies: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Find runs of consecutive quarters in which a company's mean FinBERT score declined."""
    period = fiscal_period()
    # Gaps and islands: period minus row number is constant across consecutive declines.
    streak_id = period - row_number().over(Window.partitionBy("symbol").orderBy(period))
    return (
        compute_momentum(tallies)
        .filter(settled("finbert_qoq") < 0)
        .withColumn("streak", streak_id)
        .groupBy("symbol", "streak")
        .agg(
            *[min_by(column, period).alias(f"first_{column}") for column in QUARTER],
            *[max_by(column, period).alias(f"last_{column}") for column in QUARTER],
            count("*").cast("int").alias("quarters"),
            F.sum("finbert_qoq").alias("total_change"),
        )
        .filter(col("quarters") >= min_quarters)
        .drop("streak")
    )


def _with_qoq_changes(quarterly_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return quarterly_df.withColumns(
        {f"{s}_qoq": qoq_change(f"{s}_mean", by) for s in SCORES}
    )
