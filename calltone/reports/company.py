"""The consolidated company report, with one row per company and quarter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from calltone.reports import baselines, gaps, overview, trends
from calltone.reports.tallies import KPI_COLUMNS
from calltone.schemas import COMPANY_QUARTER

_METRIC_COLUMNS = (
    *KPI_COLUMNS,
    *("vader_qoq", "finbert_qoq", "pos_delta", "neu_delta", "neg_delta"),
    *("vader_gap", "finbert_gap", "vader_shift", "finbert_shift"),
    *("best_call_key", "worst_call_key", "badge"),
)


def company_report(call_tallies: DataFrame, role_tallies: DataFrame) -> DataFrame:
    """Join tone, momentum, gaps, best and worst calls and review position per company quarter.

    Takes tallies from the call metrics table and from the role-section metrics table.
    """
    keys = list(COMPANY_QUARTER)
    subreports = [
        trends.build_momentum_overview(call_tallies, ["symbol"]),
        baselines.mix_vs_baseline(call_tallies),
        gaps.compute_pooled_role_gaps(role_tallies, keys),
        gaps.compare_sections(role_tallies, keys),
        trends.review_queue(call_tallies).select(*keys, "position"),
    ]
    report = overview.compute_kpis(call_tallies, keys)
    for subreport in subreports:
        report = report.join(subreport.drop(*KPI_COLUMNS), keys, "left")
    return report.select(
        *keys, *_METRIC_COLUMNS, col("position").alias("review_position")
    )
