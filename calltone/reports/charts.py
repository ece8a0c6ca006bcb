"""Chart data for the overview page, for every saved filter and sentiment bucket in one pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from calltone.functions.keys import fiscal_period
from calltone.operators.metrics import ROLE_SECTION_KEYS, SCORES
from calltone.operators.roles import ROLE, SECTION
from calltone.reports.selections import SELECTION_ID, apply_selections
from calltone.reports.tallies import KPI_COLUMNS, SHARE_COLUMNS, roll_up, roll_up_calls
from calltone.schemas import CALL_FIELDS, QUARTER
from calltone.vocabulary import NEGATIVE, NEUTRAL, POSITIVE

_CHART_KEYS = [SELECTION_ID, "bucket", "chart"]


def overview_charts(tallies: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per selection, ``bucket``, ``chart`` and ``item`` that has blocks.

    A call's bucket is the sign of its unfiltered mean FinBERT score; 'all' includes every call.
    The 'trend' chart compares each fiscal quarter with the previous one, even if that is filtered
    out; 'role' compares each role with the overall mean; 'section' compares the two sections.
    """
    call_tone = F.sum("finbert_sum").over(Window.partitionBy(*CALL_FIELDS))
    call_bucket = (
        when(call_tone > 0, POSITIVE).when(call_tone < 0, NEGATIVE).otherwise(NEUTRAL)
    )
    bucketed = roll_up(tallies, ROLE_SECTION_KEYS).withColumn("bucket", call_bucket)
    items = {
        "trend": concat_ws("Q", *QUARTER),
        "role": col(ROLE),
        "section": col(SECTION),
    }
    item_by_chart = map_from_arrays(lit(list(items)), array(*items.values()))
    is_trend = col("chart") == "trend"
    chart_rows = (
        apply_selections(bucketed, selections, ignore=QUARTER)
        .withColumn("bucket", explode(array("bucket", lit("all"))))
        .select("*", explode(item_by_chart).alias("chart", "item"))
        .filter(col("passes_all") | is_trend)
        .withColumn("period", when(is_trend, fiscal_period()))
    )
    metrics = roll_up_calls(chart_rows, [*_CHART_KEYS, "item", "period", "passes_all"])
    shares = [col(measure).alias(share) for measure, share in SHARE_COLUMNS.items()]
    with_deltas = metrics.select(
        *_CHART_KEYS, "item", *KPI_COLUMNS, *shares, *map(_delta, SCORES), "passes_all"
    )
    return with_deltas.filter("passes_all").drop("passes_all")


def _delta(scorer: str) -> Column:
    chart_window = Window.partitionBy(*_CHART_KEYS)
    item_sum = col(f"{scorer}_sum")
    item_blocks = col("blocks")
    chart_sum = F.sum(item_sum).over(chart_window)
    chart_blocks = F.sum(item_blocks).over(chart_window)
    baseline = (
        when(col("chart") == "role", chart_sum / chart_blocks)
        .when(
            col("chart") == "section",
            try_divide(chart_sum - item_sum, chart_blocks - item_blocks),
        )
        .otherwise(
            F.max(f"{scorer}_mean").over(
                chart_window.orderBy("period").rangeBetween(-1, -1)
            )
        )
    )
    return (col(f"{scorer}_mean") - baseline).alias(f"{scorer}_delta")
