"""Tallies: additive sentiment aggregates that can be rolled up to any coarser grain.

A tally table has the call fields, usually role and section, and ``SUM_COLUMNS``. It is built from
either scored blocks or a much smaller published metric table; reports give the same results for
both. Sums are partially aggregated before the shuffle, so a large company cannot overload a task,
and every mean derived from them weights each block equally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from calltone.operators.metrics import block_facts
from calltone.operators.roles import ROLE, SECTION
from calltone.schemas import CALL_FIELDS
from calltone.vocabulary import LABELS

# Maps each sum column to the mean column derived by dividing it by ``blocks``.
MEAN_COLUMNS = {
    "vader_sum": "vader_mean",
    "finbert_sum": "finbert_mean",
    "confidence_sum": "finbert_avg_conf",
    "positive": "finbert_pos",
    "neutral": "finbert_neu",
    "negative": "finbert_neg",
}
SUM_COLUMNS = ("blocks", *MEAN_COLUMNS)
KPI_COLUMNS = ("calls", "blocks", "vader_mean", "finbert_mean", "finbert_avg_conf")
# Maps each label share column to its name in report output.
SHARE_COLUMNS = {
    "finbert_pos": "pos_share",
    "finbert_neu": "neu_share",
    "finbert_neg": "neg_share",
}


def tally_blocks(scored_blocks: DataFrame) -> DataFrame:
    """Return one tally per scored block of a complete call, keeping the ``block_facts`` columns."""
    label = col("finbert_sentiment")
    return block_facts(scored_blocks).withColumns(
        {
            "blocks": lit(1),
            "vader_sum": col("sentiment_vader"),
            "finbert_sum": col("finbert_score"),
            "confidence_sum": col("finbert_confidence"),
            **{name: label.eqNullSafe(name).cast("int") for name in LABELS},
        }
    )


def tally_metrics(metrics: DataFrame) -> DataFrame:
    """One tally per row of a ``role_section_metrics`` or ``call_metrics_v2`` table."""
    blocks = col("blocks" if "blocks" in metrics.columns else "total_blocks")
    sums = {name: col(mean) * blocks for name, mean in MEAN_COLUMNS.items()}
    for name in ("finbert_sum", *LABELS):
        sums[name] = F.round(sums[name]).cast("long")
    keys = [name for name in (*CALL_FIELDS, ROLE, SECTION) if name in metrics.columns]
    return metrics.withColumns({"blocks": blocks, **sums}).select(*keys, *SUM_COLUMNS)


def sum_aggregates() -> list[Column]:
    """Return a sum aggregate for each column in ``SUM_COLUMNS``."""
    return [expr(f"sum({name}) AS {name}") for name in SUM_COLUMNS]


def with_means(tallies: DataFrame) -> DataFrame:
    """Add the means in ``MEAN_COLUMNS``; they are null when there are no blocks."""
    means = {
        mean: expr(f"try_divide({name}, blocks)") for name, mean in MEAN_COLUMNS.items()
    }
    return tallies.withColumns(means)


def roll_up(tallies: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate to one tally per group, with its means and any ``extra_aggs``."""
    return with_means(tallies.groupBy(*by).agg(*sum_aggregates(), *extra_aggs))


def roll_up_calls(
    tallies: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like ``roll_up``, but also count distinct ``calls``. ``extra_aggs`` run on call-level rows."""
    calls = roll_up(tallies, list(dict.fromkeys([*CALL_FIELDS, *by])))
    return roll_up(calls, by, count("*").alias("calls"), *extra_aggs)


def count_blocks_where(condition: Column) -> Column:
    """Return an aggregate that counts the blocks in tallies matching ``condition``."""
    return F.sum(when(condition, col("blocks")).otherwise(0))


def mean_where(scorer: str, condition: Column) -> Column:
    """Return an aggregate for the mean 'vader' or 'finbert' score of matching blocks; null if none."""
    total = F.sum(when(condition, col(f"{scorer}_sum")))
    return try_divide(total, count_blocks_where(condition))
