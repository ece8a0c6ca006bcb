"""Drill-down reports that trace aggregate metrics to individual calls and passages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from calltone.functions.keys import call_key
from calltone.functions.scores import settled
from calltone.operators.balance import fits_broadcast, join_aggregate
from calltone.operators.ranking import top_per_group
from calltone.reports.tallies import roll_up
from calltone.schemas import CALL_FIELDS
from calltone.sources.scratch import materialize


def best_call() -> Column:
    """Aggregate to the ``best`` call: highest FinBERT mean, then most blocks, then smallest key."""
    return _min_call_by_tone(-settled("finbert_mean")).alias("best")


def worst_call() -> Column:
    """Aggregate to the ``worst`` call: lowest FinBERT mean, then most blocks, then smallest key."""
    return _min_call_by_tone(settled("finbert_mean")).alias("worst")


def call_keys(tallies: DataFrame) -> DataFrame:
    """Return each call's ``call_key`` and the number of calls that share it."""
    calls = tallies.select(*CALL_FIELDS).distinct().withColumn("call_key", call_key())
    key_counts = calls.groupBy("call_key").agg(count("*").alias("calls_with_key"))
    return join_aggregate(calls, key_counts, ["call_key"]).select(
        *calls.columns, "calls_with_key"
    )


def call_extremes(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return two calls per group, of ``kind`` 'best' and 'worst', by mean FinBERT score."""
    return select_extreme_calls(
        roll_up(tallies, list(dict.fromkeys([*CALL_FIELDS, *by]))), by
    )


def select_extreme_calls(calls: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``call_extremes``, but for call-level rows with ``blocks`` and ``finbert_mean``."""
    return (
        calls.groupBy(*by)
        .agg(best_call(), worst_call())
        .unpivot(list(by), ["best", "worst"], "kind", "call")
        .select(*by, "kind", "call.call_key", "call.blocks", "call.finbert_mean")
    )


def get_worst_call_passages(block_tallies: DataFrame, passages: int = 3) -> DataFrame:
    """Return the most negative passages of each company's worst call. Takes ``tally_blocks`` rows."""
    sort_key = struct(
        settled("finbert_mean"),
        -col("blocks"),
        "date",
        "year",
        "quarter",
        "company_name",
        "finbert_mean",
    )
    worst_calls = materialize(
        roll_up(block_tallies, CALL_FIELDS)
        .groupBy("symbol")
        .agg(F.min(sort_key).alias("call"))
        .select("symbol", "call.*")
        .select(*CALL_FIELDS, "finbert_mean")
    )

    def select_most_negative(blocks: DataFrame) -> DataFrame:
        order_by = ["finbert_score", "sentiment_vader", "row_id"]
        return top_per_group(blocks, CALL_FIELDS, order_by, passages)

    # Both branches shuffle text only for the top passages of each call.
    if fits_broadcast(worst_calls):
        top_passages = select_most_negative(
            block_tallies.join(broadcast(worst_calls), list(CALL_FIELDS))
        )
    else:
        top_passages = select_most_negative(block_tallies).join(
            worst_calls, list(CALL_FIELDS)
        )
    return top_passages.select(
        *worst_calls.columns,
        "position",
        "row_id",
        "speaker",
        "clean_text",
        "finbert_sentiment",
        "sentiment_vader",
    )


def _min_call_by_tone(tone: Column) -> Column:
    key = call_key().alias("call_key")
    return F.min(struct(tone, -col("blocks"), key, "blocks", "finbert_mean"))
