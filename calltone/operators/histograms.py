"""Score histograms: mergeable block aggregates that support exact medians.

A histogram table has one row per call, role, section and distinct lexicon score, with counts and
sums over the matching blocks. Scores have four decimals, so a group has at most 20,001 rows regardless
of its block count. Histograms can be merged across deliveries and rolled up to any coarser grain.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile,
    try_divide,
    when,
)

from calltone.operators.metrics import ROLE_SECTION_KEYS, mean_of_sections
from calltone.operators.ranking import histogram_medians, histogram_quantiles
from calltone.operators.roles import ROLE, SECTION
from calltone.schemas import (
    CALL_FIELDS,
    CALL_METRICS_V2,
    RELABELLED_GAPS,
    ROLE_SECTION_METRICS,
    SCORE_HISTOGRAMS,
)
from calltone.vocabulary import (
    ANALYST,
    LABELS,
    MANAGEMENT,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SECTIONS,
)

QUARTILES = {"vader_q1": 0.25, "vader_median": 0.5, "vader_q3": 0.75}

_BIN_KEYS = (*ROLE_SECTION_KEYS, "sentiment_vader")
# Maps each mean in the metric tables to the SQL expression summed for its numerator.
_SUM_EXPRESSIONS = {
    "vader_mean": "sentiment_vader * blocks",
    "finbert_mean": f"{POSITIVE} - {NEGATIVE}",
    "finbert_pos": POSITIVE,
    "finbert_neg": NEGATIVE,
    "finbert_neu": NEUTRAL,
    "finbert_avg_conf": "confidence_sum",
}


def score_histograms(facts: DataFrame) -> DataFrame:
    """Aggregate the output of ``block_facts`` into score histograms."""
    return facts.groupBy(*_BIN_KEYS).agg(
        count("*").alias("blocks"),
        count("block_length").alias("blocks_with_length"),
        F.sum("block_length").alias("length_sum"),
        *[count_if(col("finbert_sentiment") == label).alias(label) for label in LABELS],
        F.sum("finbert_confidence").alias("confidence_sum"),
    )


def merge_histograms(*tables: DataFrame) -> DataFrame:
    """Merge histogram tables by summing the measures in each bin."""
    sums = [
        F.sum(name).alias(name)
        for name in SCORE_HISTOGRAMS.names
        if name not in _BIN_KEYS
    ]
    return reduce(DataFrame.unionByName, tables).groupBy(*_BIN_KEYS).agg(*sums)


def role_section_metrics(histograms: DataFrame) -> DataFrame:
    """The table of ``metrics.role_section_metrics``, without a look at any block."""
    measures = [
        F.sum("blocks").alias("blocks"),
        _median().alias("vader_median"),
        *_means(),
    ]
    return (
        histograms.groupBy(*ROLE_SECTION_KEYS)
        .agg(*measures)
        .select(ROLE_SECTION_METRICS.names)
    )


def call_metrics_v2(histograms: DataFrame) -> DataFrame:
    """Compute ``metrics.call_metrics_v2`` from histograms, without scanning the blocks."""

    def get_role_mean(metric: str, role: str) -> Column:
        conditions = [
            (col(ROLE) == role) & (col(SECTION) == section) for section in SECTIONS
        ]
        return mean_of_sections(*[_mean(metric, condition) for condition in conditions])

    gaps = [
        (get_role_mean(metric, MANAGEMENT) - get_role_mean(metric, ANALYST)).alias(name)
        for name, metric in zip(RELABELLED_GAPS, ("vader_mean", "finbert_mean"))
    ]
    measures = [F.sum("blocks").alias("total_blocks"), *_means(), *gaps]
    return histograms.groupBy(*CALL_FIELDS).agg(*measures).select(CALL_METRICS_V2.names)


def medians(
    histograms: DataFrame, by: Sequence[str], distributed: bool = False
) -> DataFrame:
    """Return the ``blocks`` count and exact ``vader_median`` for any grouping of calls, roles and sections.

    Unrounded scores can produce any number of bins; set ``distributed`` to split each group across tasks.
    """
    counts = _blocks_per_score(histograms, by)
    if distributed:
        return histogram_medians(counts, by, "sentiment_vader", "blocks").toDF(
            *by, "blocks", "vader_median"
        )
    return counts.groupBy(*by).agg(
        F.sum("blocks").alias("blocks"), _median().alias("vader_median")
    )


def quantiles(
    histograms: DataFrame, by: Sequence[str], probs: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return the ``blocks`` count and exact lexicon score quantiles, splitting each group across tasks."""
    stats = histogram_quantiles(
        _blocks_per_score(histograms, by), by, "sentiment_vader", "blocks", probs
    )
    return stats.fillna(0, ["blocks"])


def _blocks_per_score(histograms: DataFrame, by: Sequence[str]) -> DataFrame:
    return histograms.groupBy(*by, "sentiment_vader").agg(
        F.sum("blocks").alias("blocks")
    )


def _median() -> Column:
    return percentile("sentiment_vader", 0.5, col("blocks"))


def _mean(name: str, condition: Column) -> Column:
    return F.sum(when(condition, expr(_SUM_EXPRESSIONS[name]))) / F.sum(
        when(condition, col("blocks"))
    )


def _means() -> list[Column]:
    avg_length = try_divide(F.sum("length_sum"), F.sum("blocks_with_length")).alias(
        "avg_block_len"
    )
    return [
        avg_length,
        *[_mean(name, lit(True)).alias(name) for name in _SUM_EXPRESSIONS],
    ]
