"""Build the metric tables: sentiment per call and role, and the management-analyst gap.

Each table is a single aggregation over the output of ``block_facts``. Gaps are computed from
conditional means within that aggregation, which avoids a pivot and a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    median,
    struct,
    when,
)

from calltone.functions.keys import is_complete_call
from calltone.functions.scores import label_score, score_or_zero
from calltone.operators.ranking import sliced_medians
from calltone.operators.roles import ROLE, SECTION, relabel
from calltone.schemas import CALL_FIELDS, RELABELLED_GAPS, STORED_ROLE_GAPS
from calltone.vocabulary import (
    ANALYST,
    MANAGEMENT,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    ROLES,
    SECTIONS,
)

ROLE_KEYS = (*CALL_FIELDS, "speaker_role")
ROLE_SECTION_KEYS = (*CALL_FIELDS, ROLE, SECTION)

# Block columns required by the metric tables. The text itself is not needed.
FACT_COLUMNS = (
    *ROLE_SECTION_KEYS,
    "speaker_role",
    "has_text",
    "block_length",
    "sentiment_vader",
    "finbert_sentiment",
    "finbert_score",
    "finbert_confidence",
)

# Maps each scorer's metric prefix to its block-level score column.
SCORES = {"vader": "sentiment_vader", "finbert": "finbert_score"}


def block_facts(
    scored_blocks: DataFrame, complete_calls_only: bool = True
) -> DataFrame:
    """Prepare scored blocks for aggregation. Spark prunes any columns not used downstream.

    Null and NaN scores become 0, so they count towards means. Adds ``finbert_score``, ``has_text``
    and the columns from ``relabel``. Blocks with a null call field are dropped by default.
    """
    if complete_calls_only:
        scored_blocks = scored_blocks.filter(is_complete_call())
    return relabel(scored_blocks).withColumns(
        {
            "sentiment_vader": score_or_zero("sentiment_vader"),
            "finbert_confidence": score_or_zero("finbert_confidence"),
            "finbert_score": label_score(col("finbert_sentiment")),
            "has_text": isnotnull("clean_text"),
        }
    )


def role_metrics(facts: DataFrame, sliced: bool = False) -> DataFrame:
    """Aggregate sentiment by call and stored role. ``blocks`` excludes rows with null text."""
    facts_with_role = facts.filter(isnotnull("speaker_role"))
    return _aggregate_with_median(
        facts_with_role, ROLE_KEYS, count_if("has_text"), sliced
    )


def role_section_metrics(facts: DataFrame, sliced: bool = False) -> DataFrame:
    """Aggregate sentiment by call, relabelled role and section.

    Spark's median keeps a counter per distinct value in a group, at most 20,001 for four-decimal
    scores. For unrounded scores in very large calls, ``sliced`` computes it over range partitions.
    """
    return _aggregate_with_median(facts, ROLE_SECTION_KEYS, count("*"), sliced)


def call_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate sentiment by call, with stored-role gaps that weight blocks equally.

    ``total_blocks`` excludes rows with null text.
    """
    size = count_if("has_text").alias("total_blocks")
    return facts.groupBy(*CALL_FIELDS).agg(
        size, *_alias_columns(_metric_aggregations()), *_stored_role_gaps()
    )


def call_metrics_v2(facts: DataFrame) -> DataFrame:
    """Aggregate sentiment by call, with relabelled-role gaps that weight sections equally."""
    size = count("*").alias("total_blocks")
    return facts.groupBy(*CALL_FIELDS).agg(
        size, *_alias_columns(_metric_aggregations()), *_relabelled_gaps()
    )


def compute_call_gaps(facts: DataFrame) -> DataFrame:
    """Compute per-call gaps under both labellings; null if management or analysts are absent."""
    return facts.groupBy(*CALL_FIELDS).agg(*_stored_role_gaps(), *_relabelled_gaps())


def pivot_stored_roles(facts: DataFrame) -> DataFrame:
    """Pivot each call's mean scores by stored role into ``<measure>__<role>`` columns."""
    pivot_cols = [
        _stored_role_mean(score, role).alias(f"{scorer}_mean__{role}")
        for scorer, score in SCORES.items()
        for role in ROLES
    ]
    return (
        facts.filter(isnotnull("speaker_role")).groupBy(*CALL_FIELDS).agg(*pivot_cols)
    )


def pivot_relabelled_roles(facts: DataFrame) -> DataFrame:
    """Like ``pivot_stored_roles``, but use the relabelled roles and weight sections equally."""
    pivot_cols = [
        _relabelled_role_mean(score, role).alias(f"{scorer}_mean__{role}")
        for scorer, score in SCORES.items()
        for role in ROLES
    ]
    return facts.groupBy(*CALL_FIELDS).agg(*pivot_cols)


def mean_of_sections(prepared: Column, qa: Column) -> Column:
    """Return the unweighted average of the two section means, ignoring nulls."""
    return coalesce((prepared + qa) / 2, prepared, qa)


def _metric_aggregations() -> dict[str, Column]:
    def label_fraction(label: str) -> Column:
        return count_if(col("finbert_sentiment") == label) / count("*")

    return {
        "avg_block_len": avg("block_length"),
        "vader_mean": avg("sentiment_vader"),
        "finbert_mean": avg("finbert_score"),
        "finbert_pos": label_fraction(POSITIVE),
        "finbert_neg": label_fraction(NEGATIVE),
        "finbert_neu": label_fraction(NEUTRAL),
        "finbert_avg_conf": avg("finbert_confidence"),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _aggregate_with_median(
    facts: DataFrame, keys: Sequence[str], size: Column, sliced: bool
) -> DataFrame:
    measures = {"blocks": size, **_metric_aggregations()}
    grouped = facts.groupBy(*keys)
    if not sliced:
        metrics = grouped.agg(
            *_alias_columns(measures), median("sentiment_vader").alias("median")
        )
    else:
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*keys)
        medians = sliced_medians(
            facts.withColumn("_group", join_key), ["_group"], "sentiment_vader"
        )
        metrics = (
            grouped.agg(*_alias_columns(measures))
            .withColumn("_group", join_key)
            .join(medians, "_group")
        )
    columns = [*keys, *measures]
    columns.insert(columns.index("vader_mean") + 1, "vader_median")
    return metrics.withColumnRenamed("median", "vader_median").select(*columns)


def _stored_role_mean(score: str, role: str) -> Column:
    return avg(when(col("speaker_role") == role, col(score)))


def _relabelled_role_mean(score: str, role: str) -> Column:
    has_role = col(ROLE) == role
    means = [
        avg(when(has_role & (col(SECTION) == name), col(score))) for name in SECTIONS
    ]
    return mean_of_sections(*means)


def _stored_role_gaps() -> list[Column]:
    return [
        (
            _stored_role_mean(score, MANAGEMENT) - _stored_role_mean(score, ANALYST)
        ).alias(name)
        for name, score in zip(STORED_ROLE_GAPS, SCORES.values())
    ]


def _relabelled_gaps() -> list[Column]:
    return [
        (
            _relabelled_role_mean(score, MANAGEMENT)
            - _relabelled_role_mean(score, ANALYST)
        ).alias(name)
        for name, score in zip(RELABELLED_GAPS, SCORES.values())
    ]
