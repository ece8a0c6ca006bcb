"""Sentiment gaps within calls: management vs. analysts, and prepared remarks vs. Q&A."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from calltone.functions.keys import call_key
from calltone.functions.scores import have_opposite_signs, settled
from calltone.operators.metrics import SCORES, compute_call_gaps, mean_of_sections
from calltone.operators.ranking import compute_rank_counts, with_rank_counts
from calltone.operators.roles import ROLE, SECTION
from calltone.reports.tallies import count_blocks_where, mean_where, roll_up
from calltone.schemas import CALL_FIELDS, RELABELLED_GAPS, STORED_ROLE_GAPS
from calltone.sources.scratch import materialize
from calltone.vocabulary import ANALYST, MANAGEMENT, PREPARED, QA, SECTIONS


def pooled_gap_aggregates() -> list[Column]:
    """Build ``vader_gap`` and ``finbert_gap`` aggregates: pooled management minus analyst mean."""
    is_management = col(ROLE) == MANAGEMENT
    is_analyst = col(ROLE) == ANALYST
    return [
        (mean_where(scorer, is_management) - mean_where(scorer, is_analyst)).alias(
            f"{scorer}_gap"
        )
        for scorer in SCORES
    ]


def compute_gaps_per_call(tallies: DataFrame) -> DataFrame:
    """Compute ``vader_gap`` and ``finbert_gap`` for calls with both roles, as in the call table."""

    def compute_role_mean(scorer: str, role: str) -> Column:
        conditions = [
            (col(ROLE) == role) & (col(SECTION) == section) for section in SECTIONS
        ]
        return mean_of_sections(
            *[mean_where(scorer, condition) for condition in conditions]
        )

    gaps = [
        (compute_role_mean(s, MANAGEMENT) - compute_role_mean(s, ANALYST)).alias(
            f"{s}_gap"
        )
        for s in SCORES
    ]
    return tallies.groupBy(*CALL_FIELDS).agg(*gaps).filter(isnotnull("finbert_gap"))


def compute_pooled_role_gaps(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute role gaps over each group's pooled blocks. This is not the mean of per-call gaps."""
    block_counts = [
        count_blocks_where(col(ROLE) == role).alias(f"{role}_blocks")
        for role in (MANAGEMENT, ANALYST)
    ]
    return tallies.groupBy(*by).agg(*block_counts, *pooled_gap_aggregates())


def compare_role_tone(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each role's mean scores per group and their deltas from the group means."""
    group_window = Window.partitionBy(*by)

    def compute_delta(scorer: str) -> Column:
        group_mean = F.sum(f"{scorer}_sum").over(group_window) / F.sum("blocks").over(
            group_window
        )
        return (col(f"{scorer}_mean") - group_mean).alias(f"{scorer}_delta")

    roles = roll_up(tallies, [*by, ROLE])
    return roles.select(
        *by, ROLE, "blocks", "vader_mean", "finbert_mean", *map(compute_delta, SCORES)
    )


def gap_percentile(tallies: DataFrame) -> DataFrame:
    """Compute each call's gaps and their exact percentile ranks (fraction of calls at or below)."""
    gaps = materialize(compute_gaps_per_call(tallies))
    ranked = gaps
    for scorer in SCORES:
        gap_col = f"{scorer}_gap"
        ranked = with_rank_counts(
            ranked, [], gap_col, compute_rank_counts(gaps, [], gap_col)
        ).withColumnsRenamed(
            {"at_or_below": f"{scorer}_rank", "population": f"{scorer}_calls"}
        )
    # Integer arithmetic guarantees half-up rounding, which floating point does not.
    percent = expr("(200 * finbert_rank + finbert_calls) DIV (2 * finbert_calls)")
    return ranked.select(
        *gaps.columns,
        *[
            try_divide(f"{s}_rank", f"{s}_calls").alias(f"{s}_percentile")
            for s in SCORES
        ],
        concat(percent.cast("string"), lit("th%")).alias("percentile_label"),
    )


def compute_gap_coverage(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count calls per group with a VADER gap under each role labelling, and with opposite signs."""
    stored_gap = col(STORED_ROLE_GAPS[0])
    relabelled_gap = col(RELABELLED_GAPS[0])
    return (
        compute_call_gaps(facts)
        .groupBy(*by)
        .agg(
            count("*").alias("calls"),
            count(stored_gap).alias("with_gap_v1"),
            count(relabelled_gap).alias("with_gap_v2"),
            count_if(stored_gap.isNotNull() & relabelled_gap.isNotNull()).alias(
                "with_both"
            ),
            count_if(have_opposite_signs(stored_gap, relabelled_gap)).alias(
                "opposite_signs"
            ),
        )
    )


def compare_sections(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each section's block count and mean scores per group, and the prepared-to-Q&A shift."""
    is_prepared = col(SECTION) == PREPARED
    is_qa = col(SECTION) == QA
    agg_exprs = [
        count_blocks_where(is_prepared).alias("prepared_blocks"),
        count_blocks_where(is_qa).alias("qa_blocks"),
    ]
    for scorer in SCORES:
        prepared_mean = mean_where(scorer, is_prepared)
        qa_mean = mean_where(scorer, is_qa)
        agg_exprs += [
            prepared_mean.alias(f"{scorer}_prepared"),
            qa_mean.alias(f"{scorer}_qa"),
            (qa_mean - prepared_mean).alias(f"{scorer}_shift"),
        ]
    return tallies.groupBy(*by).agg(*agg_exprs)


def find_qa_pressure_calls(
    tallies: DataFrame, min_prepared: float = 0.5, max_qa: float = 0.0
) -> DataFrame:
    """Find calls with a high mean FinBERT score in prepared remarks but a low one in Q&A."""
    return (
        compare_sections(tallies, CALL_FIELDS)
        .filter(
            (settled("finbert_prepared") >= min_prepared)
            & (settled("finbert_qa") <= max_qa)
        )
        .select(
            *CALL_FIELDS,
            call_key().alias("call_key"),
            "prepared_blocks",
            "qa_blocks",
            "finbert_prepared",
            "finbert_qa",
            "finbert_shift",
        )
    )
