"""Reports for saved dashboard filters (selections), evaluated together in one pass.

A selection has a ``selection_id`` and a list of allowed values per filter column. A null or empty
list matches everything, and null entries match nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from calltone.functions.scores import confidence_badge
from calltone.operators import balance
from calltone.operators.balance import join_aggregate
from calltone.operators.histograms import quantiles
from calltone.operators.metrics import ROLE_SECTION_KEYS
from calltone.operators.ranking import compute_rank_counts, with_rank_counts
from calltone.operators.roles import ROLE, SECTION
from calltone.reports.extremes import select_extreme_calls
from calltone.reports.gaps import compute_gaps_per_call, pooled_gap_aggregates
from calltone.reports.tallies import KPI_COLUMNS, SUM_COLUMNS, roll_up, roll_up_calls
from calltone.schemas import CALL_FIELDS
from calltone.sources.scratch import materialize

SELECTION_ID = "selection_id"
_SALT_BUCKETS = 64
_NON_SYMBOL_FILTER_COLUMNS = {
    "year": "pick_years",
    "quarter": "pick_quarters",
    SECTION: "pick_sections",
    ROLE: "pick_roles",
}
_FILTER_COLUMNS = {"symbol": "pick_symbols", **_NON_SYMBOL_FILTER_COLUMNS}
# Skip predicate pushdown for a filter with more distinct values than this across all selections.
_MAX_PUSHDOWN_VALUES = 1_000
# Maps each mean in the baseline report to its output value and delta column names.
_BASELINE_NAMES = {
    "finbert_pos": ("pos_share", "pos_delta"),
    "finbert_neu": ("neu_share", "neu_delta"),
    "finbert_neg": ("neg_share", "neg_delta"),
    "finbert_mean": ("net_tone", "tone_delta"),
}


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filters whose predicate supports pushdown and partition pruning."""

    symbols: Sequence[str | None] | None = ()
    years: Sequence[int | None] | None = ()
    quarters: Sequence[int | None] | None = ()
    sections: Sequence[str | None] | None = ()
    roles: Sequence[str | None] | None = ()

    @classmethod
    def covering(cls, selections: DataFrame) -> Selection:
        """Return a selection that matches at least every row matched by any of ``selections``."""
        return _profile_selections(selections)[0]

    def passes(self, filter_cols: Collection[str] = tuple(_FILTER_COLUMNS)) -> Column:
        """Build a predicate that applies this selection's filters on ``filter_cols``."""
        active_filters = [
            (name, values)
            for name, values in zip(_FILTER_COLUMNS, astuple(self))
            if values
        ]
        predicates = [
            col(name).isin(list(values))
            for name, values in active_filters
            if name in filter_cols
        ]
        return reduce(and_, predicates, lit(True))


def apply_selections(
    df: DataFrame, selections: DataFrame, ignore: Collection[str] = ()
) -> DataFrame:
    """Return each row of ``df`` once per matching selection, tagged with ``selection_id``.

    An equi-join pairs each row only with selections that list its symbol or have no symbol filter.
    Selections are broadcast if small enough. Otherwise, those without a symbol filter are salted
    to avoid a hot key. Filters in ``ignore`` (year, quarter, section or role) drop no rows;
    ``passes_all`` indicates whether a row also matches them. A covering predicate is pushed down
    so that the scan skips values that no selection includes.
    """

    def to_symbol_key(symbol: Column) -> Column:
        return concat(lit("="), symbol)

    covering, can_broadcast = _profile_selections(selections)
    df = df.filter(covering.passes(_FILTER_COLUMNS.keys() - set(ignore)))
    num_salts = 1 if can_broadcast else _SALT_BUCKETS
    join_keys = when(
        _is_unfiltered("pick_symbols"), lit(list(map(str, range(num_salts))))
    ).otherwise(transform(array_distinct("pick_symbols"), to_symbol_key))
    keyed_selections = selections.select(
        SELECTION_ID,
        *_NON_SYMBOL_FILTER_COLUMNS.values(),
        explode(join_keys).alias("_route"),
    )
    salt = pmod(xxhash64(*CALL_FIELDS), lit(num_salts)).cast("string")
    keyed_rows = df.withColumn(
        "_route", explode(array(to_symbol_key(col("symbol")), salt))
    )
    joined = keyed_rows.join(
        broadcast(keyed_selections) if can_broadcast else keyed_selections, "_route"
    )
    passes_all = lit(True)
    for filter_col, values_col in _NON_SYMBOL_FILTER_COLUMNS.items():
        predicate = _is_unfiltered(values_col) | array_contains(
            values_col, col(filter_col)
        ).eqNullSafe(True)
        if filter_col in ignore:
            passes_all &= predicate
        else:
            joined = joined.filter(predicate)
    return joined.select(SELECTION_ID, *df.columns, passes_all.alias("passes_all"))


def get_selected_calls(tallies: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the calls with a matching block for each selection, with their unfiltered metrics."""
    call_window = Window.partitionBy(*CALL_FIELDS)
    total_blocks = F.sum("blocks").over(call_window)
    call_metrics = {
        "total_blocks": total_blocks,
        "vader_mean": F.sum("vader_sum").over(call_window) / total_blocks,
        "finbert_mean": F.sum("finbert_sum").over(call_window) / total_blocks,
    }
    role_tallies = roll_up(tallies, ROLE_SECTION_KEYS).withColumns(call_metrics)
    return (
        apply_selections(role_tallies, selections)
        .groupBy(SELECTION_ID, *CALL_FIELDS)
        .agg(
            F.sum("blocks").alias("selected_blocks"),
            *[F.max(name).alias(name) for name in call_metrics],
        )
    )


def compute_kpi_summary(tallies: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs per selection, with zero counts and null means if no rows match."""
    # Repartition by call so that calls can be counted without shuffling the joined rows.
    role_tallies = roll_up(tallies, ROLE_SECTION_KEYS).repartition(*CALL_FIELDS)
    metrics = roll_up_calls(apply_selections(role_tallies, selections), [SELECTION_ID])
    return _fill_missing_selections(
        selections, metrics.select(SELECTION_ID, *KPI_COLUMNS), ["calls", "blocks"]
    )


def compute_score_quartiles(histograms: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute exact VADER quartiles per selection, with zero blocks and nulls if no rows match."""
    quartiles = quantiles(apply_selections(histograms, selections), [SELECTION_ID])
    return _fill_missing_selections(selections, quartiles, ["blocks"])


def compare_companies(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute KPIs and a reliability badge for each company."""
    badge = confidence_badge(col("blocks"), col("finbert_avg_conf")).alias("badge")
    return roll_up_calls(tallies, [*by, "symbol"]).select(
        *by, "symbol", *KPI_COLUMNS, badge
    )


def compute_role_gap_diagnostics(
    tallies: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute each selection's pooled role gaps, FinBERT gap percentile among all calls, and badge.

    The role filter is ignored because a gap requires both roles.
    """
    role_tallies = _materialize_tallies(tallies)
    matched = apply_selections(role_tallies, selections, ignore=[ROLE])
    metrics = roll_up(matched, [SELECTION_ID], *pooled_gap_aggregates())
    selection_gaps = materialize(
        _fill_missing_selections(selections, metrics, ["blocks"])
    )
    rank_counts = compute_rank_counts(
        compute_gaps_per_call(role_tallies), [], "finbert_gap", outsiders=selection_gaps
    )
    return with_rank_counts(selection_gaps, [], "finbert_gap", rank_counts).select(
        SELECTION_ID,
        "blocks",
        "vader_gap",
        "finbert_gap",
        try_divide("at_or_below", "population").alias("finbert_percentile"),
        confidence_badge(col("blocks"), col("finbert_avg_conf")).alias("badge"),
    )


def compute_baseline_diagnostics(
    tallies: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute each selection's label shares and net tone, and their deltas from company baselines.

    Each matching block is compared with its own company's all-time baseline, which is computed
    without any filters.
    """
    role_tallies = _materialize_tallies(tallies)
    baselines = roll_up(role_tallies, ["symbol"]).select(
        "symbol", struct(*_BASELINE_NAMES).alias("norm")
    )
    companies = roll_up(
        apply_selections(role_tallies, selections), [SELECTION_ID, "symbol"]
    )
    blocks = col("blocks")
    deltas = [
        (F.sum(blocks * (col(mean) - col("norm")[mean])) / F.sum(blocks)).alias(delta)
        for mean, (_, delta) in _BASELINE_NAMES.items()
    ]
    metrics = roll_up(
        join_aggregate(companies, baselines, ["symbol"]), [SELECTION_ID], *deltas
    ).select(
        SELECTION_ID,
        "blocks",
        *[
            col(mean).alias(output_name)
            for mean, (output_name, _) in _BASELINE_NAMES.items()
        ],
        *[delta for _, delta in _BASELINE_NAMES.values()],
    )
    return _fill_missing_selections(selections, metrics, ["blocks"])


def find_selection_extremes(tallies: DataFrame, selections: DataFrame) -> DataFrame:
    """Find the best and worst call of each selection with matches, using unfiltered call metrics."""
    calls = get_selected_calls(tallies, selections).withColumnRenamed(
        "total_blocks", "blocks"
    )
    return select_extreme_calls(calls, [SELECTION_ID])


def _materialize_tallies(tallies: DataFrame) -> DataFrame:
    """Materialize one tally per call, role and section, for reports that read them twice."""
    return materialize(
        roll_up(tallies, ROLE_SECTION_KEYS).select(*ROLE_SECTION_KEYS, *SUM_COLUMNS)
    )


def _profile_selections(selections: DataFrame) -> tuple[Selection, bool]:
    """Return a covering selection and whether ``selections`` is small enough to broadcast."""
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    size_bytes, *unfiltered_flags = selections.agg(
        size_bytes, *[bool_or(_is_unfiltered(c)) for c in _FILTER_COLUMNS.values()]
    ).first()

    def collect_values(values_col: str) -> list:
        rows = (
            selections.select(explode(values_col))
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        )
        return [row[0] for row in rows] if len(rows) <= _MAX_PUSHDOWN_VALUES else []

    pushdown_values = [
        () if unfiltered else collect_values(c)
        for c, unfiltered in zip(_FILTER_COLUMNS.values(), unfiltered_flags)
    ]
    return Selection(*pushdown_values), (size_bytes or 0) <= balance.MAX_BROADCAST_BYTES


def _is_unfiltered(values_col: str) -> Column:
    return expr(f"coalesce(array_size({values_col}), 0) = 0")


def _fill_missing_selections(
    selections: DataFrame, metrics: DataFrame, count_cols: list[str]
) -> DataFrame:
    return (
        selections.select(SELECTION_ID)
        .join(metrics, SELECTION_ID, "left")
        .fillna(0, count_cols)
    )
