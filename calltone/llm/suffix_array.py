"""Build a generalized suffix array, with LCP values and intervals, using DataFrame operations.

The input has one row per symbol: its ``sequence``, its ``position`` (consecutive integers) and the
``symbol``, a non-negative long. Each row also represents the suffix starting at that position.
Windows are partitioned by sequence or array range, never by symbol.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from calltone.operators.balance import join_aggregate
from calltone.sources.scratch import Workspace

# Sentinel rank for positions past the end of a sequence. It sorts before every symbol.
_END = -1


def with_ordered_ids(
    distinct_df: DataFrame, sort_cols: list[str], id_col: str
) -> DataFrame:
    """Add increasing, non-consecutive ids ordered by ``sort_cols``, which must be a unique key."""
    sorted_df = distinct_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def rank_suffixes(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each suffix's ``length`` and the ``ranks`` of its first 1, 2, 4, ... symbols.

    Sorting by ``ranks`` gives lexicographic suffix order. Each prefix-doubling pass (Manber and
    Myers, 1993) ranks pairs of the previous ranks, skipping sequences that are fully covered.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_cols = {
        "length": F.max("position").over(full_window) - col("position") + 1,
        "sequence_length": count("*").over(full_window),
        "ranks": array("symbol"),
        "head": col("symbol"),
        "tail": lead("symbol", 1, _END).over(sequence_window),
    }
    suffixes = workspace.store(symbols.withColumns(initial_cols))
    max_length = suffixes.agg(F.max("sequence_length")).first()[0] or 0
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        finished.append(suffixes.filter(col("sequence_length") <= prefix_length))
        unfinished = suffixes.filter(col("sequence_length") > prefix_length)
        pairs = with_ordered_ids(
            unfinished.select("head", "tail").distinct(), ["head", "tail"], "rank"
        )
        prefix_length *= 2
        extended_ranks = when(col("tail") != _END, array_append("ranks", col("rank")))
        updated_cols = {
            "ranks": extended_ranks.otherwise(col("ranks")),
            "head": col("rank"),
            "tail": lead("rank", prefix_length, _END).over(sequence_window),
        }
        ranked = unfinished.join(pairs, ["head", "tail"])
        suffixes = workspace.store(ranked.withColumns(updated_cols).drop("rank"))
    return reduce(DataFrame.unionByName, finished, suffixes).drop(
        "head", "tail", "sequence_length"
    )


def build_suffix_array(suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate and sort the ranked suffixes, adding each one's ``lcp`` with its predecessor.

    Each row has an increasing id (``slot``), its partition id (``slice``), its occurrence count
    (``copies``), and the ``sequence`` and ``position`` of its first occurrence.
    """
    distinct = suffixes.groupBy("ranks", "length").agg(
        F.min(struct("sequence", "position")).alias("first"), count("*").alias("copies")
    )
    ordered = with_ordered_ids(
        distinct.select("*", "first.*").drop("first"), ["ranks"], "slot"
    )
    suffix_array = workspace.store(ordered.withColumn("slice", spark_partition_id()))
    neighbours = _with_previous(
        suffix_array, struct("ranks", "length", "sequence", "position")
    )
    bounded = workspace.store(_with_match_bounds(neighbours).drop("previous"))
    join_keys = ["sequence", "other", "shift", "known_end", "possible_end"]
    unresolved = bounded.filter("known_end < possible_end").select(join_keys).distinct()
    mismatches = (
        _find_mismatches(unresolved, suffixes)
        .groupBy(join_keys)
        .agg(F.min("position").alias("end"))
    )
    lcp = coalesce("end", "possible_end") - col("position")
    return workspace.store(
        bounded.join(mismatches, join_keys, "left").select(
            *suffix_array.columns, lcp.alias("lcp")
        )
    )


def lcp_intervals(suffix_array: DataFrame, max_depth: int) -> DataFrame:
    """Find the maximal intervals of suffixes sharing a prefix of each length up to ``max_depth``.

    Returns the ``ranks`` and ``intervals`` of each suffix that shares an interval. Each interval
    holds the length of its members' ``common`` prefix, which may far exceed the depth, and the
    location of that prefix's ``first`` occurrence.
    """
    depths = suffix_array.withColumn("depth", explode(sequence(lit(1), lit(max_depth))))
    is_start = col("lcp") < col("depth")
    members = _with_previous(
        depths.filter("length >= depth"), when(is_start, col("slot")), "depth"
    )
    members = members.withColumn(
        "opening", when(is_start, col("slot")).otherwise(col("previous"))
    )
    intervals = members.groupBy("depth", "opening").agg(
        F.min(when(is_start, col("length")).otherwise(col("lcp"))).alias("common"),
        F.min(struct("sequence", "position")).alias("first"),
        F.sum("copies").alias("size"),
    )
    repeats = join_aggregate(
        members, intervals.filter("size > 1"), ["depth", "opening"]
    )
    return repeats.groupBy("ranks").agg(
        collect_list(struct("common", "first")).alias("intervals")
    )


def _with_previous(suffix_array: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Add ``previous``, the last non-null value from an earlier slot with the same keys."""
    preceding_frame = (Window.unboundedPreceding, -1)
    across_slices = (
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding_frame)
    )
    within_slice = (
        Window.partitionBy(*keys, "slice").orderBy("slot").rowsBetween(*preceding_frame)
    )
    values_df = suffix_array.withColumn("previous", value)
    last_non_null = last("previous", ignorenulls=True)
    # One row per slice and key; the slice count is at most the number of shuffle partitions.
    carry_df = (
        values_df.groupBy(*keys, "slice")
        .agg(
            max_by("previous", when(isnotnull("previous"), col("slot"))).alias(
                "previous"
            )
        )
        .select(*keys, "slice", last_non_null.over(across_slices).alias("carry"))
    )
    joined = values_df.join(broadcast(carry_df), [*keys, "slice"])
    return joined.withColumn(
        "previous", coalesce(last_non_null.over(within_slice), "carry")
    ).drop("carry")


def _with_match_bounds(neighbours: DataFrame) -> DataFrame:
    """Add lower and upper bounds on where each suffix stops matching its predecessor.

    The ranks give the match length to within a factor of two. Consecutive suffixes whose
    predecessors are also consecutive stop matching at the same position, so they share bounds.
    """
    rank_matches = zip_with(
        "ranks", "previous.ranks", lambda left, right: left.eqNullSafe(right)
    )
    matching_levels = array_size(array_remove(rank_matches, False))
    exclusive_bound = F.pow(lit(2), coalesce(matching_levels, lit(0))).cast("int")
    pairs = neighbours.withColumns(
        {
            "other": col("previous.sequence"),
            "shift": col("previous.position") - col("position"),
            "known": shiftright(exclusive_bound, 1),
            "possible": least(exclusive_bound - 1, "length", "previous.length"),
        }
    )
    alignment_keys = ["sequence", "other", "shift", "has_match"]
    row_number = F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("position")
    )
    chained = pairs.withColumn("has_match", col("known") > 0).withColumn(
        "chain", col("position") - when(col("has_match"), row_number).otherwise(0)
    )
    chain_window = Window.partitionBy(*alignment_keys, "chain")
    return chained.withColumns(
        {
            "known_end": F.max(expr("position + known")).over(chain_window),
            "possible_end": F.min(expr("position + possible")).over(chain_window),
        }
    )


def _find_mismatches(matches: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the positions within each match's bounds where the two suffixes differ."""
    left_symbols = symbols.select("sequence", "position", "symbol")
    right_symbols = left_symbols.toDF("other", "other_position", "other_symbol")
    return (
        matches.withColumn(
            "position", explode(expr("sequence(known_end, possible_end - 1)"))
        )
        .withColumn("other_position", expr("position + shift"))
        .join(left_symbols, ["sequence", "position"])
        .join(right_symbols, ["other", "other_position"])
        .filter("symbol != other_symbol")
    )
