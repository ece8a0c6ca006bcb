"""Deduplication of repeated runs of lines, keeping the first, using only DataFrame operations.

Each distinct line gets an id, which turns a document into a sequence of ids. A line that occurs
only once cannot be part of a repeat, so it acts as a separator between sequences. In the suffix
array of these sequences, all occurrences of a run are adjacent, within one LCP interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    md5,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from calltone.functions.values import compute_once
from calltone.llm.documents import WORD_PATTERN, text_hash, join_document_results
from calltone.llm.suffix_array import (
    lcp_intervals,
    with_ordered_ids,
    rank_suffixes,
    build_suffix_array,
)
from calltone.operators.balance import join_aggregate
from calltone.sources.scratch import Workspace, stored

# Boilerplate is often one short line, such as "All rights reserved.", so deduplicate single lines too.
MIN_LINES = 1
# A run shorter than min_lines is still removed if it has at least this many characters.
MIN_CHARS = 40


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove later occurrences of runs with at least ``min_lines`` lines or ``min_chars`` characters.

    By default a single line qualifies, regardless of its length.

    Lines are split on line feeds and compared exactly. Lines without a word are always kept and do
    not interrupt a run. Occurrences are ordered by ``doc_id``, then by position in the document,
    and the first occurrence of every line is kept. ``text`` is replaced by the remaining lines.
    Adds ``n_removed_lines`` and ``repeated_runs``, which holds each maximal run's first ``line``
    (zero-based), its ``n_lines``, and the ``source_doc_id`` where it first occurs. A run extends as
    far as all occurrences of its first two lines keep matching, so a long passage may be reported
    as overlapping runs.

    Every row is returned; empty input gives empty output. Null and empty texts are unchanged. Rows
    with a null id are unchanged and do not affect other rows. Duplicate rows get the same result,
    and different texts with the same id are ordered by hash. A text of n repeated lines takes
    log2(n) passes.
    """
    return join_document_results(
        documents, _find_repeated_lines(documents, min_lines, min_chars), _remove_lines
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that have all words removed."""
    results = _find_repeated_lines(documents, min_lines, min_chars)
    return join_document_results(
        documents,
        results,
        lambda found: struct(_remove_lines(found)["text"].alias("text")),
        unless=lambda found: size(found["lines"]) == found["document_lines"],
    )


def _find_repeated_lines(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with Workspace() as workspace:
        sequences = _with_depth(
            _build_line_sequences(documents, workspace), min_lines, min_chars
        )
        suffixes = rank_suffixes(sequences, workspace)
        # Two-line intervals avoid splitting a run whose first line also occurs on its own.
        intervals = lcp_intervals(
            build_suffix_array(suffixes, workspace), max(min_lines, 2)
        )
        return stored(
            _find_duplicate_runs(join_aggregate(suffixes, intervals, ["ranks"], "left"))
        )


def _split_lines() -> Column:
    return split("text", "\n")


def _build_line_sequences(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Encode the lines that occur more than once as contiguous sequences of symbols."""

    def line_metadata(line: Column, index: Column) -> Column:
        digest = unhex(md5(line)).alias("digest")
        n_chars = length(line).alias("chars")
        return when(
            line.rlike(WORD_PATTERN), struct(index.alias("line"), digest, n_chars)
        )

    document_columns = ["doc_id", "text_hash", "document_lines"]
    line_structs = array_compact(transform(_split_lines(), line_metadata))
    lines = workspace.store(
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", text_hash(), line_structs.alias("lines"))
        .withColumn("document_lines", size("lines"))
        .select(*document_columns, posexplode_outer("lines").alias("position", "about"))
        .select(*document_columns, "position", "about.*")
    ).dropna()
    repeated = lines.groupBy("digest").count().filter("count > 1").select("digest")
    document_window = Window.partitionBy("doc_id", "text_hash").orderBy("position")
    gaps_before = col("position") - row_number().over(document_window)
    return (
        lines.join(with_ordered_ids(repeated, ["digest"], "symbol"), "digest")
        .drop("digest")
        .distinct()
        .withColumn("stretch", gaps_before)
        .withColumn("sequence", struct("doc_id", "text_hash", "stretch"))
        .select("sequence", "position", "symbol", "line", "chars", "document_lines")
    )


def _with_depth(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Add ``depth``, the number of lines a run starting at this row needs to meet either threshold."""
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    end_offsets = collect_list("chars_so_far").over(
        sequence_window.rowsBetween(0, min_lines - 1)
    )
    target_offset = col("chars_so_far") - col("chars") + min_chars
    depth_by_chars = array_position(
        transform("ends", lambda end: end >= target_offset), True
    )
    return (
        lines.withColumn("chars_so_far", F.sum("chars").over(sequence_window))
        .withColumn("ends", end_offsets)
        .withColumn(
            "depth", when(depth_by_chars > 0, depth_by_chars).otherwise(min_lines)
        )
        .drop("chars", "chars_so_far", "ends")
    )


def _find_duplicate_runs(suffixes: DataFrame) -> DataFrame:
    """Return each document's maximal duplicate runs and the line numbers they cover."""
    document_window = Window.partitionBy("doc_id", "text_hash").orderBy("position")

    def is_duplicate(interval: Column) -> Column:
        is_later = interval["first"] != struct("sequence", "position")
        return is_later & (interval["common"] >= col("depth"))

    max_previous_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run = struct(
        "line",
        col("copy.common").alias("n_lines"),
        col("copy.first.sequence.doc_id").alias("source_doc_id"),
    )
    return (
        suffixes.select("*", "sequence.doc_id", "sequence.text_hash")
        .withColumn("copy", array_max(F.filter("intervals", is_duplicate)))
        .withColumn("end", col("position") + col("copy.common"))
        .withColumn("reached", zeroifnull(max_previous_end))
        .filter("greatest(end, reached) > position")
        .groupBy("doc_id", "text_hash", "document_lines")
        .agg(
            collect_list("line").alias("lines"),
            sort_array(collect_list(when(expr("end > reached"), run))).alias("runs"),
        )
    )


def _remove_lines(found: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), found["lines"]
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    unchanged_text = when(found.isNull(), col("text"))
    return struct(
        unchanged_text.otherwise(
            compute_once(_split_lines(), join_remaining_lines)
        ).alias("text"),
        zeroifnull(array_size(found["lines"])).cast("long").alias("n_removed_lines"),
        coalesce(found["runs"], array()).alias("repeated_runs"),
    )
