"""Repair conversations so that roles alternate, using a minimum-cost sequence of edits.

Rows are grouped into bounded-length *segments*, which ``turn_edits`` repairs. Nearly every
conversation fits in one segment. For longer ones, each segment is reduced to a single automaton step,
and groups of steps are reduced recursively until few remain. A top-down search then resolves the
boundary states at each level, after which all segments are repaired in parallel. This bounds the
number of rows or steps that any task holds.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from calltone.llm import turn_edits as edits
from calltone.llm.documents import run_kernel
from calltone.operators.balance import as_lookup, join_aggregate
from calltone.sources.scratch import Workspace, stored

SEGMENT_ROWS = 256
FAULTS = {
    "blank": edits.BLANK,
    "duplicate": edits.DUPLICATE,
    "truncated": edits.TRUNCATED,
}

_SEGMENT_KEYS = ["conversation", "segment"]
_CODE_COLUMNS = ("initials", "faults", "audit")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = list(".!?")
_STEP_SCHEMA = "array<array<array<long>>>"
_STATES_SCHEMA = "array<struct<first:long,last:long,closes:boolean>>"
_REPAIR_SCHEMA = (
    "struct<cost:long,audit:string,turns:array<struct<row:int,role:string>>>"
)


def repair_segments(
    turns: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    costs: edits.EditCosts = edits.COSTS,
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each row gets the first fault that applies: blank if it has no words, duplicate if its role and text
    appeared earlier in the conversation, or truncated if it does not end in '.', '!' or '?'. Blank and
    duplicate rows are deleted. Rows are then kept, assigned a new role, deleted or inserted at minimum
    total ``costs``, leaving an optional system turn followed by user/assistant pairs, or no turns at
    all. Roles are compared by their first letter. Ties go to the repair with the lexicographically
    smallest audit string, regardless of segment boundaries.

    Returns one row per ``conv_id`` and increasing ``segment``, with ``initials`` and ``faults`` (one
    letter per input row), the ``cost`` and ``audit`` of the edits, and the ``repaired`` turns.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty,
    rows with a null id form one conversation, and a repeated row is a duplicate. Texts of any
    length are processed in full, and empty input gives empty output.
    """
    return reduce(DataFrame.union, _repair_by_length(turns, segment_rows, costs))


def repair_conversations(
    turns: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    costs: edits.EditCosts = edits.COSTS,
) -> DataFrame:
    """Explode the output of ``repair_segments`` back into one row per turn.

    ``turn`` increases within a conversation, and is consecutive from 0 unless there are multiple segments.
    ``source_turn`` is the original turn number. ``edit`` is K for a kept row, R for a reassigned
    role and I for an inserted row, whose text is empty.
    """
    segments = repair_segments(turns, segment_rows, costs)
    repaired = segments.select("conv_id", "segment", posexplode("repaired"))
    turn_number = col("segment") * (2 * segment_rows + 2) + col("pos")
    return repaired.select("conv_id", turn_number.alias("turn"), "col.*")


def audit_repairs(
    turns: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    costs: edits.EditCosts = edits.COSTS,
) -> DataFrame:
    """Summarize each conversation's faults and the edits that ``repair_segments`` applies.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count the rows
    with each fault; and ``illegal`` counts invalid role transitions between adjacent rows. These are
    followed by ``cost``, ``audit`` and ``repaired_sha256``, the hash of all 'role:text' strings joined
    by line feeds. Hashing is sequential, so each long conversation is streamed through a single task.
    """
    lines = transform("repaired", lambda turn: concat_ws(":", turn.role, turn.text))
    repaired_text = array_join(lines, "\n").alias("spoken")
    single_segment, *multi_segment = _repair_by_length(turns, segment_rows, costs)
    conversations = single_segment.select(
        "conv_id",
        "cost",
        *_CODE_COLUMNS,
        sha2(repaired_text, 256).alias("repaired_sha256"),
    )
    if multi_segment:
        segments = multi_segment[0].select(
            "conv_id", "segment", "cost", *_CODE_COLUMNS, repaired_text
        )
        sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        aggregate_fn = partial(
            _aggregate_segment_audits, schema=to_arrow_schema(conversations.schema)
        )
        conversations = conversations.union(
            sorted_segments.mapInArrow(aggregate_fn, conversations.schema)
        )
    missing_count = zeroifnull(
        F.max("turn") - F.min("turn") + 1 - count_distinct("turn")
    )
    gaps = turns.groupBy(col("conv_id").alias("own_id")).agg(
        missing_count.alias("gaps")
    )

    def count_matches(code_col: str, pattern: str) -> Column:
        return regexp_count(code_col, lit(pattern)).cast("long")

    return conversations.join(gaps, col("conv_id").eqNullSafe(col("own_id"))).select(
        "conv_id",
        "gaps",
        *[count_matches("faults", code).alias(name) for name, code in FAULTS.items()],
        count_matches("initials", "(?!su|ua|au).(?=.)").alias("illegal"),
        "cost",
        "audit",
        "repaired_sha256",
    )


def _repair_by_length(
    turns: DataFrame, segment_rows: int, costs: edits.EditCosts
) -> list[DataFrame]:
    """Repair single-segment and, if any, multi-segment conversations, returning a DataFrame for each kind."""
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    row_counts = rows.groupBy("conversation").count()
    long_conversations = stored(
        row_counts.where(col("count") > segment_rows).drop("count")
    )
    if long_conversations.isEmpty():
        return [_apply_repairs(_build_single_segments(rows), costs)]
    long_conversations = as_lookup(long_conversations)
    short_rows, long_rows = (
        rows.join(long_conversations, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    segment_dfs = _build_single_segments(short_rows), _split_into_segments(
        long_rows, segment_rows, costs
    )
    return [_apply_repairs(segments, costs) for segments in segment_dfs]


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation, beginning and ending in the automaton's start state."""
    segments = _collect_segment_turns(
        rows.withColumns({"segment": lit(0).cast("long"), "is_repeat": lit(False)})
    )
    return _with_default_boundary_states(segments)


def _with_default_boundary_states(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"first": lit(edits.START), "last": lit(edits.START), "closes": lit(True)}
    )


def _split_into_segments(
    rows: DataFrame, segment_rows: int, costs: edits.EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit state in the optimal repair."""
    sort_keys = ["conversation", "turn", "role"]
    # Range boundaries are sampled values, so partition on a text prefix to keep them small.
    sorted_rows = rows.repartitionByRange(
        *sort_keys, substring("text", 1, 64)
    ).sortWithinPartitions(*sort_keys, "text")
    with Workspace() as workspace:
        id_and_hash_cols = {
            "place": monotonically_increasing_id(),
            "saying": unhex(md5("text")),
        }
        numbered = workspace.store(sorted_rows.withColumns(id_and_hash_cols))
        dedup_keys = ["conversation", "role", "saying"]
        first_occurrences = numbered.groupBy(*dedup_keys).agg(
            F.min("place").alias("first_place"), count("*").alias("times")
        )
        flagged = join_aggregate(
            numbered, first_occurrences.where("times > 1"), dedup_keys, "left"
        ).withColumns(
            {
                "segment": expr(f"place div {segment_rows}"),
                "is_repeat": expr("coalesce(place > first_place, false)"),
            }
        )
        segments = stored(_collect_segment_turns(flagged))
        step = _apply_row_udf(
            partial(_summarize_segment, costs),
            _STEP_SCHEMA,
            col("initials"),
            col("faults"),
        ).alias("step")
        boundary_states = stored(
            _resolve_boundary_states(
                workspace.store(segments.select(*_SEGMENT_KEYS, step)),
                max(segment_rows, 16),
                workspace,
            )
        )
    return segments.join(boundary_states, _SEGMENT_KEYS)


def _resolve_boundary_states(
    steps: DataFrame, fan_in: int, workspace: Workspace
) -> DataFrame:
    """Compute the ``first`` and ``last`` states and the ``closes`` flag for each segment's ``step``."""

    def group_steps(group_id: Column) -> DataFrame:
        members = sort_array(
            collect_list(struct(col("segment").alias("member"), "step"))
        )
        return steps.groupBy("conversation", group_id.alias("segment")).agg(
            members.alias("members")
        )

    if steps.groupBy("conversation").count().where(col("count") > fan_in).isEmpty():
        groups = _with_default_boundary_states(group_steps(lit(0).cast("long")))
    else:
        groups = workspace.store(group_steps(expr(f"segment div {fan_in}")))
        step = _apply_row_udf(
            edits.as_one_step, _STEP_SCHEMA, col("members.step")
        ).alias("step")
        groups = groups.join(
            _resolve_boundary_states(
                workspace.store(groups.select(*_SEGMENT_KEYS, step)), fan_in, workspace
            ),
            _SEGMENT_KEYS,
        )
    states = _apply_row_udf(
        _resolve_inner_states,
        _STATES_SCHEMA,
        *map(col, ("members.step", "closes", "first", "last")),
    )
    return (
        groups.select(
            "conversation",
            col("members.member").alias("segment"),
            states.alias("states"),
        )
        .select("conversation", inline(arrays_zip("segment", "states")))
        .select(*_SEGMENT_KEYS, "states.*")
    )


def _collect_segment_turns(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with its sorted ``turns`` and their one-letter role and fault codes."""

    def encode_role(turn: Column) -> Column:
        initial = substring(turn.said.role, 1, 1)
        return when(initial.isin(list(edits.INITIALS)), initial).otherwise(
            edits.OTHER_INITIAL
        )

    def detect_fault(turn: Column, position: Column) -> Column:
        last_char = right(rtrim(turn.said.text, lit(_WHITE_SPACE)), lit(1))
        return (
            when(last_char == "", edits.BLANK)
            .when(
                turn.is_repeat | (array_position("sayings", turn.said) <= position),
                edits.DUPLICATE,
            )
            .when(last_char.isin(_SENTENCE_ENDS), edits.SOUND)
            .otherwise(edits.TRUNCATED)
        )

    turn = struct("turn", struct("role", "text").alias("said"), "is_repeat")
    return (
        rows.groupBy("conversation", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        # Use explode to evaluate the array once; a plain column would be recomputed for every turn.
        .withColumn("sayings", explode(F.array("turns.said")))
        .select(
            "conversation",
            "segment",
            "turns",
            array_join(transform("turns", encode_role), "").alias("initials"),
            array_join(transform("turns", detect_fault), "").alias("faults"),
        )
    )


def _apply_repairs(segments: DataFrame, costs: edits.EditCosts) -> DataFrame:
    def build_repaired_turn(edit: Column) -> Column:
        source = get("turns", edit.row)
        edit_code = when(edit.row.isNull(), edits.INSERT).when(
            edit.role.isNull(), edits.KEEP
        )
        return struct(
            coalesce(edit.role, source.said.role).alias("role"),
            coalesce(source.said.text, lit("")).alias("text"),
            source.turn.alias("source_turn"),
            edit_code.otherwise(edits.REROLE).alias("edit"),
        )

    input_cols = map(col, ("initials", "faults", "closes", "first", "last"))
    repair = _apply_row_udf(
        partial(_find_best_edits, costs), _REPAIR_SCHEMA, *input_cols
    )
    return segments.withColumn("repair", repair).select(
        "conversation.conv_id",
        "segment",
        "initials",
        "faults",
        "repair.cost",
        "repair.audit",
        transform("repair.turns", build_repaired_turn).alias("repaired"),
    )


def _summarize_segment(
    costs: edits.EditCosts, initials: str, faults: str
) -> edits.Step:
    return edits.as_one_step(
        edits.build_steps(initials, faults, closes=False, costs=costs)
    )


def _resolve_inner_states(
    steps: list[edits.Step], closes: bool, first: int, last: int
) -> list[tuple]:
    """Return (first, last, closes) per step. Closing is searched as an extra step, then assigned to the last one."""
    inner_states = edits.find_optimal_states(
        steps + edits.build_steps("", "", closes), first, last
    )[: len(steps) - 1]
    return list(
        zip(
            [first, *inner_states],
            [*inner_states, last],
            [False] * len(inner_states) + [closes],
        )
    )


def _aggregate_segment_audits(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted segments into one row per conversation, hashing their text incrementally."""
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        cost = 0
        codes = []
        digest = hashlib.sha256()
        separator = ""
        for segment in conv_segments:
            cost += segment["cost"]
            codes.append([segment[name] for name in _CODE_COLUMNS])
            if segment["spoken"]:
                digest.update((separator + segment["spoken"]).encode())
                separator = "\n"
        values = conv_id, cost, *map("".join, zip(*codes)), digest.hexdigest()
        yield pa.record_batch([[value] for value in values], schema)


def _find_best_edits(
    costs: edits.EditCosts,
    initials: str,
    faults: str,
    closes: bool,
    first: int,
    last: int,
) -> tuple:
    return edits.find_optimal_edits(
        edits.build_steps(initials, faults, closes, costs), first, last
    )


def _apply_row_udf(func: Callable, result_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row. String inputs are memoized, as most conversations share a few code patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def kernel(*arrays: pa.Array) -> pa.Array:
        row_fn = cache(func) if pa.types.is_string(arrays[0].type) else func
        return pa.array(
            list(map(row_fn, *[array.to_pylist() for array in arrays])), arrow_type
        )

    return run_kernel(kernel, result_type, *columns)
