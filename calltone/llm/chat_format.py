"""Format conversations as training text with a loss mask, and parse that text back into turns.

Uses only DataFrame operations. Template markers inside a role or text are escaped, so a message
cannot terminate its own turn or inject a turn for another role.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    flatten,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from calltone.functions.values import compute_once
from calltone.llm.reply_trees import PATH, select_best_paths

# Maximum number of turns formatted in one segment.
SEGMENT_TURNS = 256

# Exclude the score from window keys: partitioning by a float would make Spark shuffle again to aggregate.
_PATH_KEY = [name for name in PATH if name != "path_score"]


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for the turn format: ``opening``, role, ``separator``, text, ``closing``, line feed."""

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        non_leading_chars = "".join(marker[1:] for marker in markers)
        if (
            min(map(len, markers)) < 2
            or any(
                marker[0] in non_leading_chars or {*"\\\n"} & {*marker}
                for marker in markers
            )
            or sum(marker.startswith(other) for marker in markers for other in markers)
            > len(markers)
        ):
            raise ValueError(
                "Markers must be unable to overlap, and hold no backslash or line feed"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert a backslash after the first character of each marker."""
        text = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        for marker in astuple(self):
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turn structs with ``role`` and ``text``."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substring_index(raw_turn, self.closing, 1)
            role = self.unescape(substring_index(body, self.separator, 1))
            text = self.unescape(substring_index(body, self.separator, -1))
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format each path chosen by ``select_best_paths`` as one row, following its rules for malformed input.

    Returns ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text and its ``loss_mask``:
    the zero-based, end-exclusive code point spans of the ``target_role`` messages.
    A null role or text is written as an empty string.

    Long paths are formatted as segments in parallel and concatenated afterwards. Text is never
    truncated; use ``format_segments`` for paths too large for a single row.
    """
    segments = format_segments(messages, branches, template, target_role, segment_turns)
    is_single_segment = col("path_length") <= segment_turns
    short_paths = segments.filter(is_single_segment).drop("segment")
    return short_paths.unionByName(
        _concat_segments(segments.filter(~is_single_segment))
    ).drop("path_length")


def format_segments(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format paths like ``format_chats``, but split each into rows of at most ``segment_turns`` turns.

    Each row has a zero-based ``segment`` index and the ``path_length`` in turns. ``loss_mask`` offsets
    are relative to the segment. Concatenating a path's segments in order gives its full text.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be at least 1")
    prefix = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    suffix = template.closing + "\n"
    running_window = Window.partitionBy(*_PATH_KEY, "segment").orderBy("turn")
    end_offset = F.sum(F.length("piece")).over(running_window) - len(suffix)
    span = struct((col("end") - col("chars")).alias("start"), "end")
    formatted_turns = sort_array(collect_list(struct("turn", "piece")))["piece"]
    spans = collect_list(when(col("role") == target_role, span))
    return (
        select_best_paths(messages, branches)
        .withColumn("segment", expr(f"turn div {segment_turns}"))
        .withColumn("text", template.escape(col("text")))
        .withColumns(
            {"piece": concat(prefix, "text", lit(suffix)), "chars": F.length("text")}
        )
        .withColumn("end", end_offset)
        .groupBy(*PATH, "segment")
        .agg(
            array_join(formatted_turns, "").alias("formatted"),
            sort_array(spans).alias("loss_mask"),
        )
    )


def _concat_segments(segments: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*_PATH_KEY)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def shift_span(span: Column) -> Column:
        return struct(
            *[(span[bound] + col("offset")).alias(bound) for bound in ("start", "end")]
        )

    texts = sort_array(collect_list(struct("segment", "formatted")))["formatted"]
    spans = flatten(collect_list(transform("loss_mask", shift_span)))
    return (
        segments.withColumn(
            "offset", zeroifnull(F.sum(F.length("formatted")).over(preceding_window))
        )
        .groupBy(*PATH)
        .agg(
            array_join(texts, "").alias("formatted"),
            sort_array(spans).alias("loss_mask"),
        )
    )


def extract_masked_spans(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_span(span: Column, utf32_bytes: Column) -> Column:
        # Also decode the marker's last character, so a leading U+FEFF is not read as a byte order mark.
        start = 4 * span["start"] - 3
        length = 4 * (span["end"] - span["start"] + 1)
        text = decode(substring(utf32_bytes, start, length), "UTF-32")
        return ChatTemplate.unescape(substr(text, lit(2)))

    # UTF-32 uses four bytes per code point, so each span can be sliced without scanning from the start.
    return compute_once(
        encode(formatted, "UTF-32"),
        lambda utf32_bytes: transform(
            loss_mask, lambda span: extract_span(span, utf32_bytes)
        ),
    )


def audit_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations, and compute sizes and hashes of their turns and loss mask text.

    Returns one row per ``format_chats`` row, regardless of id, and ignores extra columns. Null roles and
    texts were written as empty strings. With no assistant turn, ``loss_sha256`` hashes the empty string.
    """
    loss_text = array_join(extract_masked_spans(col("formatted"), col("loss_mask")), "")
    parsed = chats.withColumns(
        {"turns": template.parse(col("formatted")), "learned": loss_text}
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
