"""Classify blocks by speaker role and call section.

There are two labellings. ``speaker_role`` is derived from keywords in the speaker line and stored
with each block. ``speaker_role_v2`` also uses firm names and the text, and detects more analysts.
Both use substring matching by default, so 'Director' matches 'cto' and is labelled management.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    row_number,
    when,
)

from calltone.functions.text import contains_any, contains_any_word, has_min_words
from calltone.vocabulary import (
    ANALYST,
    MANAGEMENT,
    OPERATOR,
    OTHER,
    PREPARED,
    QA,
    QUESTION_CUES,
    RELABEL_KEYWORDS,
    SPEAKER_KEYWORDS,
    RoleKeywords,
)

ROLE = "speaker_role_v2"
SECTION = "section"
ROLE_FLAGS = ("is_operator", "is_management", "is_analyst")

# Minimum words in a block for a question cue to identify the speaker as an analyst.
MIN_QUESTION_WORDS = 21


def keyword_role(
    speaker_col: str,
    keywords: RoleKeywords = SPEAKER_KEYWORDS,
    whole_words: bool = False,
) -> Column:
    """Infer the speaker's role from keywords in ``speaker_col``."""
    matches_any = contains_any_word if whole_words else contains_any
    speaker_expr = f"lower(`{speaker_col}`)"
    return _role_by_priority(
        matches_any(speaker_expr, keywords.operator),
        matches_any(speaker_expr, keywords.management),
        matches_any(speaker_expr, keywords.analyst),
    )


def relabel(
    blocks: DataFrame,
    text_col: str = "clean_text",
    keywords: RoleKeywords = RELABEL_KEYWORDS,
    cues: Sequence[str] = QUESTION_CUES,
) -> DataFrame:
    """Add ``speaker_role_v2``, the three flags it is derived from, and ``section``."""
    has_cue = col("_has_cue")
    is_question = has_cue & has_min_words(col(text_col), MIN_QUESTION_WORDS)
    flags = {
        "is_operator": contains_any("_speaker", keywords.operator),
        "is_management": contains_any("_speaker", keywords.management),
        "is_analyst": is_question | contains_any("_speaker", keywords.analyst),
    }
    labels = {
        ROLE: _role_by_priority(*map(col, ROLE_FLAGS)),
        SECTION: when(has_cue, QA).otherwise(PREPARED),
    }
    return (
        blocks.withColumns({"_speaker": lower("speaker"), "_text": lower(text_col)})
        .withColumn("_has_cue", contains_any("_text", cues))
        .withColumns(flags)
        .withColumns(labels)
        .drop("_speaker", "_text", "_has_cue")
    )


def filter_management(relabelled_df: DataFrame) -> DataFrame:
    """Return management blocks. Filtering on the flags, not the role, avoids scanning the text."""
    return relabelled_df.filter(col("is_management") & ~col("is_operator"))


def speaker_directory(
    turns: DataFrame, keywords: RoleKeywords = SPEAKER_KEYWORDS
) -> DataFrame:
    """Return each speaker's turn count and role under substring and whole-word matching."""
    return (
        turns.groupBy("speaker")
        .agg(count("*").alias("turns"))
        .withColumn("substring_role", keyword_role("speaker", keywords))
        .withColumn(
            "whole_word_role", keyword_role("speaker", keywords, whole_words=True)
        )
        .withColumn("differs", col("substring_role") != col("whole_word_role"))
    )


def compare_raw_and_clean(turns: DataFrame) -> DataFrame:
    """Compare labels from ``text`` and ``clean_text``; cleaning removes most question cues."""
    for version, text_col in (("raw", "text"), ("clean", "clean_text")):
        renames = {ROLE: f"role_{version}", SECTION: f"section_{version}"}
        turns = relabel(turns, text_col).drop(*ROLE_FLAGS).withColumnsRenamed(renames)
    differs = expr("role_raw != role_clean OR section_raw != section_clean")
    return turns.withColumn("differs", differs)


def distribution(relabelled_df: DataFrame, label_col: str) -> DataFrame:
    """Count blocks per role or section, ranked by descending frequency."""
    counts = relabelled_df.groupBy(label_col).agg(count("*").alias("blocks"))
    position = row_number().over(Window.orderBy(desc("blocks"), label_col))
    return counts.withColumn("position", position)


def role_transitions(relabelled_df: DataFrame) -> DataFrame:
    """Count blocks and speakers per (stored, new) role pair, with its share of the stored role."""
    stored_role = coalesce("speaker_role", lit("(none)")).alias("speaker_role")
    transitions = relabelled_df.groupBy(stored_role, ROLE).agg(
        count("*").alias("blocks"), count_distinct("speaker").alias("speakers")
    )
    stored_total = F.sum("blocks").over(Window.partitionBy("speaker_role"))
    return transitions.withColumn("share", col("blocks") / stored_total)


def _role_by_priority(
    is_operator: Column, is_management: Column, is_analyst: Column
) -> Column:
    return (
        when(is_operator, OPERATOR)
        .when(is_management, MANAGEMENT)
        .when(is_analyst, ANALYST)
        .otherwise(OTHER)
    )
