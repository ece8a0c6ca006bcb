"""Entity resolution for speakers across spellings, titles and companies.

Transcripts only occasionally include a title or firm, so most speaker labels have no role of their
own. Linking the labels of one person lets a bare name inherit the role of its titled form.

Blocking avoids an all-pairs comparison. A name's blocking keys are the *patterns* formed by putting a
wildcard at one character or insertion point. Two different names share a pattern if and only if their
edit distance is 1, so it is enough to link each name to the smallest name with the same pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from calltone.functions.keys import is_complete_call
from calltone.functions.text import SPACE, contains_any, split_lowercase_words
from calltone.operators.balance import as_lookup, join_aggregate
from calltone.operators.graph import connected_components
from calltone.operators.roles import keyword_role
from calltone.schemas import CALL_FIELDS
from calltone.sources.scratch import materialize
from calltone.vocabulary import (
    ANALYST,
    MANAGEMENT,
    UNKNOWN_SPEAKER_KEYWORDS,
    OPERATOR,
    OTHER,
    RELABEL_KEYWORDS,
)

# A comma, semicolon, line feed or standalone dash separates the name from the title or firm.
_END_OF_NAME = rf"(?U)[,;\n]|{SPACE}[-–]{SPACE}"


def normalize_speaker_name(speaker: Column) -> Column:
    """Strip any title or firm from a speaker label and join its lower-cased words with single spaces."""
    return array_join(split_lowercase_words(split(speaker, _END_OF_NAME, 2)[0]), " ")


def link_speakers(blocks: DataFrame) -> DataFrame:
    """Return ``blocks``, ``person``, ``own_role`` and ``linked_role`` for each non-null ``speaker``.

    Speakers are linked if their names are equal, or if they share a symbol and their names have a
    Levenshtein distance of 1. Each connected component is one person, identified by the name that sorts
    first. Placeholders, such as operators and one-word names, are never linked and have a null person.
    A speaker without a role inherits management or analyst, whichever accounts for more of the
    person's blocks. Ties go to management.
    """
    is_unnamed = ~col("name").contains(" ") | contains_any(
        "name", UNKNOWN_SPEAKER_KEYWORDS
    )
    is_placeholder = is_unnamed | (col("own_role") == OPERATOR)
    appearances = materialize(
        blocks.filter(isnotnull("speaker"))
        .groupBy("speaker", "symbol")
        .agg(count("*").alias("blocks"))
        .withColumns(
            {"name": normalize_speaker_name(col("speaker")), "own_role": own_role()}
        )
        .withColumn("name", when(~is_placeholder, col("name")))
    )
    edges = one_edit_links(appearances.select("symbol", "name").dropna().distinct())
    aliases = connected_components(edges).toDF("name", "person")
    speakers = appearances.groupBy("speaker", "name", "own_role").agg(
        F.sum("blocks").alias("blocks")
    )
    speakers = speakers.join(aliases, "name", "left").withColumn(
        "person", coalesce("person", "name")
    )

    def count_blocks(role: str) -> Column:
        return F.sum(when(col("own_role") == role, col("blocks")).otherwise(0))

    majority_role = when(
        count_blocks(MANAGEMENT) >= count_blocks(ANALYST), MANAGEMENT
    ).otherwise(ANALYST)
    labelled_speakers = speakers.filter(col("own_role").isin(MANAGEMENT, ANALYST))
    person_roles = labelled_speakers.groupBy("person").agg(
        majority_role.alias("usual_role")
    )
    inherited_role = when(col("own_role") == OTHER, col("usual_role"))
    return join_aggregate(speakers, person_roles, ["person"], "left").select(
        "speaker",
        "blocks",
        "person",
        "own_role",
        coalesce(inherited_role, "own_role").alias("linked_role"),
    )


def one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges that connect all ``name`` values at edit distance 1 within a ``symbol``.

    A name of n characters has 2n + 1 patterns and emits at most that many edges, however common it is.
    """

    def hash_pattern(index: Column) -> Column:
        # Even indices are insertion points and odd indices are characters.
        prefix = left("name", shiftright(index, 1))
        suffix = substr("name", shiftright(index + 3, 1))
        return xxhash64("symbol", prefix, lit("\n"), suffix)

    patterns = transform(sequence(lit(0), 2 * length("name")), hash_pattern)
    name_patterns = names.select("name", explode(patterns).alias("pattern"))
    buckets = name_patterns.groupBy("pattern").agg(
        F.min("name").alias("first"), count("*").alias("names")
    )
    candidates = join_aggregate(
        name_patterns, buckets.filter("names > 1"), ["pattern"]
    ).select("name", "first")
    # The distance check also removes false matches from hash collisions.
    return candidates.filter(levenshtein("name", "first", 1) == 1)


def own_role() -> Column:
    """Infer the role from the title or firm in a row's speaker label."""
    return keyword_role("speaker", RELABEL_KEYWORDS)


def with_linked_role(blocks: DataFrame, linked_speakers: DataFrame) -> DataFrame:
    """Add each row's ``linked_role`` from a materialized result of ``link_speakers``."""
    inherited_roles = linked_speakers.filter("linked_role != own_role").select(
        "speaker", "linked_role"
    )
    joined = blocks.join(as_lookup(inherited_roles), "speaker", "left")
    return joined.select(
        *blocks.columns, coalesce("linked_role", own_role()).alias("linked_role")
    )


def linking_gain(blocks: DataFrame, linked_speakers: DataFrame) -> DataFrame:
    """Count complete ``calls`` and those with both management and analysts, before and after linking."""
    complete_call_blocks = blocks.filter(is_complete_call()).withColumn(
        "own_role", own_role()
    )
    role_cols = ("own_role", "linked_role")
    has_both_roles = [
        (
            bool_or(col(role_col) == MANAGEMENT) & bool_or(col(role_col) == ANALYST)
        ).alias(role_col)
        for role_col in role_cols
    ]
    counts = [
        count_if(role_col).alias(f"with_both_by_{role_col}") for role_col in role_cols
    ]
    calls = (
        with_linked_role(complete_call_blocks, linked_speakers)
        .groupBy(*CALL_FIELDS)
        .agg(*has_both_roles)
    )
    return calls.agg(count("*").alias("calls"), *counts)
