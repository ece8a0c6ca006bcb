"""Find the start of the Q&A section using change point detection on a transcript's turns.

Question cues identify questions but not their answers. The turns are therefore modelled as two
segments with different question rates, and the change point is the maximum-likelihood split.
Running counts give the likelihood of every split in one pass. Each transcript comes from a single
input row, so its window partition is bounded in size, and the window does not need the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    log,
    struct,
    when,
    zeroifnull,
)

from calltone.functions.scores import settled
from calltone.operators.roles import ROLE, SECTION, relabel
from calltone.operators.turns import extract_turns
from calltone.vocabulary import ANALYST, PREPARED, QA

_ID, _PLACE = "transcript_id", "block_idx"


def with_qa_start(turns: DataFrame, is_question: Column) -> DataFrame:
    """Add ``qa_start_idx``, the ``block_idx`` at which each transcript's Q&A begins.

    A split is eligible only if the question rate is strictly higher after it; ties go to the
    earliest. If none is eligible, the start is the first turn, or null if there are no questions.
    """
    window = Window.partitionBy(_ID)
    preceding = window.orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    turns_before = count("*").over(preceding)
    questions_before = count_if(is_question).over(preceding)
    turns_after = count("*").over(window) - turns_before
    questions_after = count_if(is_question).over(window) - questions_before
    log_likelihood = settled(
        _log_likelihood(turns_before, questions_before)
        + _log_likelihood(turns_after, questions_after)
    )
    split = when(
        questions_after * turns_before > questions_before * turns_after,
        struct(-log_likelihood, _PLACE),
    )
    fallback_start = when(bool_or(is_question).over(window), F.min(_PLACE).over(window))
    start = coalesce(F.min("_cut").over(window)[_PLACE], fallback_start)
    return (
        turns.withColumn("_cut", split).withColumn("qa_start_idx", start).drop("_cut")
    )


def section_by_position() -> Column:
    """Derive a turn's section from its position. Requires the output of ``with_qa_start``."""
    return when(col(_PLACE) >= col("qa_start_idx"), QA).otherwise(PREPARED)


def qa_boundaries(transcripts: DataFrame) -> DataFrame:
    """Return each transcript's ``qa_start_idx`` and its counts of ``turns`` and ``qa_turns``.

    A turn counts as a question if its speaker line or raw text identifies an analyst.
    ``recovered_turns`` counts Q&A turns with no question cue; ``cued_turns`` counts all turns
    that have one.
    """
    turns = with_qa_start(
        relabel(extract_turns(transcripts), "text"), col(ROLE) == ANALYST
    )
    in_qa = section_by_position() == QA
    has_cue = col(SECTION) == QA
    conditions = {
        "qa_turns": in_qa,
        "recovered_turns": in_qa & ~has_cue,
        "cued_turns": has_cue,
    }
    boundaries = turns.groupBy(_ID).agg(
        count("*").alias("turns"),
        F.min("qa_start_idx").alias("qa_start_idx"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return (
        transcripts.select(_ID)
        .join(boundaries, _ID, "left")
        .fillna(0, ["turns", *conditions])
    )


def boundary_gain(boundaries: DataFrame) -> DataFrame:
    """Return one row comparing Q&A transcript and turn counts for the boundary and cue methods."""
    agg_exprs = [count("*").alias("transcripts")]
    for method, turn_count in (
        ("boundary", col("qa_turns")),
        ("cue", col("cued_turns")),
    ):
        agg_exprs.append(count_if(turn_count > 0).alias(f"with_qa_by_{method}"))
        agg_exprs.append(zeroifnull(F.sum(turn_count)).alias(f"qa_turns_by_{method}"))
    return boundaries.agg(*agg_exprs)


def _log_likelihood(turn_count: Column, question_count: Column) -> Column:
    counts = question_count, turn_count - question_count
    return sum(when(n > 0, n * log(n / turn_count)).otherwise(0.0) for n in counts)
