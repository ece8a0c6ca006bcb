"""Compute each stage's output row count for a set of transcripts without running a scorer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from calltone import schemas
from calltone.functions.keys import hash_columns
from calltone.operators.cleaning import MIN_BLOCK_WORDS, Lemmatizer, clean_turns
from calltone.operators.metrics import ROLE_KEYS, ROLE_SECTION_KEYS
from calltone.operators.roles import keyword_role, relabel
from calltone.operators.turns import extract_turns


def compute_stage_sizes(
    transcripts: DataFrame, lemmatizer: Lemmatizer, min_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Compute ``row_count`` and ``column_count`` per ``stage`` in one pass over the payloads.

    The counts show where turns are dropped and how much a merge of separately scored blocks would
    fan out: k identical blocks produce k * k rows.
    """
    turns = extract_turns(transcripts)
    cleaned_df = clean_turns(turns, lemmatizer).withColumn(
        "speaker_role", keyword_role("speaker")
    )
    block_id = when(
        col("block_length") >= min_words, hash_columns(schemas.BLOCK_FIELDS)
    )
    group_keys = [*ROLE_SECTION_KEYS, "speaker_role"]
    counts = (
        relabel(cleaned_df)
        .groupBy(*group_keys, block_id.alias("block_id"))
        .agg(count("*").alias("copies"))
        .groupBy(*group_keys, isnotnull("block_id").alias("is_block"))
        .agg(
            F.sum("copies").alias("turns"), expr("sum(copies * copies)").alias("pairs")
        )
    )
    # Null for short turns, so the sums and distinct counts below skip them.
    block_flag = when(col("is_block"), 1)
    stages = {
        "turns": (F.sum("turns"), turns.schema),
        "blocks": (F.sum(block_flag * col("turns")), cleaned_df.drop("text").schema),
        "merged": (F.sum(block_flag * col("pairs")), schemas.SCORED_BLOCK),
        "call_metrics": (
            count_distinct(block_flag, *schemas.CALL_FIELDS),
            schemas.CALL_METRICS,
        ),
        "role_metrics": (count_distinct(block_flag, *ROLE_KEYS), schemas.ROLE_METRICS),
        "role_section_metrics": (
            count_distinct(block_flag, *ROLE_SECTION_KEYS),
            schemas.ROLE_SECTION_METRICS,
        ),
    }
    input_stage = {"transcripts": (count("*"), transcripts.schema)}
    return _aggregate_stage_sizes(transcripts, input_stage).union(
        _aggregate_stage_sizes(counts, stages)
    )


def _aggregate_stage_sizes(df: DataFrame, stages: dict[str, tuple]) -> DataFrame:
    sizes = [
        struct(
            lit(stage).alias("stage"),
            coalesce(row_count, lit(0)).alias("row_count"),
            lit(len(schema)).alias("column_count"),
        )
        for stage, (row_count, schema) in stages.items()
    ]
    return df.agg(array(*sizes).alias("sizes")).select(inline("sizes"))
