"""Incremental row-level stages: block extraction and scoring."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calltone import schemas
from calltone.operators.balance import repartition_if_small
from calltone.operators.classifier import TextModel, classify_blocks
from calltone.operators.cleaning import MIN_BLOCK_WORDS, Lemmatizer, speaker_blocks
from calltone.operators.lexicon import Lexicon
from calltone.sources.editions import begin_version, get_current_version
from calltone.sources.filesystem import Location
from calltone.sources.tables import (
    get_committed_table_format,
    read_table,
    require_disjoint_paths,
    save,
)
from calltone.streaming.commits import AppendTable
from calltone.streaming.runner import StreamJob, StreamRun, Target

ROWS_PER_COMMIT = 500
_MAX_ROWS_PER_PART = 100_000


def extract_blocks(
    spark: SparkSession,
    source: str,
    target: Target,
    lemmatizer: Lemmatizer,
    nested: bool = False,
    min_words: int = MIN_BLOCK_WORDS,
) -> StreamRun:
    """Extract cleaned speaker blocks from new serialised or nested transcripts."""
    schema = schemas.NESTED_CALL if nested else schemas.SERIALISED_CALL
    return run_stage(
        spark,
        source,
        schema,
        target,
        lambda calls: speaker_blocks(calls, lemmatizer, min_words),
    )


def extract_blocks_from_csv(
    spark: SparkSession,
    source: str,
    target: Target,
    lemmatizer: Lemmatizer,
    min_words: int = MIN_BLOCK_WORDS,
) -> StreamRun:
    """Extract blocks from one raw CSV file without ids, tagging each with its transcript's ``record_no``.

    The file is parsed in parallel and staged in parts, so an interrupted run can resume mid-file.
    """
    if not Location(spark, source).is_file():
        raise InputError(f"The input {source} is missing, or is not a single file")

    def extract(calls: DataFrame) -> DataFrame:
        return speaker_blocks(calls, lemmatizer, min_words).withColumnRenamed(
            "transcript_id", "record_no"
        )

    return run_stage(
        spark,
        source,
        schemas.SERIALISED_CALL,
        target,
        extract,
        record_no="transcript_id",
    )


def score_with_lexicon(
    spark: SparkSession, source: str, target: Target, lexicon: Lexicon
) -> StreamRun:
    """Add a lexicon score to new blocks."""
    return run_stage(spark, source, schemas.BLOCK, target, lexicon.score)


def score_with_classifier(
    spark: SparkSession, source: str, target: Target, model: TextModel
) -> StreamRun:
    """Add a label and a confidence score to new blocks. Committed blocks are never rescored."""
    return run_stage(
        spark,
        source,
        schemas.BLOCK,
        target,
        lambda blocks: classify_blocks(blocks, model),
    )


def classify_in_parts(
    spark: SparkSession,
    source: str,
    target: Target,
    model: TextModel,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> StreamRun:
    """Classify a large, static input in commits of at most ``rows_per_commit`` blocks.

    A file cannot span commits, so the first run stages the input as small files next to the
    checkpoint. The job refuses to resume if the input or the commit size changes later.
    """
    require_disjoint_paths(spark, target.output, source)
    rows_per_file = min(rows_per_commit, _MAX_ROWS_PER_PART)
    get_committed_table_format(spark, source)
    source_location = Location(spark, source)
    version = f"{get_current_version(source_location)}-{source_location.size()}-{rows_per_file}"
    staging_dir = Location(spark, f"{target.progress}-parts/of{version}")
    if not get_current_version(staging_dir):
        blocks = read_table(spark, source, schemas.BLOCK)
        save(
            blocks.hint("rebalance"),
            staging_dir.uri,
            "parquet",
            "overwrite",
            maxRecordsPerFile=rows_per_file,
        )
        begin_version(staging_dir)
    batched_target = replace(target, files_per_commit=rows_per_commit // rows_per_file)
    return score_with_classifier(spark, staging_dir.uri, batched_target, model)


def score_with_both(
    spark: SparkSession, source: str, target: Target, lexicon: Lexicon, model: TextModel
) -> StreamRun:
    """Add lexicon and classifier scores to new blocks in one pass, avoiding a separate merge."""
    return run_stage(
        spark,
        source,
        schemas.BLOCK,
        target,
        lambda blocks: lexicon.score(classify_blocks(blocks, model)),
    )


def run_stage(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: Target,
    transform: Callable[[DataFrame], DataFrame],
    record_no: str | None = None,
) -> StreamRun:
    """Apply ``transform`` to the new files in ``source`` and append the result to the target."""
    job = StreamJob(spark, target)
    stream = job.read(source, schema, record_no)
    table = AppendTable(spark, target.output)

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        table.append(transform(repartition_if_small(batch)), commit_id)

    return job.run(stream, table, write_batch)
