"""Jobs that merge the lexicon and classifier tables, and backfill scores so the merge drops no rows."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from calltone import schemas
from calltone.jobs.exports import export_metrics, export_path
from calltone.operators import merge
from calltone.operators.classifier import TextModel, classify_blocks
from calltone.sources.filesystem import Location
from calltone.sources.tables import (
    RowCountingReader,
    InputError,
    WrittenTable,
    read_table,
    require_disjoint_paths,
    save,
    write_table,
)

log = logging.getLogger(__name__)

_BACKFILLED_SCHEMA = schemas.struct(schemas.CLASSIFIER_SCORED, appended=BooleanType())


def merge_scores(
    spark: SparkSession,
    lexicon_path: str,
    classifier_path: str,
    output_path: str,
    deduplicate: bool = False,
) -> WrittenTable:
    """Join and write the lexicon and classifier scores. ``deduplicate`` keeps one row per block."""
    require_disjoint_paths(spark, output_path, lexicon_path, classifier_path)
    reader = RowCountingReader(spark)
    lexicon_scored = reader.read(lexicon_path, schemas.LEXICON_SCORED)
    classifier_scored = reader.read(classifier_path, schemas.CLASSIFIER_SCORED)
    merge_fn = merge.merge_scores_once if deduplicate else merge.merge_scores
    return reader.report(
        write_table(merge_fn(lexicon_scored, classifier_scored), output_path)
    )


def import_stage_files(
    spark: SparkSession, lexicon_path: str, classifier_path: str, folder: str
) -> WrittenTable:
    """Merge both scorers' stage files into ``<folder>/scored_blocks`` and export the call metrics."""
    require_disjoint_paths(spark, folder, lexicon_path, classifier_path)
    merged = merge_scores(
        spark, lexicon_path, classifier_path, f"{folder}/scored_blocks"
    )
    call_metrics = export_metrics(
        spark, merged.path, export_path(folder, "call_metrics"), "call_metrics"
    )
    return replace(
        call_metrics, rows_read={**merged.rows_read, **call_metrics.rows_read}
    )


def backfill_classifier_scores(
    spark: SparkSession, blocks_path: str, table_path: str, model: TextModel
) -> int:
    """Classify the blocks missing from a classifier table, append them, and return the row count.

    The job is idempotent and never rewrites existing rows. ``table_path`` must be a plain folder
    of Parquet files; to backfill the output of a resumable stage, rerun that stage instead.
    """
    require_disjoint_paths(spark, table_path, blocks_path)
    blocks = read_table(spark, blocks_path, schemas.BLOCK)
    existing_scores = read_table(spark, table_path, schemas.CLASSIFIER_SCORED)
    if not Location(spark, table_path).count("*.parquet"):
        raise InputError(
            f"Cannot append to {table_path}: it is not a plain folder of Parquet files"
        )
    new_scores = classify_blocks(merge.unmatched_blocks(blocks, existing_scores), model)
    appended_count = save(
        new_scores.withColumn("appended", lit(True)), table_path, "parquet", "append"
    )
    log.info("Appended %d rows to %s", appended_count, table_path)
    return appended_count


def read_backfilled_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a classifier table, with an ``appended`` flag that marks the backfilled rows."""
    return (
        spark.read.schema(_BACKFILLED_SCHEMA)
        .parquet(table_path)
        .fillna({"appended": False})
    )
