"""Jobs that ingest source data into the archive and export raw transcripts as CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from calltone import schemas
from calltone.operators import csv_deliveries
from calltone.operators.balance import repartition_if_small
from calltone.sources.tables import (
    InputError,
    WrittenTable,
    read_table,
    require_disjoint_paths,
    write_csv,
    write_table,
)


@dataclass(frozen=True)
class CsvImportResult:
    """The typed blocks table and the quarantine table written by a CSV import."""

    blocks: WrittenTable
    quarantine: WrittenTable


def ingest_transcripts(
    spark: SparkSession, feed: str, output: str, split: str = "train"
) -> WrittenTable:
    """Overwrite the raw table with one split of the source dataset, leaving its values unchanged."""
    require_disjoint_paths(spark, output, feed)
    feed_df = read_table(spark, feed, schemas.TRANSCRIPT_FEED)
    split_df = feed_df.filter(col("dataset_split") == split).drop("dataset_split")
    return write_table(split_df, output)


def export_transcripts_csv(
    spark: SparkSession, source: str, output: str
) -> WrittenTable:
    """Write serialised transcripts as CSV with headers. Empty strings become null; nothing else changes."""
    require_disjoint_paths(spark, output, source)
    return write_csv(
        read_table(spark, source, schemas.TRANSCRIPTS), output, keep_empty_text=False
    )


def import_scored_csv(
    spark: SparkSession, source: str, output: str, quarantine_path: str
) -> CsvImportResult:
    """Load scored CSV files into a typed table, quarantining invalid files and records."""
    require_disjoint_paths(spark, output, source, quarantine_path)
    require_disjoint_paths(spark, quarantine_path, source)
    files_df = read_table(spark, source, schemas.SCORED_CSV_FILES)
    records_df = csv_deliveries.read_records(repartition_if_small(files_df)).persist()
    try:
        quarantine_table = write_table(
            csv_deliveries.quarantine(records_df), quarantine_path
        )
        return CsvImportResult(
            write_table(csv_deliveries.get_accepted_blocks(records_df), output),
            quarantine_table,
        )
    finally:
        records_df.unpersist()


def validate_scored_files(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Return a validation summary for each scored CSV file, without importing it.

    In strict mode, raise ``InputError`` for the first file that is missing a required column.
    """
    files_df = repartition_if_small(read_table(spark, source, schemas.SCORED_CSV_FILES))
    if strict:
        invalid_df = csv_deliveries.check_headers(files_df).filter(
            col("status") != csv_deliveries.OK
        )
        first_invalid = (
            invalid_df.select("file_id", "file_name", "missing_columns")
            .orderBy("file_id")
            .first()
        )
        if first_invalid:
            raise InputError(
                f"{first_invalid.file_name} lacks the column(s): {first_invalid.missing_columns}"
            )
    return csv_deliveries.summarize_files(csv_deliveries.read_records(files_df))
