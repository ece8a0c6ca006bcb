"""Access to an archive, a directory that stores the standard tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from calltone import schemas
from calltone.sources.tables import read_table

TABLES = {
    "transcript_feed": schemas.TRANSCRIPT_FEED,
    "transcripts": schemas.TRANSCRIPTS,
    "clean_blocks": schemas.CLEAN_BLOCKS,
    "lexicon_scored": schemas.LEXICON_SCORED,
    "classifier_scored": schemas.CLASSIFIER_SCORED,
    "scored_blocks": schemas.SCORED_BLOCKS,
    "scored_csv_files": schemas.SCORED_CSV_FILES,
    "word_forms": schemas.WORD_FORMS,
    "tone_lexicon": schemas.TONE_LEXICON,
    "classifier_weights": schemas.CLASSIFIER_WEIGHTS,
    "report_selections": schemas.REPORT_SELECTIONS,
}


def table_path(archive: str, name: str) -> str:
    """Return the path of a table in the archive."""
    return f"{archive}/{name}.parquet"


def load(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return read_table(spark, table_path(archive, name), TABLES[name])


def count_table_nulls(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Return the row count and null count for each declared column of a table."""
    columns = TABLES[name].names
    counts_df = load(spark, archive, name).agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        *[count_if(isnull(column)).alias(column) for column in columns],
    )
    return counts_df.unpivot(
        ["table_name", "row_count"], columns, "column_name", "null_count"
    )
