"""Parse and validate scored blocks delivered as CSV files.

The input has one row per file, with ``file_id``, ``file_name`` and ``body``. Each file has its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from calltone.functions.csv_text import csv_fields, csv_records, parse_field
from calltone.functions.scores import label_score
from calltone.functions.text import null_to_empty
from calltone.schemas import SCORED_BLOCK

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"

_FILE_COLUMNS = ("file_id", "file_name", "status", "missing_columns")
_SCORE_COLUMNS = [
    field.name for field in SCORED_BLOCK if field.dataType == DoubleType()
]
# A malformed value in these columns rejects the record, whereas a malformed score is coerced to zero.
_STRICT_COLUMNS = [
    f.name for f in SCORED_BLOCK if f.dataType not in (StringType(), DoubleType())
]


def check_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and the comma-separated ``missing_columns`` of its header."""
    body = null_to_empty(col("body"))
    header = csv_fields(null_to_empty(get("_records", 0)))
    missing = array_except(lit(SCORED_BLOCK.names), "_header")
    is_incomplete = col("missing_columns") != ""
    status = when(body == "", EMPTY).when(is_incomplete, MISSING_COLUMNS).otherwise(OK)
    return (
        files.withColumn("_records", csv_records(body))
        .withColumn("_header", header)
        .withColumn("missing_columns", array_join(missing, ","))
        .withColumn("status", status)
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with typed fields and a ``reason`` if it is rejected.

    A file that is rejected or has no records produces one row with a null ``record_number``.
    Malformed scores are null at this stage.
    """
    is_ok = col("status") == OK
    column_positions = transform(
        lit(SCORED_BLOCK.names),
        lambda name: array_position("_header", name).cast("int"),
    )
    data_records = when(is_ok, F.slice("_records", 2, size("_records")))
    exploded_records = posexplode_outer(data_records).alias("at", "record")
    records = (
        check_headers(files)
        .withColumns({"_width": size("_header"), "_places": column_positions})
        .select(*_FILE_COLUMNS, "_width", "_places", exploded_records)
        .withColumn("_fields", csv_fields(col("record")))
    )

    def get_raw_field(name: str) -> Column:
        field = get("_fields", col("_places")[SCORED_BLOCK.names.index(name)] - 1)
        return when(field != "", field)

    reason = when(~is_ok, col("status")).when(
        array_size("_fields") != col("_width"), "field_count"
    )
    for name in _STRICT_COLUMNS:
        reason = reason.when(
            get_raw_field(name).isNotNull() & isnull(name), f"invalid_{name}"
        )
    typed_cols = {
        f.name: parse_field(get_raw_field(f.name), f.dataType) for f in SCORED_BLOCK
    }
    return records.withColumns(typed_cols).select(
        *_FILE_COLUMNS,
        (col("at") + 1).alias("record_number"),
        "record",
        reason.alias("reason"),
        *SCORED_BLOCK.names,
    )


def get_accepted_blocks(records: DataFrame) -> DataFrame:
    """Return valid records as scored blocks, filling null or malformed scores with 0 and null text with ''."""
    return (
        records.filter(_is_accepted())
        .select("file_id", *SCORED_BLOCK.names)
        .fillna({"clean_text": "", **dict.fromkeys(_SCORE_COLUMNS, 0.0)})
        .withColumn("finbert_score", label_score(col("finbert_sentiment")))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Return rejected files and records with the rejection reason and, for records, the raw text."""
    return records.filter(isnotnull("reason")).select(
        "file_id", "file_name", "record_number", "reason", "missing_columns", "record"
    )


def summarize_files(records: DataFrame) -> DataFrame:
    """Return each file's status and its total, rejected and coerced (score set to 0) record counts."""

    def when_file_ok(count: Column) -> Column:
        return when(col("status") == OK, count)

    has_null_score = expr(" OR ".join(f"{name} IS NULL" for name in _SCORE_COLUMNS))
    return records.groupBy(*_FILE_COLUMNS).agg(
        when_file_ok(F.count("record_number")).alias("records"),
        when_file_ok(F.count("reason")).alias("rejected_records"),
        when_file_ok(count_if(_is_accepted() & has_null_score)).alias(
            "coerced_records"
        ),
    )


def _is_accepted() -> Column:
    return isnotnull("record_number") & isnull("reason")
