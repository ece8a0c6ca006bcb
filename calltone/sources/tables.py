"""Read and write Parquet, CSV and JSON Lines tables, with schema validation and row counts.

A table is a file or a folder of files. Its format is inferred from its extension: ``.csv``,
``.json`` or ``.jsonl``, and Parquet otherwise.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_replace
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from calltone.functions.csv_text import parse_field
from calltone.sources import json_files
from calltone.sources.checks import InputError, require_columns
from calltone.sources.csv_files import DIALECT, RECORD_NO, ingest_csv
from calltone.sources.editions import begin_version
from calltone.sources.filesystem import SUCCESS_MARKER, Location
from calltone.sources.listings import (
    PARALLEL_LISTING_THRESHOLD,
    Layout,
    as_pattern,
    list_table_files,
)
from calltone.sources.parquet_footers import find_layouts, merge_schemas
from calltone.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Partition column of append-only tables. It is internal metadata, not part of the data.
COMMIT_ID = "commit_id"
# Partition columns of tables that upsert calls, and the prefixes of each commit's start and end markers.
PERIOD, CALL_RANGE = "fiscal_period", "call_range"
BEGUN, FINISHED = "_begun-", "_finished-"

_FORMATS = {"csv": "csv", "json": "json", "jsonl": "json"}


@dataclass(frozen=True)
class WrittenTable:
    """The result of a table write: its row count and its data as read back from storage."""

    path: str
    rows: int
    data: DataFrame
    rows_read: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> int:
        return len(self.data.columns)

    def __str__(self) -> str:
        return f"{self.rows} rows, {self.columns} columns in {self.path}"


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *other_paths: str
) -> None:
    """Reject an output path that overlaps an input or another output, which the write would corrupt."""
    target = Location(spark, output_path)
    for other_path in other_paths:
        location = Location(spark, other_path)
        if target.holds(location) or location.holds(target):
            raise InputError(f"The output {output_path} overlaps {other_path}")


class RowCountingReader:
    """Reads a job's inputs and counts their rows as part of the job's own scans."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._inputs: dict[str, tuple[DataFrame, Observation]] = {}

    def read(self, path: str, schema: StructType) -> DataFrame:
        """Read a table with ``read_table`` and attach a row count observation."""
        table, observation = self._inputs[path] = (
            read_table(self._spark, path, schema),
            Observation(),
        )
        return table.observe(observation, count("*").alias("rows"))

    def report(self, result: WrittenTable) -> WrittenTable:
        """Log the row count of each input and return ``result`` with those counts attached."""
        # When Spark detects an empty result, it prunes the scans along with their observations.
        rows_read = {
            path: observation.get["rows"] if result.rows else table.count()
            for path, (table, observation) in self._inputs.items()
        }
        log.info("Rows read: %s", rows_read)
        return replace(result, rows_read=rows_read)


def read_table(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read a table, casting the columns in ``schema`` to their declared types and keeping the rest.

    Raises ``InputError`` immediately if the table is missing or any of its files lacks a declared
    column, which Spark would otherwise fill with nulls. Files may differ in column order and
    types. An extra column present in only some files is null for the others.

    CSV files are parsed eagerly by ``ingest_csv``, so malformed records also fail immediately.
    An empty field is null; with ``keep_empty_text``, a quoted empty field is ''.
    """
    kind = get_committed_table_format(spark, path)
    if kind == "csv":
        raw_df = ingest_csv(
            spark,
            [path],
            schema.names,
            create_scratch_folder(spark, "csv"),
            keep_empty_text,
        )
        return _conform_to_schema(raw_df.drop(RECORD_NO), schema)
    scans = _validate_and_plan_scans(spark, path, kind, schema)
    options = {"basePath": path} if len(scans) > 1 else {}
    raw_dfs = [
        spark.read.load(paths, kind, scan_schema, mode="FAILFAST", **options)
        for paths, scan_schema in scans
    ]
    conformed_dfs = [_conform_to_schema(df, schema) for df in raw_dfs]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    get_processed_files: Callable[[], Collection[str]],
    **limits: int,
) -> DataFrame:
    """Like ``read_table``, but stream incoming Parquet or JSON files under Spark's per-trigger limits.

    ``get_processed_files`` returns the files read by previous runs, which need no revalidation.
    """
    kind = get_committed_table_format(spark, path)
    (_, scan_schema), *other_scans = _validate_and_plan_scans(
        spark, path, kind, schema, get_processed_files
    )
    if other_scans:
        raise InputError(
            f"The files of the stream {path} disagree on the type of a column; audit them"
        )
    source = Location(spark, path)
    if source.is_file():
        # A file stream requires a folder or a glob, so build a glob that matches only this file.
        folder, _, name = source.uri.rpartition("/")
        path = f"{folder}/{{{as_pattern(name)}}}"
    # By default, Spark skips files more than a week older than the newest one.
    options = {**limits, "mode": "FAILFAST", "maxFileAge": "36500d"}
    return _conform_to_schema(
        spark.readStream.load(path, kind, scan_schema, **options), schema
    )


def get_committed_table_format(spark: SparkSession, path: str) -> str:
    """Return a table's format after checking that it exists and has no unfinished commit."""
    table = Location(spark, path)
    if table.is_empty():
        raise InputError(f"The input {path} is missing")
    started_count = table.count(f"{{{COMMIT_ID}=,{BEGUN}}}*")
    if started_count and started_count > table.count(
        f"{COMMIT_ID}=*/{SUCCESS_MARKER}"
    ) + table.count(f"{FINISHED}*"):
        raise InputError(
            f"The input {path} has an unfinished commit; finish its stage first"
        )
    return _infer_format(path)


def write_table(rows: DataFrame, path: str) -> WrittenTable:
    """Write a table in the format inferred from its path, overwriting any existing table."""
    kind = _infer_format(path)
    if kind == "csv":
        return write_csv(rows, path)
    # Keep null fields, or JSON output would lose all-null columns.
    row_count = save(rows, path, kind, "overwrite", ignoreNullFields=False)
    return _finalize_write(
        path, row_count, rows.sparkSession.read.load(path, kind, rows.schema)
    )


def write_csv(rows: DataFrame, path: str, keep_empty_text: bool = True) -> WrittenTable:
    """Write CSV files with headers, preserving row order and overwriting existing files.

    Null is written as an empty field. An empty string is written as ``""`` and round-trips; without
    ``keep_empty_text`` it is written like null.
    """
    empty_value = '""' if keep_empty_text else ""
    row_count = save(rows, path, "csv", "overwrite", emptyValue=empty_value, **DIALECT)
    return _finalize_write(
        path, row_count, read_written_csv(rows.sparkSession, path, rows.schema)
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, failing on malformed records."""
    # Spark distinguishes "" from an empty field only if nullValue is a sentinel absent from the data.
    reader = spark.read.options(multiLine=True, nullValue=uuid.uuid4().hex, **DIALECT)
    return reader.csv(path, schema, mode="FAILFAST")


def log_size(table: DataFrame, name: str) -> None:
    """Log a stored table's row and column counts. The count runs only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s has %d rows, %d columns", name, table.count(), len(table.columns))


def save(rows: DataFrame, path: str, kind: str, mode: str, **options: object) -> int:
    """Write the rows and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.save(
        path, kind, mode, **options
    )
    return observation.get["rows"]


def _finalize_write(path: str, row_count: int, df: DataFrame) -> WrittenTable:
    begin_version(Location(df.sparkSession, path))
    table = WrittenTable(path, row_count, df)
    log.info("Wrote %s", table)
    return table


def _infer_format(path: str) -> str:
    return _FORMATS.get(path.rstrip("/").rpartition(".")[2].lower(), "parquet")


def _validate_and_plan_scans(
    spark: SparkSession,
    path: str,
    kind: str,
    schema: StructType,
    get_processed_files: Callable[[], Collection[str]] = set,
) -> list[tuple[list[str], StructType]]:
    """Validate a table against ``schema`` and return the paths and read schema for each scan.

    A single scan covers the whole table unless a column has incompatible types across files.
    """
    if Location(spark, path).is_file():
        file_schema = spark.read.load(path, kind, mode="FAILFAST").schema
        require_columns(file_schema.names, schema.names, path)
        return [([path], _build_scan_schema(file_schema, schema))]
    all_files, partition_schema = list_table_files(spark, path)
    if not all_files:
        raise InputError(f"The input {path} has no data file")
    # JSON has no header or footer, so revalidating even a few files is expensive.
    processed_files = (
        get_processed_files()
        if kind == "json" or len(all_files) > PARALLEL_LISTING_THRESHOLD
        else ()
    )
    files_to_validate = sorted(set(all_files).difference(processed_files))
    # Spark adds the partition columns to any schema it is given.
    required_schema = StructType(
        [column for column in schema if column.name not in partition_schema.names]
    )
    if kind == "json":
        paths = (
            [path]
            if files_to_validate == all_files
            else list(map(as_pattern, files_to_validate))
        )
        return [
            (
                [path],
                _build_scan_schema(
                    _infer_json_schema(spark, paths, required_schema), schema
                ),
            )
        ]
    layouts = find_layouts(spark, files_to_validate or all_files[-1:])
    _validate_layouts(layouts, required_schema, "Parquet")
    scans = [
        (list(map(as_pattern, layout.files)), _build_scan_schema(layout.schema, schema))
        for layout in layouts
    ]
    merged_schema = merge_schemas(scan_schema for _, scan_schema in scans)
    return scans if merged_schema is None else [([path], merged_schema)]


def _infer_json_schema(
    spark: SparkSession, paths: list[str], required_schema: StructType
) -> StructType:
    """Validate each file and infer the schema from all records, or return ``required_schema`` if there are none."""
    layouts = json_files.find_layouts(spark, paths) if paths else []
    _validate_layouts(layouts, required_schema, "JSON Lines")
    return (
        spark.read.json(paths, mode="FAILFAST", recursiveFileLookup=True).schema
        if layouts
        else required_schema
    )


def _validate_layouts(
    layouts: list[Layout], required_schema: StructType, format_name: str
) -> None:
    for layout in layouts:
        if layout.schema is None:
            raise InputError(f"{layout} is not a readable {format_name} file")
        require_columns(layout.schema.names, required_schema.names, str(layout))


def _build_scan_schema(file_schema: StructType, schema: StructType) -> StructType:
    # Read nested columns with their declared type, which matches inner fields by name and fills
    # missing ones with null. Do the same for timestamps to avoid session time zone conversion.
    # All other columns are read with their stored type and cast afterwards.
    overrides = {
        column.name: column
        for column in schema
        if column.name in file_schema.names
        and (
            isinstance(column.dataType, ArrayType)
            or file_schema[column.name].dataType == TimestampType()
        )
    }
    return StructType([overrides.get(column.name, column) for column in file_schema])


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    casts = {}
    for column in schema:
        value = col(column.name)
        source_type = rows.schema[column.name].dataType
        target_type = column.dataType
        if (source_type, target_type) == (StringType(), DoubleType()):
            # An unparseable score is treated as missing; in any other column it is an error.
            casts[column.name] = parse_field(value, target_type)
        elif source_type == StringType() and isinstance(target_type, IntegralType):
            # Writers that store nullable integers as floats write 2024 as '2024.0'.
            casts[column.name] = regexp_replace(value, r"\.0+\z", "").cast(target_type)
        elif source_type != target_type:
            casts[column.name] = value.cast(target_type)
    if casts:
        rows = rows.withColumns(casts)
    internal_columns = {COMMIT_ID, PERIOD, CALL_RANGE}.intersection(rows.columns)
    return rows.drop(*internal_columns) if internal_columns else rows
