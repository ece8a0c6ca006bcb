"""Audit a table's files for schema drift. Unlike a read, an audit reports problems without failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calltone.sources import csv_files, json_files, parquet_footers
from calltone.sources.listings import Layout, list_table_files
from calltone.sources.tables import get_committed_table_format

_AUDIT_SCHEMA = (
    "first_file string, files long, rows long, is_readable boolean, "
    "missing_columns string, retyped_columns string, extra_columns string"
)


def audit_files(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Report file count, row count and schema differences per layout of a Parquet, CSV or JSON table.

    Only Parquet files store column types, so ``retyped_columns`` is empty for other formats.
    """
    file_format = get_committed_table_format(spark, path)
    findings = []
    layouts, partition_columns = _discover_layouts(spark, path, file_format)
    for layout in layouts:
        actual_types = {field.name: field.dataType for field in layout.schema or ()}
        comparable_fields = [
            field
            for field in expected_schema
            if file_format == "parquet" and field.name in actual_types
        ]
        schema_diffs = (
            [
                name
                for name in expected_schema.names
                if name not in [*actual_types, *partition_columns]
            ],
            [
                field.name
                for field in comparable_fields
                if actual_types[field.name] != field.dataType
            ],
            [name for name in actual_types if name not in expected_schema.names],
        )
        counts = len(layout.files), layout.rows
        findings.append(
            (
                layout.files[0],
                *counts,
                layout.schema is not None,
                *map(",".join, schema_diffs),
            )
        )
    return spark.createDataFrame(findings, _AUDIT_SCHEMA)


def _discover_layouts(
    spark: SparkSession, path: str, file_format: str
) -> tuple[list[Layout], list[str]]:
    """Return the layouts and the partition columns that a read would infer from directory names."""
    if file_format == "csv":
        return csv_files.find_layouts(spark, [path]), []
    files, partition_schema = list_table_files(spark, path)
    if file_format == "json":
        return json_files.find_layouts(spark, [path]), partition_schema.names
    return parquet_footers.find_layouts(spark, files), partition_schema.names
