"""Detect Parquet files with all-null columns or unusually high null rates.

When a column is lost upstream, the writer often still emits it as nulls. Such a file passes schema
validation, and its missing scores then count as 0 in every mean. Footers store per-column null
counts, so tasks can find these files while reading almost no data.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema

from calltone.functions.scores import settled
from calltone.sources.filesystem import resolve_arrow_path
from calltone.sources.listings import Layout, as_pattern, list_table_files
from calltone.sources.parquet_footers import distribute_files, find_layouts
from calltone.sources.scratch import stored
from calltone.sources.tables import InputError, get_committed_table_format

# How far a file's null rate must exceed that of the other files, and the rows it needs to be checked.
MIN_EXCESS_NULL_RATE = 0.25
MIN_ROWS = 20

_NULL_COUNTS_SCHEMA = pa.schema(
    {"file": pa.string(), "row_count": pa.int64(), "nulls": pa.list_(pa.int64())}
)
_BATCH_ROWS = 1_024


def count_nulls(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count`` per ``file`` and ``column_name`` of a Parquet table.

    A column missing from a file counts as all null. Empty files and partition columns are skipped.
    Data is scanned only for nested columns, columns without statistics, and storage that Arrow
    cannot access. An unreadable file raises ``InputError``.
    """
    if get_committed_table_format(spark, path) != "parquet":
        raise InputError(
            f"{path} is not named like a Parquet table, so its files have no footers"
        )
    files, partition_schema = list_table_files(spark, path)
    names = [
        name for name in dict.fromkeys(columns) if name not in partition_schema.names
    ]

    def count_file_nulls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_counts = [
                _count_nulls_with_arrow(file, names)
                for file in batch["file"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(file_counts, _NULL_COUNTS_SCHEMA)

    arrow_counts = stored(
        distribute_files(spark, files).mapInArrow(
            count_file_nulls, from_arrow_schema(_NULL_COUNTS_SCHEMA)
        )
    )
    fallback_files = [
        row.file for row in arrow_counts.where("row_count IS NULL").collect()
    ]
    spark_counts = [
        _count_nulls_with_spark(spark, layout, names)
        for layout in find_layouts(spark, fallback_files)
    ]
    nulls_by_column = explode(map_from_arrays(lit(names), "nulls")).alias(
        "column_name", "null_count"
    )
    counts = reduce(DataFrame.union, spark_counts, arrow_counts.where("row_count > 0"))
    return counts.select("file", "row_count", nulls_by_column)


def find_null_anomalies(
    counts: DataFrame,
    min_excess: float = MIN_EXCESS_NULL_RATE,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Filter ``count_nulls`` output to columns that are all null, or null far more often than in other files.

    ``usual_share`` is the null rate across the other files, or null if there are none.
    """
    row_count = col("row_count")
    null_count = col("null_count")
    # Small enough to broadcast: one row per table column.
    totals = counts.groupBy("column_name").agg(
        F.sum(row_count).alias("all_rows"), F.sum(null_count).alias("all_nulls")
    )
    baseline_rate = try_divide(
        col("all_nulls") - null_count, col("all_rows") - row_count
    )
    return (
        counts.join(broadcast(totals), "column_name")
        .where(
            (row_count >= min_rows)
            & (
                (null_count == row_count)
                | (settled(null_count / row_count - baseline_rate) >= min_excess)
            )
        )
        .select(
            "file",
            "column_name",
            row_count,
            null_count,
            baseline_rate.alias("usual_share"),
        )
    )


def _count_nulls_with_arrow(file: str, names: Sequence[str]) -> dict[str, object]:
    try:
        filesystem, path = resolve_arrow_path(file)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            null_counts = [_count_column_nulls(parquet_file, name) for name in names]
            return {
                "file": file,
                "row_count": parquet_file.metadata.num_rows,
                "nulls": null_counts,
            }
    except (OSError, pa.ArrowException):
        return {"file": file}


def _count_column_nulls(file: pq.ParquetFile, name: str) -> int:
    footer = file.metadata
    leaves = [
        (index, leaf)
        for index, leaf in enumerate(footer.schema)
        if _belongs_to_column(leaf.path, name)
    ]
    if not leaves:
        return footer.num_rows
    index, leaf = leaves[0]
    # The statistics of a nested leaf also count empty lists and null elements.
    is_flat = leaf.path == name and leaf.max_repetition_level == 0
    null_count = 0
    for row_group in range(footer.num_row_groups):
        statistics = footer.row_group(row_group).column(index).statistics
        if is_flat and statistics is not None and statistics.has_null_count:
            null_count += statistics.null_count
        else:
            batches = file.iter_batches(
                _BATCH_ROWS, [row_group], [leaf.path], use_threads=False
            )
            null_count += sum(batch.column(0).null_count for batch in batches)
    return null_count


def _belongs_to_column(leaf_path: str, column: str) -> bool:
    return f"{leaf_path}.".startswith(f"{column}.")


def _count_nulls_with_spark(
    spark: SparkSession, layout: Layout, names: Sequence[str]
) -> DataFrame:
    if layout.schema is None:
        raise InputError(f"{layout} is not a readable Parquet file")
    df = spark.read.schema(layout.schema).parquet(*map(as_pattern, layout.files))
    null_counts = [
        count_if(isnull(name)) if name in df.columns else count("*") for name in names
    ]
    file_counts = df.groupBy(col("_metadata.file_path").alias("file")).agg(
        count("*"), array(*null_counts)
    )
    return file_counts.withColumn("file", expr("url_decode(replace(file, '+', '%2B'))"))
