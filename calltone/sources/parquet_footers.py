"""Per-file schema discovery for Parquet tables, using only the footers.

Spark infers a table's schema from one file and fills columns missing from other files with nulls.
This module reads all footers in parallel and groups files with matching schemas. Spark then infers
the schema from one file per group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list
from pyspark.sql.types import DataType, StructField, StructType

from calltone.sources.filesystem import resolve_arrow_path
from calltone.sources.listings import PARALLEL_LISTING_THRESHOLD, Layout, as_pattern

_FOOTERS_PER_TASK = 1_000
# Spark's reader can losslessly widen a stored type to any later type in the same chain.
_TYPE_WIDENING_CHAINS = [
    ["tinyint", "smallint", "int", "bigint"],
    ["tinyint", "smallint", "int", "double"],
    ["float", "double"],
    ["date", "timestamp_ntz"],
]

# (schema signature or None if unknown, files with that schema, total row count)
_FileGroup = tuple[str | None, list[str], int]


def find_layouts(spark: SparkSession, files: Sequence[str]) -> list[Layout]:
    """Group files by schema, ordered by each group's first file.

    Tasks open files with Arrow. Files that Arrow cannot access fall back to Spark's Hadoop file
    system, so the result does not depend on the storage backend.
    """
    groups = (
        _read_footers_distributed(spark, files)
        if len(files) > PARALLEL_LISTING_THRESHOLD
        else [(None, list(files), 0)]
    )
    unread_files = [
        file
        for signature, group_files, _ in groups
        if signature is None
        for file in group_files
    ]
    with ThreadPoolExecutor(PARALLEL_LISTING_THRESHOLD) as pool:
        fallback_groups = list(
            pool.map(partial(_read_through_spark, spark), unread_files)
        )
    schemas: dict[str | None, StructType | None] = {None: None}
    files_by_schema = defaultdict(list)
    row_counts = defaultdict(int)
    for signature, group_files, row_count in [
        group for group in groups if group[0] is not None
    ] + fallback_groups:
        if signature not in schemas:
            file_schema = spark.read.parquet(as_pattern(group_files[0])).schema
            schemas[signature] = StructType(
                [StructField(field.name, field.dataType) for field in file_schema]
            )
        files_by_schema[schemas[signature]] += group_files
        row_counts[schemas[signature]] += row_count
    layouts = [
        Layout(sorted(files_by_schema[schema]), row_counts[schema], schema)
        for schema in files_by_schema
    ]
    return sorted(layouts, key=lambda layout: layout.files[0])


def distribute_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return one row per ``file``, repartitioned for reading footers in parallel."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(files) // _FOOTERS_PER_TASK
    )
    return spark.createDataFrame(
        pa.table({"file": pa.array(files, pa.string())})
    ).repartition(num_partitions, "file")


def merge_schemas(schemas: Iterable[StructType]) -> StructType | None:
    """Merge schemas, keeping columns in first-seen order and using the widest type for each.

    Return None if a column has incompatible types that cannot be read in one scan.
    """
    fields_by_name: dict[str, list[StructField]] = defaultdict(list)
    for field in chain.from_iterable(schemas):
        fields_by_name[field.name.lower()].append(field)
    widest_types = {
        fields[0].name: _find_widest_type({field.dataType for field in fields})
        for fields in fields_by_name.values()
    }
    return (
        None
        if None in widest_types.values()
        else StructType([StructField(*field) for field in widest_types.items()])
    )


def _find_widest_type(data_types: set[DataType]) -> DataType | None:
    if len(data_types) == 1:
        return data_types.pop()
    by_name = {data_type.simpleString(): data_type for data_type in data_types}
    return next(
        (
            by_name[max(by_name, key=type_chain.index)]
            for type_chain in _TYPE_WIDENING_CHAINS
            if by_name.keys() <= set(type_chain)
        ),
        None,
    )


def _read_footers_distributed(
    spark: SparkSession, files: Sequence[str]
) -> list[_FileGroup]:
    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, row_counts = zip(
                *map(_read_footer_with_arrow, batch["file"].to_pylist())
            )
            metadata = {
                "file": batch["file"],
                "columns": pa.array(signatures, pa.string()),
                "rows": row_counts,
            }
            yield pa.record_batch(metadata)

    footers = distribute_files(spark, files).mapInArrow(
        read_footers, "file string, columns string, rows long"
    )
    return footers.groupBy("columns").agg(collect_list("file"), F.sum("rows")).collect()


def _read_footer_with_arrow(file: str) -> tuple[str | None, int]:
    try:
        filesystem, path = resolve_arrow_path(file)
        footer = pq.read_metadata(path, filesystem=filesystem)
        return (
            repr(
                [(field.name, field.type) for field in footer.schema.to_arrow_schema()]
            ),
            footer.num_rows,
        )
    except (OSError, pa.ArrowException):
        return None, 0


def _read_through_spark(spark: SparkSession, file: str) -> _FileGroup:
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(file)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    try:
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(path, hadoop_conf)
        with closing(
            getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
        ) as reader:
            return (
                reader.getFileMetaData().getSchema().toString(),
                [file],
                reader.getRecordCount(),
            )
    except Py4JJavaError:
        return None, [file], 0
