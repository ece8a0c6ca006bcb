"""Per-file column discovery for JSON Lines tables.

Spark infers one schema for all files, so a column missing from an entire file silently reads as null.
This module aggregates the keys of all records per file, with one task per input split. Individual
records may still omit a key.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    isnotnull,
    json_object_keys,
    transform,
    when,
)

from calltone.sources.listings import Layout


def find_layouts(spark: SparkSession, paths: Sequence[str]) -> list[Layout]:
    """Group files by the union of their record keys, ordered by each group's first file.

    A file is unreadable if any non-blank line is not a JSON object or an array of objects. Blank files are skipped.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True).filter(
        col("value").rlike(r"\S")
    )
    records = lines.select(
        col("_metadata.file_path").alias("file"), explode(_record_keys()).alias("keys")
    )
    # Nearly all records in a file have the same keys, so only about one row per split is shuffled.
    key_counts = records.groupBy("file", "keys").count()
    column_names = array_sort(array_distinct(flatten(collect_list("keys"))))
    file_stats = key_counts.groupBy("file").agg(
        when(bool_and(isnotnull("keys")), column_names).alias("names"),
        F.sum(when(isnotnull("keys"), col("count")).otherwise(0)).alias("rows"),
    )
    groups = (
        file_stats.groupBy("names").agg(collect_list("file"), F.sum("rows")).collect()
    )
    return sorted(
        Layout.of_text(map(unquote, files), row_count, columns)
        for columns, files, row_count in groups
    )


def _record_keys() -> Column:
    """Extract the keys of each record on a line (a JSON object or array of objects); null for anything else."""
    object_keys = json_object_keys("value")
    element_keys = transform(from_json("value", "array<string>"), json_object_keys)
    return coalesce(
        when(col("value").rlike(r"\A\s*\["), element_keys), array(object_keys)
    )
