"""List the data files that Spark would read for a table, without opening them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, unix_micros, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from calltone.sources.filesystem import Location

# Up to this many files, inspecting them on the driver is faster than launching a Spark job.
PARALLEL_LISTING_THRESHOLD = 32


@dataclass(frozen=True, order=True)
class Layout:
    """A sorted group of files that share a schema. The schema is None for unreadable files."""

    files: list[str]
    rows: int
    schema: StructType | None

    @classmethod
    def of_text(
        cls, files: Iterable[str], row_count: int, names: Sequence[str] | None
    ) -> Layout:
        """Build an all-string layout for files that have column names but no types."""
        schema = (
            None
            if names is None
            else StructType([StructField(name, StringType()) for name in names])
        )
        return cls(sorted(files), row_count, schema)

    def __str__(self) -> str:
        return self.files[0] + f" (like {len(self.files) - 1} more)" * (
            len(self.files) > 1
        )


def list_table_files(spark: SparkSession, path: str) -> tuple[list[str], StructType]:
    """Return a table's sorted file URIs and its partition schema.

    Spark holds the same list in memory for any scan.
    """
    listing_df = spark.read.schema(StructType()).parquet(path)
    return sorted(map(unquote, listing_df.inputFiles())), listing_df.schema


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """List each non-empty ``file`` with its size in ``bytes`` and its last ``modified`` time."""
    # The metadata comes from the file listing, so every action on the result sees the same snapshot.
    modified = unix_micros("_metadata.file_modification_time")
    metadata_df = spark.read.load(path, "binaryFile").select(
        "path", "_metadata.file_size", modified
    )
    return metadata_df.toDF("file", "bytes", "modified").coalesce(
        spark.sparkContext.defaultParallelism
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a table's file metadata. The hash changes when a file is added, modified or removed."""
    paths = (
        [path] if Location(spark, path).is_file() else list_table_files(spark, path)[0]
    )
    if len(paths) <= PARALLEL_LISTING_THRESHOLD:
        files = (Location(spark, file_path) for file_path in paths)
        state = [
            (file.uri.rpartition("/")[2], file.size(), file.modified())
            for file in files
        ]
    else:
        metadata_hash = xxhash64(substring_index("file", "/", -1), "bytes", "modified")
        state = (
            list_file_metadata(spark, path)
            .agg(F.sum(metadata_hash.cast("decimal(38)")))
            .first()[0]
        )
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def as_pattern(name: str) -> str:
    """Escape glob metacharacters in a name, since Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
