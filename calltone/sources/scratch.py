"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from calltone.session import changed_settings, is_cluster
from calltone.sources.filesystem import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a single-machine session may leave it unconfigured."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and is_cluster(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="calltone-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its URI."""
    return _create_folder(spark, prefix).uri


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table that is deleted when the application exits, and read it back.

    Unlike a checkpoint, a table is compact, provides size statistics and supports column pruning.
    """
    return Workspace().store(rows)


class Workspace:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[Location] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().remove_temporary_folder()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, cleaning up the upstream shuffle files."""
        spark = rows.sparkSession
        folder = _create_folder(spark, "table")
        self._folders.append(folder)
        with changed_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
            rows.write.parquet(folder.uri, mode="append", compression="zstd")
        return spark.read.schema(rows.schema).parquet(folder.uri)


def _create_folder(spark: SparkSession, prefix: str) -> Location:
    folder = Location(spark, f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return folder
