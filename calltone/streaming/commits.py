"""Append-only Parquet tables with idempotent commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from calltone.schemas import struct
from calltone.sources.filesystem import Location
from calltone.sources.tables import COMMIT_ID, SUCCESS_MARKER, InputError, save

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class AppendTable:
    """A table with one ``commit_id=N`` partition per micro-batch. Readers see only completed commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema: StructType | None = None
        self.rows_added = 0

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        return self._commits_with(SUCCESS_MARKER)

    def has(self, commit_id: int) -> bool:
        """Return whether the commit is complete."""
        return (self._folder(commit_id) / SUCCESS_MARKER).exists()

    def append(self, rows: DataFrame, commit_id: int) -> None:
        """Write ``rows`` as the given commit. If it is already complete, ``rows`` is not evaluated."""
        self._schema = rows.schema
        if not self.has(commit_id):
            self.rows_added += save(
                rows,
                self._folder(commit_id).uri,
                "parquet",
                "overwrite",
                **_SUCCESS_MARKER_OPTIONS,
            )

    def scan(
        self, commit_ids: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given commits with their ``commit_id``. Without a schema, read all stored columns."""
        reader = self._spark.read.options(basePath=self._root.uri, mergeSchema=True)
        if schema is not None:
            schema = struct(schema, **{COMMIT_ID: LongType()})
            if not commit_ids:
                return self._spark.createDataFrame([], schema).limit(0)
            reader = reader.schema(schema)
        elif not commit_ids:
            raise InputError(f"{self._root.uri} has no finished commit")
        return reader.parquet(
            *[f"{self._root.uri}/{COMMIT_ID}={commit_id}" for commit_id in commit_ids]
        )

    def read(self) -> DataFrame:
        """Read all committed rows. Columns added by later commits are null in earlier ones."""
        commit_ids = self.commits()
        return self.scan(
            commit_ids, self._schema if len(commit_ids) == 1 else None
        ).drop(COMMIT_ID)

    def _folder(self, commit_id: int) -> Location:
        return self._root / f"{COMMIT_ID}={commit_id}"

    def _commits_with(self, marker: str) -> list[int]:
        marker_paths = self._root.glob(f"{COMMIT_ID}=*/{marker}")
        return sorted(
            int(path.partition("/")[0].partition("=")[2]) for path in marker_paths
        )
