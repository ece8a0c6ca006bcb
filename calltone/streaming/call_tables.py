"""Plain Parquet tables that support upserts by call.

    <table>/fiscal_period=2024Q3/call_range=<name>

New calls in a commit are appended to the range partitions that ``placements`` assigns to them.
Only partitions containing a replaced call are read and rewritten, so the cost of a batch scales
with its own size rather than with the table's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from calltone.schemas import CALL_FIELDS, struct
from calltone.session import changed_settings
from calltone.sources.filesystem import Location
from calltone.sources.tables import (
    BEGUN,
    CALL_RANGE,
    FINISHED,
    PERIOD,
    InputError,
    save,
)
from calltone.streaming.placements import CALL_KEY, PartitionAssigner, made_by

# Target partition size: replacing one call rewrites about this many calls.
CALLS_PER_RANGE = 10_000

UpdateFunction = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMNS = [PERIOD, CALL_RANGE]
# A small commit has few bytes but many files. Keep AQE from coalescing it into one task that writes them serially.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class CallTable:
    """A table partitioned by fiscal period and call range. Any reader sees only its current rows.

    A commit first stages its partitions and then publishes them. Both steps are safe to retry after
    an interruption. Pass ``keys`` to use a key other than the call, such as company and quarter.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        range_calls: int = CALLS_PER_RANGE,
        keys: Sequence[str] = CALL_FIELDS,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._placer = PartitionAssigner(spark, path, range_calls, keys)
        self._root = Location(spark, path)
        self._staged = Location(spark, f"{path}-staged")
        self.rows_added = 0
        if self._root.count("*=*") > self._root.count(f"{PERIOD}=*"):
            raise InputError(
                f"{path} is not laid out in ranges of calls; name a new output to rebuild it"
            )

    def companion(self, path: str) -> CallTable:
        """Return a co-partitioned table that reuses this table's partition assignments to skip call lookups.

        Each of its commits must follow the same commit of this table and cover the same calls. It may
        contain only calls that also have rows in this table.
        """
        table = CallTable(self._spark, path, keys=self._keys)
        table._placer = self._placer
        return table

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        return sorted(
            int(name.removeprefix(FINISHED)) for name in self._root.glob(f"{FINISHED}*")
        )

    def has(self, commit_id: int) -> bool:
        """Return whether the commit is complete."""
        return (self._root / f"{FINISHED}{commit_id}").exists()

    def read(self) -> DataFrame:
        """Read all current rows."""
        return self._spark.read.parquet(self._root.uri).drop(*_PARTITION_COLUMNS)

    def scan(
        self,
        schema: StructType,
        years: Sequence[int] = (),
        quarters: Sequence[int] = (),
    ) -> DataFrame:
        """Read the given fiscal years and quarters (all by default), pruning other partitions before listing."""
        periods = self._root.glob(
            f"{PERIOD}={_build_glob_pattern(years)}Q{_build_glob_pattern(quarters)}"
        )
        return self._rows(periods, schema).drop(*_PARTITION_COLUMNS)

    def scan_written(self, commit_id: int, schema: StructType) -> DataFrame:
        """Read the current rows of the partitions that a commit added or rewrote."""
        return self._rows(self._written_by(commit_id), schema).drop(*_PARTITION_COLUMNS)

    def scan_near(self, calls: DataFrame, schema: StructType) -> DataFrame:
        """Read the current rows of the partitions containing any of ``calls``, using null-safe key matching."""
        return self._rows(self._placer.folders_with(calls), schema).drop(
            *_PARTITION_COLUMNS
        )

    def add(self, rows: DataFrame, commit_id: int) -> None:
        """Append rows in new partitions, keeping existing rows for the same calls. Use instead of ``replace``."""
        self._commit(
            rows, rows.schema, lambda existing_df: rows, commit_id, replaces=False
        )

    def replace(self, calls: DataFrame, rows: DataFrame, commit_id: int) -> None:
        """Delete all rows for ``calls`` and insert ``rows``, which must belong to those calls."""
        self.update(calls, rows.schema, lambda existing_df: rows, commit_id)

    def update(
        self,
        calls: DataFrame,
        schema: StructType,
        update_fn: UpdateFunction,
        commit_id: int,
    ) -> None:
        """Replace the existing rows for ``calls`` with the result of applying ``update_fn``, exactly once.

        A call with a null key field matches no existing row, so its rows are always appended.
        """
        self._commit(calls, schema, update_fn, commit_id, replaces=True)

    def _commit(
        self,
        calls: DataFrame,
        schema: StructType,
        update_fn: UpdateFunction,
        commit_id: int,
        replaces: bool,
    ) -> None:
        if self.has(commit_id):
            return
        start_marker = self._root / f"{BEGUN}{commit_id}"
        if not start_marker.exists():
            placement = self._placer.place(calls, commit_id, returning=replaces)
            assignments = placement.places
            affected_partitions = [
                f for f in placement.touched if (self._root / f).exists()
            ]
            affected_df = self._rows(affected_partitions, schema).withColumn(
                CALL_KEY, F.struct(*self._keys)
            )
            existing_df, unchanged_df = (
                affected_df.join(assignments.filter("is_stored"), CALL_KEY, how)
                for how in ("semi", "anti")
            )
            updated_df = update_fn(existing_df.select(schema.names)).select(
                schema.names
            )
            assigned_df = updated_df.withColumn(CALL_KEY, F.struct(*self._keys)).join(
                assignments.drop("is_stored"), CALL_KEY
            )
            self._stage(assigned_df.unionByName(unchanged_df).drop(CALL_KEY))
            staged_partitions = self._staged.glob(f"{PERIOD}=*/{CALL_RANGE}=*")
            # An empty table preserves its schema in an empty placeholder partition.
            placeholder = (
                []
                if staged_partitions or self._root.count(f"{PERIOD}=*")
                else [f"{PERIOD}=none/{CALL_RANGE}=none"]
            )
            start_marker.write_text(
                "\n".join(
                    sorted({*affected_partitions, *staged_partitions, *placeholder})
                )
            )
        self._put_in_place(commit_id, schema)
        (self._root / f"{FINISHED}{commit_id}").touch()

    def _stage(self, df: DataFrame) -> None:
        rebalanced_df = df.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
            *_PARTITION_COLUMNS, *self._keys
        )
        options = {
            "partitionBy": _PARTITION_COLUMNS,
            "partitionOverwriteMode": "static",
        }
        with changed_settings(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            self.rows_added += save(
                rebalanced_df, self._staged.uri, "parquet", "overwrite", **options
            )

    def _put_in_place(self, commit_id: int, schema: StructType) -> None:
        """Publish a commit: move new partitions to avoid a second write, and overwrite the rest with Spark."""
        staged_partitions = set(self._staged.glob(f"{PERIOD}=*/{CALL_RANGE}=*"))
        partitions_to_overwrite = []
        for partition in self._written_by(commit_id):
            if made_by(partition) == commit_id:
                if partition in staged_partitions:
                    (self._staged / partition).move_to(self._root / partition)
            elif partition in staged_partitions:
                partitions_to_overwrite.append(partition)
            else:
                self._rows([], schema).drop(*_PARTITION_COLUMNS).write.parquet(
                    (self._root / partition).uri, "overwrite"
                )
        if partitions_to_overwrite:
            writer = self._rows(partitions_to_overwrite, schema, self._staged).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._root.uri, "overwrite", _PARTITION_COLUMNS
            )

    def _written_by(self, commit_id: int) -> list[str]:
        return (self._root / f"{BEGUN}{commit_id}").read_text().split()

    def _rows(
        self,
        partitions: Sequence[str],
        schema: StructType,
        root: Location | None = None,
    ) -> DataFrame:
        base_path = (root or self._root).uri
        schema = struct(schema, **dict.fromkeys(_PARTITION_COLUMNS, StringType()))
        if not partitions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{partition}" for partition in partitions])


def _build_glob_pattern(numbers: Sequence[int]) -> str:
    return "{" + ",".join(map(str, set(numbers))) + "}" if numbers else "*"
