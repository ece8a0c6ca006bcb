"""Run checkpointed file streams, validating the output first to prevent duplicate appends."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from typing import Self
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from calltone.session import changed_settings
from calltone.sources import csv_files
from calltone.sources.editions import begin_version, get_current_version, list_versions
from calltone.sources.filesystem import Location
from calltone.sources.listings import as_pattern
from calltone.sources.tables import (
    COMMIT_ID,
    InputError,
    get_committed_table_format,
    require_disjoint_paths,
    stream_table,
)
from calltone.streaming.call_tables import CALLS_PER_RANGE, CallTable
from calltone.streaming.commits import AppendTable
from calltone.streaming.coverage import SourceFileTracker

log = logging.getLogger(__name__)

# An interrupted run reprocesses at most this much input, or one file if that is larger.
BYTES_PER_COMMIT = 64 * 2**30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_RECORD_COUNT_PREFIX = "_records-"


class StartupAction(StrEnum):
    """How a job starts, depending on whether its output and checkpoint exist."""

    START = "start"
    RESUME = "resume"
    REBUILD = "rebuild"


class UntrackedOutputError(RuntimeError):
    """The output contains data, but no valid checkpoint records which input was processed."""


class _CommitLimitReached(Exception):
    """Raised to stop a run that has reached ``max_commits``."""


@dataclass(frozen=True)
class Target:
    """Output path, checkpoint path (``progress``) and batching options of a streaming job.

    ``partitions`` overrides the session's shuffle partition count. Spark fixes it on a stream's first
    run and never repartitions state, so size it for the cluster's long-term needs.
    ``files_per_commit``, if set, takes precedence over ``bytes_per_commit``. ``range_calls`` sizes
    the partitions of upserted tables. A run stops after ``max_commits``, even if input remains.

    CSV input is first staged next to the checkpoint, with at most ``records_per_file`` per file if
    set. A record with the wrong field count is an error unless a ``quarantine`` path is configured.
    """

    output: str
    progress: str
    files_per_commit: int | None = None
    partitions: int | None = None
    bytes_per_commit: int | None = BYTES_PER_COMMIT
    range_calls: int = CALLS_PER_RANGE
    max_commits: int | None = None
    records_per_file: int | None = None
    quarantine: str | None = None

    @classmethod
    def under(cls, folder: str, name: str, **options: int | str) -> Self:
        """Create a target with the default layout for a stage in a working directory."""
        return cls(f"{folder}/{name}", f"{folder}/progress/{name}", **options)


@dataclass(frozen=True)
class StreamRun:
    """The result of one run. ``version`` changes whenever the output does.

    ``csv_records`` is the cumulative count of valid records read from CSV input, if any.
    """

    action: StartupAction
    rows_added: int
    version: str
    table: AppendTable | CallTable
    csv_records: int = 0

    @property
    def data(self) -> DataFrame:
        """Read the full output table."""
        return self.table.read()


class StreamJob:
    """One run of a resumable job: ``read`` its inputs, transform them, and ``run``."""

    def __init__(self, spark: SparkSession, target: Target):
        self._spark = spark
        self._target = target
        self._input_editions: list[str] = []
        self._csv_records = 0

    def read(
        self, source: str, schema: StructType, record_no: str | None = None
    ) -> DataFrame:
        """Validate a source and open it as a stream. ``record_no`` names a column for CSV record numbers."""
        require_disjoint_paths(
            self._spark, self._target.output, source, self._target.progress
        )
        require_disjoint_paths(self._spark, self._target.progress, source)
        if get_committed_table_format(self._spark, source) == "csv":
            records = csv_files.records(self.read(self._landed(source, schema), schema))
            numbered = (
                records.withColumn(record_no, records[csv_files.RECORD_NO])
                if record_no
                else records
            )
            return numbered.drop(csv_files.RECORD_NO)
        if record_no:
            raise InputError(
                f"{source} is not named like a CSV table, so its records have no positions"
            )
        self._input_editions.append(get_current_version(Location(self._spark, source)))
        max_files = self._target.files_per_commit
        max_bytes = self._target.bytes_per_commit
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": max_bytes}
        )
        rate_limit = rate_limit if max_files or max_bytes else {}
        return stream_table(
            self._spark, source, schema, self._taken_files, **rate_limit
        )

    def run(
        self,
        stream: DataFrame,
        table: AppendTable | CallTable,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamRun:
        """Process all available input, calling ``write_batch`` with each new micro-batch and its commit id.

        ``write_batch`` must write ``table`` last: commits that are complete there are skipped on replay.
        """
        action, output_version = self._claim_output()
        committed_ids: list[int] = []
        stop_errors: list[Exception] = []

        def process_batch(batch: DataFrame, commit_id: int) -> None:
            if table.has(commit_id):
                # Already written, but a stateful stream only saves its state if the batch is consumed.
                batch.write.save(format="noop", mode="overwrite")
                return
            try:
                if len(committed_ids) == self._target.max_commits:
                    raise _CommitLimitReached
                write_batch(batch, commit_id)
            except (InputError, _CommitLimitReached) as error:
                # Keep the original exception, since Spark propagates only its message.
                stop_errors.append(error)
                raise
            committed_ids.append(commit_id)
            log.info(
                "Commit %d is stored; %d rows done in this run",
                commit_id,
                table.rows_added,
            )

        query = self._start(
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self._target.progress}/{output_version}")
            .trigger(availableNow=True)
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not stop_errors:
                raise
            if isinstance(stop_errors[0], InputError):
                raise stop_errors[0] from None
        finally:
            query.stop()
        log.info(
            "Added %d rows to %s (%s)", table.rows_added, self._target.output, action
        )
        version = f"{output_version}-{max(table.commits(), default='')}"
        return StreamRun(action, table.rows_added, version, table, self._csv_records)

    def _landed(self, source: str, schema: StructType) -> str:
        """Parse new CSV files, using multiple tasks each, into a streamable staging table and return its URI."""
        spark, target = self._spark, self._target
        staging_dir = f"{target.progress}-landed/input-{len(self._input_editions)}"
        for write_path in filter(None, (staging_dir, target.quarantine)):
            require_disjoint_paths(spark, write_path, source, target.output)
        tracker = SourceFileTracker(spark, source, staging_dir)
        table = Location(spark, f"{tracker.folder}/records")
        commit_dir = f"{COMMIT_ID}={tracker.commit}"
        if not tracker.is_current:
            files = [as_pattern(row.file) for row in tracker.arrivals.collect()] or [
                source
            ]
            options = {
                "quarantine": target.quarantine and f"{target.quarantine}/{commit_dir}",
                "records_per_file": target.records_per_file or 0,
            }
            records = csv_files.ingest_csv(
                spark, files, schema.names, (table / commit_dir).uri, **options
            )
            (table / commit_dir / f"{_RECORD_COUNT_PREFIX}{records.count()}").touch()
            if not get_current_version(table):
                begin_version(table)
            tracker.record()
        self._csv_records += sum(
            int(marker.rpartition(_RECORD_COUNT_PREFIX)[2])
            for marker in table.glob(f"*/{_RECORD_COUNT_PREFIX}*")
        )
        log.info("Read %d CSV records so far", self._csv_records)
        return table.uri

    def _taken_files(self) -> set[str]:
        """Return all processed input files, or an empty set if the last batch is uncommitted.

        A running stream keeps these paths in memory too.
        """
        output_version = get_current_version(Location(self._spark, self._target.output))
        checkpoint = Location(self._spark, f"{self._target.progress}/{output_version}")
        started, committed = (
            {*(checkpoint / name).glob("[0-9]*")} for name in ("offsets", "commits")
        )
        if not (
            output_version
            and checkpoint.count("sources/*/[0-9]*")
            and started <= committed
        ):
            return set()
        entries = (
            self._spark.read.json(f"{checkpoint.uri}/sources/*", "path string")
            .dropna()
            .distinct()
        )
        return {unquote(entry.path) for entry in entries.collect()}

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self._target.partitions is None:
            return writer.start()
        # A query copies the session's settings when it starts.
        with changed_settings(
            self._spark, {_SHUFFLE_PARTITIONS_KEY: self._target.partitions}
        ):
            return writer.start()

    def _claim_output(self) -> tuple[StartupAction, str]:
        """Determine the startup action and the output version to write.

        Each version has its own checkpoint directory of the same name, so a rebuild starts a new
        version without deleting anything. The name ends in a hash of the input versions.
        """
        output = Location(self._spark, self._target.output)
        checkpoint_root = Location(self._spark, self._target.progress)
        lineage = (
            "-" + hashlib.sha256(repr(self._input_editions).encode()).hexdigest()[:16]
        )
        if not output.is_file() and output.count("*") == len(list_versions(output)):
            action = (
                StartupAction.START
                if checkpoint_root.is_empty()
                else StartupAction.REBUILD
            )
            return action, begin_version(output, lineage)

        output_version = get_current_version(output)
        if not output_version or not checkpoint_root.count(
            f"{output_version}/offsets/[0-9]*"
        ):
            reason = f"{self._target.progress} has no saved progress for it"
        elif not output_version.endswith(lineage):
            reason = "its input has since been written anew"
        else:
            return StartupAction.RESUME, output_version
        raise UntrackedOutputError(
            f"{self._target.output} holds data, but {reason}, so going on could append rows "
            "twice. To rebuild, remove the output or name a new one."
        )
