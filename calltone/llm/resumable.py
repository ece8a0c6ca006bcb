"""Run corpus pipeline stages with checkpoints, so an interruption loses only the current stage."""

import hashlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from calltone.llm.queries import load
from calltone.sources.archive import table_path
from calltone.sources.filesystem import Location
from calltone.sources.tables import InputError, WrittenTable, require_disjoint_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUTS = ("documents", "benchmark")
_FINISHED, _MADE_FROM = "_finished", "_made-from-"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus: str,
    output_dir: str,
) -> Iterator[WrittenTable]:
    """Apply the stages to a corpus's documents, yielding each result once it is written.

    Stages completed by an earlier run are loaded instead of recomputed. Each attempt writes a new
    Parquet table to ``<output_dir>/<stage>/attempt-<n>``, so nothing is overwritten and partial
    output is never read. A directory created from different inputs or stages is rejected.
    """
    _mark_run_folder(spark, [name for name, _ in stages], corpus, output_dir)
    docs = load(spark, corpus, "documents")
    for name, stage in stages:
        stage_dir = Location(spark, output_dir) / name
        if success_markers := stage_dir.glob(f"attempt-*/{_FINISHED}"):
            attempt_dir = stage_dir / success_markers[0].partition("/")[0]
        else:
            attempt_dir = stage_dir / f"attempt-{stage_dir.count('attempt-*')}"
            stage(spark, docs, corpus).write.parquet(
                attempt_dir.uri, compression="zstd"
            )
            (attempt_dir / _FINISHED).touch()
        docs = spark.read.parquet(attempt_dir.uri)
        yield WrittenTable(attempt_dir.uri, docs.count(), docs)


def _mark_run_folder(
    spark: SparkSession, stage_names: list[str], corpus: str, output_dir: str
) -> None:
    """Write a marker file named after a hash of the stage names, input paths and input sizes."""
    run_hash = hashlib.sha256(repr(stage_names).encode())
    for name in _INPUTS:
        table = Location(spark, table_path(corpus, name))
        if table.is_empty():
            raise InputError(f"The input {table.uri} is missing")
        require_disjoint_paths(spark, output_dir, table.uri)
        run_hash.update(
            repr(
                (sorted(load(spark, corpus, name).inputFiles()), table.size())
            ).encode()
        )
    output = Location(spark, output_dir)
    marker = output / f"{_MADE_FROM}{run_hash.hexdigest()[:16]}"
    if not (output.is_empty() or marker.exists()):
        raise InputError(
            f"{output_dir} was not made from these inputs and stages; name a new folder"
        )
    marker.touch()
