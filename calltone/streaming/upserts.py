"""Streaming upserts for late-arriving blocks and corrected transcripts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from calltone import schemas
from calltone.functions.keys import is_complete_call
from calltone.operators import histograms
from calltone.operators.balance import filter_by_keys
from calltone.operators.classifier import TextModel, classify_blocks
from calltone.operators.cleaning import Lemmatizer, speaker_blocks
from calltone.operators.lexicon import Lexicon
from calltone.operators.metrics import (
    FACT_COLUMNS,
    block_facts,
    call_metrics_v2,
    role_section_metrics,
)
from calltone.operators.turns import nest_turns
from calltone.schemas import CALL_FIELDS
from calltone.sources.scratch import materialize
from calltone.sources.tables import read_table
from calltone.streaming.call_tables import CallTable
from calltone.streaming.commits import AppendTable
from calltone.streaming.runner import StreamJob, StreamRun, Target

_TRANSCRIPT_ID = "transcript_id"


def upsert_role_section_metrics(
    spark: SparkSession, source: str, target: Target
) -> StreamRun:
    """Upsert rows in ``<output>/metrics`` for only the calls that have new scored blocks.

    Medians cannot be updated from sums, so score histograms are stored in ``<output>/histograms``.
    Each micro-batch is merged into its calls' histograms, so earlier blocks are never reread.
    """
    return _upsert_metrics(
        spark, source, target, {"metrics": histograms.role_section_metrics}
    )


def upsert_report_tables(spark: SparkSession, source: str, target: Target) -> StreamRun:
    """Like ``upsert_role_section_metrics``, for both ``role_section_metrics`` and ``call_metrics_v2``."""
    builders = (histograms.role_section_metrics, histograms.call_metrics_v2)
    return _upsert_metrics(
        spark, source, target, {build.__name__: build for build in builders}
    )


def read_histograms(spark: SparkSession, output: str) -> DataFrame:
    """Read the histograms accumulated by ``upsert_role_section_metrics`` or ``upsert_report_tables``."""
    return read_table(spark, f"{output}/histograms", schemas.SCORE_HISTOGRAMS)


def upsert_corrected_transcripts(
    spark: SparkSession, source: str, target: Target, lemmatizer: Lemmatizer
) -> StreamRun:
    """Upsert ``<output>/blocks``, keeping only the blocks of each call's highest ``transcript_id``.

    Arrival order does not matter. Transcripts with a null call field cannot be matched and are
    always retained. Transcripts that are already superseded on arrival are never decoded.
    """
    job = StreamJob(spark, target)
    stream = job.read(source, schemas.TRANSCRIPTS)
    ledger = _table(spark, target, "ledger")
    blocks_table = _table(spark, target, "blocks")

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        latest = _register_latest_transcripts(batch, ledger, commit_id)
        blocks_table.replace(latest, speaker_blocks(latest, lemmatizer), commit_id)

    return job.run(stream, blocks_table, write_batch)


def maintain_report_tables(
    spark: SparkSession,
    source: str,
    target: Target,
    lemmatizer: Lemmatizer,
    lexicon: Lexicon,
    model: TextModel,
) -> StreamRun:
    """Keep ``call_metrics_v2`` and ``role_section_metrics`` current from arriving raw transcripts.

    Only the highest ``transcript_id`` of a call counts, and if it has no blocks, the call goes.
    A delivery is extracted and scored once, even if the job stops between the two tables.
    """
    job = StreamJob(spark, target)
    stream = job.read(source, schemas.TRANSCRIPTS).filter(is_complete_call())
    ledger = _table(spark, target, "ledger")
    roles_table = _table(spark, target, "role_section_metrics")
    calls_table = roles_table.companion(f"{target.output}/call_metrics_v2")
    scores_table = AppendTable(spark, f"{target.output}/scores")

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        latest = _register_latest_transcripts(batch, ledger, commit_id)
        scored = lexicon.score(
            classify_blocks(speaker_blocks(latest, lemmatizer), model)
        )
        facts = block_facts(scored).select(*FACT_COLUMNS)
        scores_table.append(facts, commit_id)
        facts = scores_table.scan([commit_id], facts.schema)
        roles_table.replace(latest, role_section_metrics(facts), commit_id)
        calls_table.replace(latest, call_metrics_v2(facts), commit_id)

    return job.run(stream, calls_table, write_batch)


def _upsert_metrics(
    spark: SparkSession,
    source: str,
    target: Target,
    builders: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> StreamRun:
    """Merge new blocks into the stored histograms and recompute the affected calls in each table."""
    job = StreamJob(spark, target)
    stream = block_facts(job.read(source, schemas.SCORED_BLOCK))
    state_table = _table(spark, target, "histograms")
    tables = [
        (state_table.companion(f"{target.output}/{name}"), build)
        for name, build in builders.items()
    ]

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        updates = materialize(histograms.score_histograms(batch))
        state_table.update(
            updates,
            schemas.SCORE_HISTOGRAMS,
            partial(histograms.merge_histograms, updates),
            commit_id,
        )
        merged = state_table.scan_written(commit_id, schemas.SCORE_HISTOGRAMS)
        affected = filter_by_keys(merged, updates.select(*CALL_FIELDS))
        for table, build in tables:
            table.replace(updates, build(affected), commit_id)

    return job.run(stream.select(*FACT_COLUMNS), tables[-1][0], write_batch)


def _table(spark: SparkSession, target: Target, name: str) -> CallTable:
    return CallTable(spark, f"{target.output}/{name}", target.range_calls)


def _register_latest_transcripts(
    batch: DataFrame, ledger: CallTable, commit_id: int
) -> DataFrame:
    """Record each call's highest transcript id in the ledger and drop superseded rows from the batch.

    The result is materialized after decoding, so cleaning runs in later tasks and reuses the
    decoder's Python workers.
    """
    new_ids = batch.filter(is_complete_call()).select(*CALL_FIELDS, _TRANSCRIPT_ID)

    def merge_latest_ids(existing: DataFrame) -> DataFrame:
        return (
            existing.union(new_ids)
            .groupBy(*CALL_FIELDS)
            .agg(F.max(_TRANSCRIPT_ID).alias(_TRANSCRIPT_ID))
        )

    ledger.update(new_ids, new_ids.schema, merge_latest_ids, commit_id)
    latest_ids = ledger.scan_written(commit_id, new_ids.schema).select(
        _TRANSCRIPT_ID, lit(True).alias("_is_held")
    )
    num_partitions = max(
        batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions()
    )
    deduplicated = batch.repartition(num_partitions, _TRANSCRIPT_ID).dropDuplicates(
        [_TRANSCRIPT_ID]
    )
    latest = deduplicated.join(latest_ids, _TRANSCRIPT_ID, "left").filter(
        col("_is_held") | ~is_complete_call()
    )
    return materialize(nest_turns(latest.select(*schemas.TRANSCRIPTS.names)))
