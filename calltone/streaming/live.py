"""Streaming jobs over scored blocks: the score join, the quarterly trend and negative-call alerts.

Blocks can arrive years late and must still be counted, so none of these jobs sets a watermark.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import LongType

from calltone import schemas
from calltone.functions.keys import is_complete_call
from calltone.operators.balance import join_in_tiles, filter_by_keys
from calltone.operators.merge import BLOCK_ID, with_block_id
from calltone.operators.ranking import running_totals
from calltone.reports.tallies import (
    SUM_COLUMNS,
    sum_aggregates,
    tally_blocks,
    with_means,
)
from calltone.schemas import CALL_FIELDS, COMPANY_QUARTER
from calltone.sources.filesystem import Location
from calltone.sources.scratch import materialize
from calltone.sources.tables import COMMIT_ID, InputError
from calltone.streaming.call_tables import CALLS_PER_RANGE, CallTable
from calltone.streaming.commits import AppendTable
from calltone.streaming.runner import StreamJob, StreamRun, Target
from calltone.vocabulary import NEGATIVE

ALERT_MIN_BLOCKS = 10
ALERT_NEGATIVE_SHARE = 0.5

# A call's counts are frozen once it alerts; ``alerted_in`` holds the id of the alerting commit.
_CALL_STATE_SCHEMA = schemas.struct(
    schemas.CALL,
    row_id=LongType(),
    blocks_seen=LongType(),
    negative_blocks=LongType(),
    alerted_in=LongType(),
)
# Row ids are unique, so one task counts at most 2**_ID_SLICE_BITS blocks of a call.
_ID_SLICE_BITS = 14
_LAST_CALL_DATE = "last_call_date"
_TREND_MEASURES = (
    "blocks",
    "vader_mean",
    "finbert_mean",
    "finbert_avg_conf",
    _LAST_CALL_DATE,
)


def merge_arriving_scores(
    spark: SparkSession, lexicon_source: str, classifier_source: str, target: Target
) -> StreamRun:
    """Incrementally join lexicon and classifier scores, appending matches to ``<output>/merged``.

    A late duplicate of a block joins with all earlier matches, so every row is stored once in
    Parquet (classifier rows without their text), partitioned by call range. Each micro-batch reads
    only the partitions that contain its calls and shuffles only the matching rows.
    """
    job = StreamJob(spark, target)
    block_cols = [BLOCK_ID, *schemas.LEXICON_SCORED.names]
    label_cols = [BLOCK_ID, *schemas.CLASSIFIER_SCORE.names]
    blocks = with_block_id(job.read(lexicon_source, schemas.LEXICON_SCORED))
    labels = with_block_id(job.read(classifier_source, schemas.CLASSIFIER_SCORED))
    stream = blocks.select(*block_cols, lit("blocks").alias("side")).unionByName(
        labels.select(*label_cols, *CALL_FIELDS, lit("labels").alias("side")),
        allowMissingColumns=True,
    )
    state_table = CallTable(spark, f"{target.output}/arrived", target.range_calls)
    merged_table = AppendTable(spark, f"{target.output}/merged")

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        batch = batch.withColumn("arrived_in", lit(commit_id).cast("long"))
        state_table.add(batch, commit_id)
        new_rows = state_table.scan_written(commit_id, batch.schema)
        matched_rows = filter_by_keys(
            state_table.scan_near(new_rows, batch.schema), new_rows.select(BLOCK_ID)
        )
        is_new = col("arrived_in") == commit_id
        # New labels join with all blocks; existing labels join only with new blocks.
        new_block_key = explode(array_distinct(array(lit(True), ~is_new)))
        joined = join_in_tiles(
            matched_rows.filter("side = 'blocks'").select(
                *block_cols, is_new.alias("_new_block")
            ),
            matched_rows.filter("side = 'labels'").select(
                *label_cols, new_block_key.alias("_new_block")
            ),
            [BLOCK_ID, "_new_block"],
        )
        merged_table.append(joined.select(*schemas.SCORED_BLOCK.names), commit_id)

    return job.run(stream, merged_table, write_batch)


def get_trend_table(
    spark: SparkSession, output: str, range_calls: int = CALLS_PER_RANGE
) -> CallTable:
    """Return the table that ``track_sentiment_trend`` maintains in ``<output>/trend``."""
    if Location(spark, output).count(f"{COMMIT_ID}=*"):
        # Continuing would silently ignore the existing rows that are partitioned by commit id.
        raise InputError(
            f"{output} is not laid out in ranges of calls; name a new output to rebuild it"
        )
    return CallTable(spark, f"{output}/trend", range_calls, COMPANY_QUARTER)


def track_sentiment_trend(
    spark: SparkSession, source: str, target: Target
) -> StreamRun:
    """Incrementally update sentiment per company and fiscal quarter in ``<output>/trend``.

    Running sums are stored in ``<output>/sums``; each micro-batch updates only its own quarters.
    The stream itself is stateless because Spark would reload all state on every restart.
    """
    job = StreamJob(spark, target)
    tallies = tally_blocks(job.read(source, schemas.SCORED_BLOCK))
    stream = tallies.select(
        *COMPANY_QUARTER, *SUM_COLUMNS, col("date").alias(_LAST_CALL_DATE)
    )
    sums_table = CallTable(
        spark, f"{target.output}/sums", target.range_calls, COMPANY_QUARTER
    )
    if get_trend_table(spark, target.output).has(0) and not sums_table.has(0):
        raise InputError(
            f"{target.output} lacks the sums behind its trend; name a new output to rebuild it"
        )
    trend_table = sums_table.companion(f"{target.output}/trend")

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        updates = materialize(_sum_by_company_quarter(batch))
        sums_table.update(
            updates,
            updates.schema,
            lambda df: _sum_by_company_quarter(df.union(updates)),
            commit_id,
        )
        affected = filter_by_keys(
            sums_table.scan_written(commit_id, updates.schema),
            updates.select(*COMPANY_QUARTER),
        )
        trend_table.replace(
            updates,
            with_means(affected).select(*COMPANY_QUARTER, *_TREND_MEASURES),
            commit_id,
        )

    return job.run(stream, trend_table, write_batch)


def alert_on_negative_calls(
    spark: SparkSession,
    source: str,
    target: Target,
    min_blocks: int = ALERT_MIN_BLOCKS,
    negative_share: float = ALERT_NEGATIVE_SHARE,
) -> StreamRun:
    """Append one alert per call, at the first block where it crosses the negative threshold.

    A call alerts once it has at least ``min_blocks`` and more than ``negative_share`` are negative.
    File order does not imply block order, so all available input forms one commit, regardless of the
    target's limits. A block is rejected unless its ``row_id`` exceeds all those counted for its call.
    """
    job = StreamJob(
        spark, replace(target, files_per_commit=None, bytes_per_commit=None)
    )
    is_negative = col("finbert_sentiment").eqNullSafe(NEGATIVE).cast("long")
    stream = (
        job.read(source, schemas.SCORED_BLOCKS)
        .filter(is_complete_call())
        .withColumns(
            {"blocks_seen": lit(1).cast("long"), "negative_blocks": is_negative}
        )
        .select(*CALL_FIELDS, "row_id", "blocks_seen", "negative_blocks")
    )
    state_table = CallTable(spark, f"{target.output}/calls", target.range_calls)
    alerts_table = AppendTable(spark, f"{target.output}/alerts")

    def write_batch(batch: DataFrame, commit_id: int) -> None:
        def merge_state(stored_state: DataFrame) -> DataFrame:
            previous_state = materialize(stored_state)
            _require_increasing_ids(previous_state, batch)
            updated_state = _update_alert_state(
                previous_state, batch, min_blocks, negative_share
            )
            alerted_in = when(col("fires"), commit_id).cast("long").alias("alerted_in")
            alerted_calls = previous_state.filter(isnotnull("alerted_in"))
            return updated_state.select(*batch.columns, alerted_in).unionByName(
                alerted_calls
            )

        state_table.update(batch, _CALL_STATE_SCHEMA, merge_state, commit_id)
        triggered = state_table.scan_written(commit_id, _CALL_STATE_SCHEMA).filter(
            col("alerted_in") == commit_id
        )
        new_alerts = triggered.select(*batch.columns).withColumnRenamed(
            "row_id", "alert_row_id"
        )
        alerts_table.append(new_alerts, commit_id)

    return job.run(stream, alerts_table, write_batch)


def _sum_by_company_quarter(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*COMPANY_QUARTER).agg(
        *sum_aggregates(), F.max(_LAST_CALL_DATE).alias(_LAST_CALL_DATE)
    )


def _require_increasing_ids(previous_state: DataFrame, blocks: DataFrame) -> None:
    min_ids = blocks.groupBy(*CALL_FIELDS).agg(F.min("row_id").alias("new_id"))
    if (
        late_block := min_ids.join(previous_state, list(CALL_FIELDS))
        .filter("new_id <= row_id")
        .first()
    ):
        raise InputError(
            f"Block {late_block.new_id} of {late_block.symbol} arrived after block {late_block.row_id}"
        )


def _update_alert_state(
    previous_state: DataFrame, blocks: DataFrame, min_blocks: int, negative_share: float
) -> DataFrame:
    """Return each unalerted call's counts at the first block that ``fires``, or else at its last block."""
    alerted_calls = previous_state.filter(isnotnull("alerted_in"))
    # An unalerted call's stored counts summarise its earlier blocks and sort before the new ones.
    previous_counts = previous_state.filter(isnull("alerted_in")).select(
        *blocks.columns
    )
    increments = blocks.join(alerted_calls, list(CALL_FIELDS), "left_anti").union(
        previous_counts
    )
    count_cols = ["blocks_seen", "negative_blocks"]
    slice_id = shiftright("row_id", _ID_SLICE_BITS)
    block_count, negative_count = (col(f"running_{name}") for name in count_cols)
    should_alert = (block_count >= min_blocks) & (
        negative_count > negative_share * block_count
    )
    # All three are non-decreasing within a call, so their minima (or maxima) come from the same block.
    state_cols = {
        "row_id": col("row_id"),
        "blocks_seen": block_count,
        "negative_blocks": negative_count,
    }
    return (
        running_totals(increments, CALL_FIELDS, "row_id", slice_id, count_cols)
        .groupBy(*CALL_FIELDS)
        .agg(
            *[
                coalesce(F.min(when(should_alert, value)), F.max(value)).alias(name)
                for name, value in state_cols.items()
            ],
            bool_or(should_alert).alias("fires"),
        )
    )
