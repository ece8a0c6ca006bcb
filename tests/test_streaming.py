"""Tests for failure recovery, restarts and replays of the streaming jobs, using synthetic turns."""

import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from calltone import schemas
from calltone.operators.merge import merge_scores
from calltone.operators.metrics import block_facts, role_section_metrics
from calltone.plans import scoring
from calltone.sources.filesystem import Location
from calltone.sources.tables import InputError, read_table, write_table
from calltone.streaming import live, stages, upserts
from calltone.streaming.call_tables import CallTable
from calltone.streaming.commits import AppendTable
from calltone.streaming.runner import (
    StartupAction,
    StreamJob,
    Target,
    UntrackedOutputError,
)
from tests.builders import (
    make_assets,
    make_block,
    append_parquet_file,
    make_df,
    make_labelled_blocks,
    add_row_ids,
    make_scored_df,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_rows, assert_same_table


@pytest.fixture
def target(tmp_path):
    return Target.under(str(tmp_path), "out")


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a helper that runs a job and fails it after its n-th write, before it checkpoints."""

    def run_until_failure(job, writes=1):
        completed_writes = []

        def inject_failure(write):
            def write_then_fail(*args):
                write(*args)
                if args[0]._root.uri.endswith("/_places"):
                    # Recording call locations is only the first step of a write, so don't count it.
                    return
                completed_writes.append(write)
                if len(completed_writes) == writes:
                    raise InterruptedError("stopped for the test")

            return write_then_fail

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
            patch.setattr(CallTable, "update", inject_failure(CallTable.update))
            patch.setattr(CallTable, "add", inject_failure(CallTable.add))
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job()

    return run_until_failure


def write_input_blocks(tmp_path, *row_ids):
    return append_parquet_file(
        tmp_path / "in",
        schemas.CLEAN_BLOCKS,
        [make_block(row_id=row_id) for row_id in row_ids],
    )


def run_copy_stage(spark, source, target, transform=lambda df: df):
    return stages.run_stage(spark, source, schemas.BLOCK, target, transform)


def collect_row_ids(run):
    return sorted(row.row_id for row in run.data.collect())


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_stage_starts_resumes_and_is_noop_without_new_input(spark, tmp_path, target):
    source = write_input_blocks(tmp_path, 1, 2)
    first_run = run_copy_stage(spark, source, target)
    write_input_blocks(tmp_path, 3)
    second_run = run_copy_stage(spark, source, target)
    snapshot = snapshot_files(target.output)
    idle_run = run_copy_stage(spark, source, target)

    outcomes = [
        (run.action, run.rows_added) for run in (first_run, second_run, idle_run)
    ]
    assert outcomes == [
        (StartupAction.START, 2),
        (StartupAction.RESUME, 1),
        (StartupAction.RESUME, 0),
    ]
    assert first_run.version != second_run.version == idle_run.version
    assert snapshot_files(target.output) == snapshot
    assert collect_row_ids(idle_run) == [1, 2, 3]


def test_processes_file_with_old_modification_time(spark, tmp_path, target):
    source = write_input_blocks(tmp_path, 1)
    run_copy_stage(spark, source, target)
    write_input_blocks(tmp_path, 2)
    os.utime(Path(source, "delivery-1.parquet"), (1e9, 1e9))
    assert collect_row_ids(run_copy_stage(spark, source, target)) == [1, 2]


def test_checkpoint_without_output_rebuilds_then_resumes(spark, tmp_path, target):
    source = write_input_blocks(tmp_path, 1)
    run_copy_stage(spark, source, target)
    new_target = Target(str(tmp_path / "fresh"), target.progress)
    assert run_copy_stage(spark, source, new_target).action == StartupAction.REBUILD
    write_input_blocks(tmp_path, 2)
    assert collect_row_ids(run_copy_stage(spark, source, new_target)) == [1, 2]


def test_output_without_matching_checkpoint_is_rejected_and_unchanged(
    spark, tmp_path, target
):
    source = write_input_blocks(tmp_path, 1)
    other_target = Target.under(str(tmp_path), "other")
    run_copy_stage(spark, source, target)
    run_copy_stage(spark, source, other_target)
    snapshot = snapshot_files(tmp_path)
    for checkpoint_dir in (str(tmp_path / "lost"), other_target.progress):
        with pytest.raises(UntrackedOutputError, match="To rebuild"):
            run_copy_stage(spark, source, Target(target.output, checkpoint_dir))
    assert snapshot_files(tmp_path) == snapshot


def test_rejects_overwritten_input(spark, tmp_path, target):
    source = write_table(
        make_scored_df(spark, [make_block()]), str(tmp_path / "in")
    ).path
    run_copy_stage(spark, source, target)
    write_table(make_scored_df(spark, [make_block()]), source)
    with pytest.raises(UntrackedOutputError, match="written anew"):
        run_copy_stage(spark, source, target)


def test_failure_before_checkpoint_does_not_duplicate_or_recompute_rows(
    spark, tmp_path, stop_after_write
):
    for row_id in (1, 2, 3):
        source = write_input_blocks(tmp_path, row_id)
    target = Target.under(str(tmp_path), "out", files_per_commit=1)
    transform_calls = []

    def run_job():
        return run_copy_stage(
            spark, source, target, lambda df: transform_calls.append(1) or df
        )

    stop_after_write(run_job, writes=2)
    run = run_job()
    assert (run.rows_added, collect_row_ids(run), len(transform_calls)) == (
        1,
        [1, 2, 3],
        3,
    )


def test_task_retry_does_not_duplicate_rows(spark, tmp_path, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    source = write_input_blocks(tmp_path, *range(20))
    run = run_copy_stage(
        spark, source, target, lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    )
    assert (run.rows_added, collect_row_ids(run)) == (20, list(range(20)))


def test_partial_commit_is_hidden_then_rewritten(spark, tmp_path, target):
    source = write_input_blocks(tmp_path, 1)
    first_run = run_copy_stage(spark, source, target)
    append_parquet_file(
        Path(target.output, "commit_id=1"), schemas.CLEAN_BLOCKS, [make_block(row_id=2)]
    )
    assert collect_row_ids(first_run) == [1]
    with pytest.raises(InputError, match="unfinished"):
        read_table(spark, target.output, schemas.BLOCK)
    write_input_blocks(tmp_path, 2, 3)
    assert collect_row_ids(run_copy_stage(spark, source, target)) == [1, 2, 3]


def test_single_file_source_ignores_sibling_files(spark, tmp_path, target):
    write_input_blocks(tmp_path, 1)
    source = write_input_blocks(tmp_path, 2)
    assert collect_row_ids(
        run_copy_stage(spark, f"{source}/delivery-1.parquet", target)
    ) == [2]


def test_invalid_input_fails_before_any_write(spark, tmp_path, target):
    source = append_parquet_file(tmp_path / "in", schemas.CALL, [make_block()])
    with pytest.raises(InputError, match="clean_text"):
        run_copy_stage(spark, source, target)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_keyed_table_stores_only_latest_rows_per_key(spark, tmp_path):
    table = CallTable(
        spark, str(tmp_path / "table"), range_calls=2, keys=schemas.COMPANY_QUARTER
    )
    batches = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [("c", 5)],
        [("c", 6), ("c", 7)],
    ]
    for commit_id, rows in enumerate(batches):
        updates_df = make_df(spark, "symbol string, value int", rows).selectExpr(
            "*", "2024 year", "1 quarter"
        )
        table.replace(updates_df, updates_df, commit_id)
    assert_same_rows(
        values(table.read(), "symbol", "value"),
        [("a", 4), ("b", 3), ("c", 6), ("c", 7)],
    )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 4


@pytest.mark.parametrize("writes", [1, 2])
def test_late_blocks_refresh_only_affected_calls(
    spark, tmp_path, target, stop_after_write, writes
):
    early_blocks = [
        make_block(sentiment_vader=0.1),
        make_block(sentiment_vader=0.9),
        make_block(symbol="CALM", quarter=1),
    ]
    late_blocks = [
        make_block(sentiment_vader=0.2),
        make_block(symbol="NEW", year=2020),
        make_block(date=None),
    ]
    source = append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, early_blocks)

    def run_job():
        return upserts.upsert_role_section_metrics(spark, source, target)

    unaffected_file = (
        run_job().data.filter("symbol = 'CALM'").select(input_file_name()).first()[0]
    )
    # Corrupt the score histogram to verify that a call in another range is not reread.
    (unaffected_histogram_file,) = Path(target.output).glob(
        "histograms/fiscal_period=2024Q1/*/*.parquet"
    )
    unaffected_histogram_file.write_bytes(b"unreadable")
    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, late_blocks)
    stop_after_write(run_job, writes)
    run_job()
    metrics_df = read_table(
        spark, f"{target.output}/metrics", schemas.ROLE_SECTION_METRICS
    )
    assert_same_table(
        metrics_df,
        role_section_metrics(
            block_facts(make_scored_df(spark, early_blocks + late_blocks))
        ),
    )
    assert unaffected_file in metrics_df.inputFiles()


def test_upsert_keeps_only_blocks_of_latest_transcript_version(
    spark, tmp_path, target, stop_after_write
):
    def append_transcripts(*calls):
        rows = [
            make_transcript(transcript_id, payload, symbol=symbol)
            for transcript_id, symbol, payload in calls
        ]
        return append_parquet_file(tmp_path / "in", schemas.TRANSCRIPTS, rows)

    def run_job():
        return upserts.upsert_corrected_transcripts(spark, source, target, lemmatizer)

    lemmatizer = make_assets(spark).lemmatizer
    one_turn = repr([make_turn("one")])
    two_turns = repr([make_turn("two")] * 2)
    source = append_transcripts(
        (1, "FIXED", two_turns),
        (2, "VOIDED", one_turn),
        (9, "EARLY", one_turn),
        (3, None, one_turn),
    )
    run_job()
    append_transcripts(
        (4, "FIXED", two_turns),
        (5, "FIXED", one_turn),
        (6, "VOIDED", "junk"),
        (7, "EARLY", two_turns),
    )
    append_transcripts((8, None, one_turn))
    stop_after_write(run_job)
    assert Counter(row.transcript_id for row in run_job().data.collect()) == {
        3: 1,
        5: 1,
        8: 1,
        9: 1,
    }
    assert read_table(spark, f"{target.output}/blocks", schemas.BLOCK).count() == 4


def test_join_matches_late_rows_from_either_side_across_restarts(
    spark, tmp_path, target, stop_after_write
):
    source_schemas = {
        "lexicon": schemas.LEXICON_SCORED,
        "labels": schemas.CLASSIFIER_SCORED,
    }
    sources = [str(tmp_path / name) for name in source_schemas]

    def append_blocks(*speakers_per_side):
        for (name, schema), speakers in zip(source_schemas.items(), speakers_per_side):
            append_parquet_file(
                tmp_path / name,
                schema,
                [make_block(speaker=speaker) for speaker in speakers],
            )

    def run_job():
        return live.merge_arriving_scores(spark, *sources, target)

    append_blocks(["a", None, "alone", *["hot"] * 20], ["b", "hot"])
    stop_after_write(run_job)
    append_blocks(["b", "b", "hot"], ["a", None, "hot", "hot"])
    merged_df = run_job().data
    assert merged_df.count() == 4 + 21 * 3
    assert_same_table(
        merged_df, merge_scores(*[spark.read.parquet(source) for source in sources])
    )


def test_late_label_rereads_only_affected_call_range(spark, tmp_path):
    matched_block = make_block(symbol="CALM")
    unmatched_block = make_block(year=None)
    lexicon_path = append_parquet_file(
        tmp_path / "lexicon", schemas.LEXICON_SCORED, [matched_block, unmatched_block]
    )
    labels_path = append_parquet_file(
        tmp_path / "labels", schemas.CLASSIFIER_SCORED, [matched_block]
    )
    live.merge_arriving_scores(
        spark, lexicon_path, labels_path, Target.under(str(tmp_path), "out")
    )
    join_state_df = spark.read.parquet(str(tmp_path / "out/arrived"))
    unaffected_file = (
        join_state_df.filter("symbol = 'CALM'").select(input_file_name()).first()[0]
    )
    # Corrupt the file to verify that a call in another range is not reread.
    Path(unaffected_file.removeprefix("file:")).write_bytes(b"unreadable")
    append_parquet_file(
        tmp_path / "labels", schemas.CLASSIFIER_SCORED, [unmatched_block]
    )
    resized_range_target = Target.under(str(tmp_path), "out", range_calls=3)
    merged_df = live.merge_arriving_scores(
        spark, lexicon_path, labels_path, resized_range_target
    ).data
    assert_same_rows(
        values(merged_df, "symbol", "year"), [("CALM", 2024), ("ACME", None)]
    )


def test_trend_counts_late_blocks_exactly_once(
    spark, tmp_path, target, stop_after_write
):
    early_blocks = make_labelled_blocks("++") + make_labelled_blocks("0", year=2020)
    source = append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, early_blocks)
    stop_after_write(lambda: live.track_sentiment_trend(spark, source, target))
    append_parquet_file(
        tmp_path / "in",
        schemas.SCORED_BLOCK,
        make_labelled_blocks("-", year=2020) + [make_block(symbol=None)],
    )
    live.track_sentiment_trend(spark, source, target)
    trend_rows = values(
        live.get_trend_table(spark, target.output).read(),
        "year",
        "blocks",
        "finbert_mean",
    )
    assert_same_rows(trend_rows, [(2024, 2, 1.0), (2020, 2, -0.5)])
    parquet_df = spark.read.parquet(f"{target.output}/trend")
    assert_same_rows(values(parquet_df, "year", "blocks", "finbert_mean"), trend_rows)


@pytest.mark.parametrize("writes", [1, 2])
def test_trend_restart_reads_sums_of_affected_quarters_only(
    spark, tmp_path, target, stop_after_write, writes
):
    def run_job():
        return live.track_sentiment_trend(spark, source, target)

    first_date = datetime(2025, 1, 2)
    last_date = datetime(2025, 1, 30)
    source = append_parquet_file(
        tmp_path / "in",
        schemas.SCORED_BLOCK,
        make_labelled_blocks("++", date=last_date) + [make_block(quarter=1)],
    )
    run_job()
    # Corrupt the sums of an unaffected quarter to verify that they are not reread.
    (unaffected_sums_file,) = Path(target.output).glob(
        "sums/fiscal_period=2024Q1/*/*.parquet"
    )
    unaffected_sums_file.write_bytes(b"unreadable")
    late_blocks = make_labelled_blocks(
        "-0", date=first_date, sentiment_vader=None
    ) + make_labelled_blocks("-", symbol="NEW", date=first_date)
    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, late_blocks)
    stop_after_write(run_job, writes)
    trend_df = run_job().data
    q4_metrics = values(
        trend_df.filter("quarter = 4"),
        "symbol",
        "blocks",
        "vader_mean",
        "last_call_date",
    )
    assert_same_rows(
        q4_metrics, [("ACME", 4, 0.25, last_date), ("NEW", 1, 0.5, first_date)]
    )
    assert trend_df.count() == 3 and not list(Path(target.progress).glob("*/state"))


def test_rejects_trend_table_without_sums(spark, tmp_path, target):
    trend_df = make_scored_df(spark, [make_block()]).select(*schemas.COMPANY_QUARTER)
    live.get_trend_table(spark, target.output).replace(trend_df, trend_df, 0)
    with pytest.raises(InputError, match="lacks the sums"):
        live.track_sentiment_trend(
            spark,
            append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, [make_block()]),
            target,
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [(live.track_sentiment_trend, ""), (live.alert_on_negative_calls, "calls")],
)
def test_rejects_keyed_table_partitioned_by_commit_id(
    spark, tmp_path, target, job, table
):
    Path(target.output, table, "commit_id=0").mkdir(parents=True)
    with pytest.raises(InputError, match="not laid out in ranges"):
        job(
            spark,
            append_parquet_file(
                tmp_path / "in", schemas.SCORED_BLOCKS, [make_block(row_id=1)]
            ),
            target,
        )


def test_state_store_uses_requested_partitions_and_preserves_session_conf(
    spark, tmp_path
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    target = Target.under(str(tmp_path), "out", partitions=2)
    source = append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, [make_block()])
    job = StreamJob(spark, target)
    table = AppendTable(spark, target.output)
    job.run(
        job.read(source, schemas.SCORED_BLOCK).groupBy("symbol").count(),
        table,
        table.append,
        "update",
    )
    assert len(list(Path(target.progress).glob("*/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_alerts_match_sequential_reference(spark, tmp_path, target, stop_after_write):
    rng = random.Random(8)
    labels = ["negative", "negative", "positive", None]
    symbols = ["HOT"] * 6 + list("ABCDEFGHIJK")
    blocks = add_row_ids(
        make_block(symbol=rng.choice(symbols), finbert_sentiment=rng.choice(labels))
        for _ in range(300)
    )
    block_counts = Counter()
    negative_counts = Counter()
    expected = {}
    for row in blocks:
        row["row_id"] *= 100_000
        symbol = row["symbol"]
        block_counts[symbol] += 1
        negative_counts[symbol] += row["finbert_sentiment"] == "negative"
        if (
            block_counts[symbol] >= 10
            and 2 * negative_counts[symbol] > block_counts[symbol]
        ):
            expected.setdefault(
                symbol,
                (symbol, row["row_id"], block_counts[symbol], negative_counts[symbol]),
            )

    def run_job():
        return live.alert_on_negative_calls(spark, str(tmp_path / "in"), target)

    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCKS, blocks[:150][::-1])
    run_job()
    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCKS, blocks[150:220])
    stop_after_write(run_job)
    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCKS, blocks[220:])
    alerts = values(
        run_job().data, "symbol", "alert_row_id", "blocks_seen", "negative_blocks"
    )
    assert 2 < len(expected) < len(set(symbols))
    assert_same_rows(alerts, expected.values())


def test_alerts_recover_from_failure_while_replacing_counts(
    spark, tmp_path, target, stop_after_write
):
    source = append_parquet_file(
        tmp_path / "in",
        schemas.SCORED_BLOCKS,
        add_row_ids(make_labelled_blocks("-" * 12)),
    )
    stop_after_write(lambda: live.alert_on_negative_calls(spark, source, target))
    Path(target.output, "calls", "_finished-0").unlink()
    assert values(
        live.alert_on_negative_calls(spark, source, target).data, "alert_row_id"
    ) == [(10,)]


def test_alerts_ignore_file_limit_and_reject_out_of_order_blocks(spark, tmp_path):
    blocks = add_row_ids(make_labelled_blocks("-" * 10 + "+" * 20))
    for chunk in (blocks[10:], blocks[:10]):
        source = append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCKS, chunk)
    target = Target.under(str(tmp_path), "out", files_per_commit=1)
    assert values(
        live.alert_on_negative_calls(spark, source, target).data, "alert_row_id"
    ) == [(10,)]
    append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCKS, [make_block(row_id=0)])
    with pytest.raises(InputError, match="arrived after"):
        live.alert_on_negative_calls(spark, source, target)


def test_interrupted_replace_is_unreadable_until_retried(spark, tmp_path, monkeypatch):
    table = CallTable(spark, str(tmp_path / "calls"))
    original_touch = Location.touch
    old_df = make_scored_df(spark, [make_block(), make_block(symbol="CALM")])
    new_df = make_scored_df(spark, [make_block(symbol=None)])
    table.replace(old_df, old_df, 0)
    with monkeypatch.context() as patch:
        patch.setattr(
            Location,
            "touch",
            lambda marker: "_finished" in marker.uri or original_touch(marker),
        )
        table.replace(new_df, new_df, 1)
    with pytest.raises(InputError, match="unfinished"):
        read_table(spark, str(tmp_path / "calls"), schemas.BLOCK)
    table.replace(new_df, new_df, 1)
    assert_same_table(table.read(), old_df.union(new_df))


def test_corrections_propagate_to_both_report_tables(
    spark, tmp_path, target, stop_after_write
):
    assets = vars(make_assets(spark))
    gain_payload = repr([make_turn("gain")])
    loss_payload = repr([make_turn("loss")])
    originals = [
        make_transcript(1, gain_payload),
        make_transcript(2, gain_payload, symbol="VOIDED"),
    ]
    source = append_parquet_file(tmp_path / "in", schemas.TRANSCRIPTS, originals)

    def run_job():
        return upserts.maintain_report_tables(spark, source, target, **assets)

    run_job()
    corrections = [
        make_transcript(3, loss_payload),
        make_transcript(3, loss_payload),
        make_transcript(4, "junk", symbol="VOIDED"),
    ]
    append_parquet_file(tmp_path / "in", schemas.TRANSCRIPTS, corrections)
    stop_after_write(run_job, writes=3)
    assert values(run_job().data, "symbol", "total_blocks", "finbert_mean") == [
        ("ACME", 1, -1.0)
    ]
    role_metrics_df = spark.read.parquet(f"{target.output}/role_section_metrics")
    assert values(role_metrics_df, "symbol", "blocks", "finbert_mean") == [
        ("ACME", 1, -1.0)
    ]


def test_resumes_large_file_after_interruption(spark, archive):
    columns = ["row_id", "finbert_sentiment", "finbert_confidence"]
    resumed_df = scoring.resume_within_file(spark, archive)
    assert_same_table(
        resumed_df.select(columns),
        scoring.score_classifier(spark, archive).select(columns),
    )
    commit_sizes = Counter(values(resumed_df, "commit_no", "run_no"))
    assert sorted(commit_sizes) == [
        (1, 1),
        (2, 1),
        *((commit_no, 2) for commit_no in range(3, len(commit_sizes) + 1)),
    ]
    assert max(commit_sizes.values()) <= (commit_sizes.total() + 3) // 4
