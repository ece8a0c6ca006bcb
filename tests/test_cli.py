"""End-to-end tests that chain jobs through the CLI. All transcripts are synthetic."""

from pathlib import Path
from shutil import copytree

import pytest

from calltone import schemas
from calltone.cli import main
from calltone.sources.tables import read_table
from tests import builders
from tests.builders import (
    BROKER,
    append_parquet_file,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_table

MODEL = "--weights @weights --labels negative neutral positive"
RUN_ALL = f"run-all --source @raw --folder @work --word-forms @forms --lexicon @lexicon {MODEL}"
PAYLOAD = repr([make_turn("gain"), make_turn("loss", BROKER)])


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables and return a CLI runner that expands '@name' to a path under tmp_path."""
    append_parquet_file(
        tmp_path / "raw", schemas.TRANSCRIPTS, [make_transcript(1, PAYLOAD)]
    )
    append_parquet_file(tmp_path / "forms", schemas.WORD_FORMS, builders.WORD_FORMS)
    append_parquet_file(tmp_path / "lexicon", schemas.TONE_LEXICON, builders.LEXICON)
    append_parquet_file(
        tmp_path / "weights", schemas.CLASSIFIER_WEIGHTS, builders.WEIGHTS
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_call_metrics(spark, path: Path):
    return read_table(spark, str(path), schemas.CALL_METRICS_V2)


def test_individual_jobs_match_run_all_output(spark, tmp_path, run):
    for command in (
        "export-transcripts --source @raw --output @raw.csv",
        "blocks --source @raw.csv --output @blocks --progress @p1 --word-forms @forms",
        "score-lexicon --source @blocks --output @a --progress @p2 --lexicon @lexicon",
        f"score-classifier --source @blocks --output @b --progress @p3 {MODEL}",
        "merge --lexicon-scored @a --classifier-scored @b --output @archive/scored_blocks.parquet",
        "query call_metrics_v2 --archive @archive --save @calls.csv",
        RUN_ALL,
    ):
        assert run(command) == 0, command
    calls = read_call_metrics(spark, tmp_path / "calls.csv")
    assert values(calls, "total_blocks", "finbert_gap_mgmt_minus_analyst_v2") == [
        (2, 2.0)
    ]
    assert_same_table(
        read_call_metrics(spark, tmp_path / "work/exports/call_metrics_v2.csv"), calls
    )


def test_rerun_is_noop_until_new_transcripts_arrive(spark, tmp_path, run):
    def list_data_files():
        return set((tmp_path / "work").rglob("part-*"))

    run(RUN_ALL)
    initial_files = list_data_files()
    run(RUN_ALL)
    assert list_data_files() == initial_files

    append_parquet_file(
        tmp_path / "raw", schemas.TRANSCRIPTS, [make_transcript(2, PAYLOAD)]
    )
    run(RUN_ALL)
    assert {
        path for path in initial_files if path.suffix == ".parquet"
    } < list_data_files()
    calls = read_call_metrics(spark, tmp_path / "work/exports/call_metrics_v2.csv")
    assert values(calls, "total_blocks") == [(4,)]


def test_latest_blocks_are_readable_as_plain_parquet(spark, tmp_path, run):
    command = (
        "latest-blocks --source @raw --output @latest --progress @p --word-forms @forms"
    )
    run(command)
    append_parquet_file(
        tmp_path / "raw",
        schemas.TRANSCRIPTS,
        [make_transcript(2, repr([make_turn("gain")]))],
    )
    run(command)
    assert values(
        spark.read.parquet(str(tmp_path / "latest/blocks")), "transcript_id"
    ) == [(2,)]


def test_reports_read_from_exports_or_scored_blocks(spark, tmp_path, run):
    q3_call = make_transcript(2, repr([make_turn("loss")] * 10), quarter=3)
    append_parquet_file(
        tmp_path / "raw",
        schemas.TRANSCRIPTS,
        [q3_call, make_transcript(3, repr([make_turn("gain")] * 8))],
    )
    run(RUN_ALL)
    for subdir in ("exports", "scored_blocks"):
        copytree(tmp_path / "work" / subdir, tmp_path / f"only-{subdir}" / subdir)
        for query_name in ("sentiment_trend", "review_queue"):
            assert (
                run(f"query {query_name} --archive @only-{subdir} --save @{query_name}")
                == 0
            )
        assert spark.read.parquet(f"{tmp_path}/sentiment_trend").count() == 4
        assert values(
            spark.read.parquet(f"{tmp_path}/review_queue"), "finbert_qoq"
        ) == [(1.8,)]
    assert run("report --folder @only-exports --save @report") == 0
    report = spark.read.parquet(f"{tmp_path}/report").orderBy("quarter")
    assert values(report, "calls", "finbert_gap", "review_position") == [
        (1, None, None),
        (1, 2.0, 1),
    ]
    assert run("report --folder @only-scored_blocks") == 1
    assert (
        run("learn --lesson tone --source @work/scored_blocks --model @m --output @o")
        == 0
    )


def test_invalid_input_logs_error_and_exits_nonzero(tmp_path, run, caplog):
    assert run("metrics --source @raw --output @out --table call_metrics") == 1
    assert "sentiment_vader" in caplog.text
    assert not (tmp_path / "out").exists()


def test_pipeline_from_raw_csv_to_filtered_comparison(spark, tmp_path, run):
    assert run("export-transcripts --source @raw --output @raw.csv") == 0
    (csv_path,) = (tmp_path / "raw.csv").glob("*.csv")
    for command in (
        f"csv-blocks --source {csv_path} --output @blocks --progress @p1 --word-forms @forms --set-aside @aside",
        "score-lexicon --source @blocks --output @a --progress @p2 --lexicon @lexicon",
        f"score-classifier --source @a --output @b --progress @p3 {MODEL}",
        "audit --source @b --schema scored_blocks --save @audit",
        "compare --source @b --folder @published --years 2024 --roles analyst --save @answer",
        "medians --source @published/generation-0/tables --by symbol --save @medians",
    ):
        assert run(command) == 0, command
    output_names = ("audit", "answer", "medians")
    audit, comparison, medians = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in output_names
    )
    assert values(audit, "rows", "missing_columns", "extra_columns") == [
        (2, "row_id", "record_no,block_idx")
    ]
    assert values(comparison, "symbol", "blocks", "finbert_mean") == [("ACME", 1, -1.0)]
    assert values(medians, "symbol", "blocks") == [("ACME", 2)]


def test_repair_jobs_log_improvement_metrics(run, caplog):
    for command, expected_log in (
        (
            "learn-lemmas --source @raw --word-forms @forms --folder @lemmas",
            "listed_tokens: 0",
        ),
        ("qa-boundaries --source @raw --output @boundaries", "with_qa_by_boundary: 1"),
        (
            RUN_ALL.replace("run-all", "run-repaired"),
            "with_qa: 1, with_gap_before: 1, with_qa_before: 0",
        ),
        (
            "link-speakers --source @work/turns --output @speakers",
            "with_both_by_linked_role: 1",
        ),
    ):
        assert run(command) == 0 and expected_log in caplog.text, command
