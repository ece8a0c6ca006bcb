"""Tests for reading and writing tables, using synthetic edge-case strings."""

import json
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from calltone import schemas
from calltone.jobs.exports import export_metrics
from calltone.jobs.landing import export_transcripts_csv, ingest_transcripts
from calltone.jobs.merging import merge_scores
from calltone.sources.scratch import Workspace, checkpoint_root, create_scratch_folder
from calltone.sources.tables import InputError, read_table, write_csv, write_table
from tests.builders import (
    CALL,
    make_block,
    append_parquet_file,
    make_df,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_rows, assert_same_table


def test_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"), schemas.BLOCK)
    source = append_parquet_file(
        tmp_path / "blocks", schemas.LEXICON_SCORED, [make_block()]
    )
    with pytest.raises(InputError, match="finbert_sentiment, finbert_confidence"):
        read_table(spark, source, schemas.SCORED_BLOCK)


def test_external_csv_is_read_by_header_name(spark, tmp_path):
    lines = ["note,score,year,name", 'x,1d,2024,"Acme, ""A"" Inc."', "y, 0.5 ,,NA"]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    schema = make_df(spark, "name string, year int, score double", []).schema
    df = read_table(spark, str(tmp_path / "in.csv"), schema)
    assert_same_rows(
        df.collect(), [("x", None, 2024, 'Acme, "A" Inc.'), ("y", 0.5, None, "NA")]
    )


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    fragments = [
        "",
        "NA",
        "\r\n",
        '""',
        *' \t\n\r"\\,#\0\xe9\N{BYTE ORDER MARK}\N{LINE SEPARATOR}',
    ]
    texts = [None, "null", "x" * 100_000, *map("".join, product(fragments, repeat=3))]
    df = make_df(spark, "first string, last string", [(text, text) for text in texts])
    assert_same_table(write_csv(df, str(tmp_path / "out.csv")).data, df)


@pytest.mark.parametrize("name", ["table", "table.csv", "table.jsonl"])
def test_each_format_round_trips(spark, tmp_path, name):
    timezone_gap_date = datetime(2011, 12, 30, 12, 0)
    blocks = [
        make_block(date=timezone_gap_date, speaker=None),
        make_block(speaker=None, clean_text="a\r\nb\rc"),
    ]
    df = make_df(spark, schemas.SCORED_BLOCK, blocks)
    assert write_table(df, str(tmp_path / name)).rows == 2
    stored_df = read_table(spark, str(tmp_path / name), schemas.SCORED_BLOCK)
    assert_same_table(stored_df.select(*df.columns), df)


def test_transcript_csv_export_preserves_values_except_empty_strings(spark, tmp_path):
    calls = [
        make_transcript(1, "", company_name="null"),
        make_transcript(2, '["a\\"\n"]', symbol=None),
    ]
    source = append_parquet_file(tmp_path / "raw", schemas.TRANSCRIPTS, calls)
    result = export_transcripts_csv(spark, source, str(tmp_path / "out"))
    expected = [{**calls[0], "structured_content": None}, calls[1]]
    assert_same_table(result.data, make_df(spark, schemas.TRANSCRIPTS, expected))


def test_ingest_is_idempotent_and_keeps_only_train_split(spark, tmp_path):
    splits = ["train", "Train", "test"]
    calls = [
        make_transcript(i, [None, make_turn("x")], dataset_split=split)
        for i, split in enumerate(splits)
    ]
    feed_path = append_parquet_file(tmp_path / "feed", schemas.TRANSCRIPT_FEED, calls)
    for _ in range(2):
        result = ingest_transcripts(spark, feed_path, str(tmp_path / "new/raw"))
    assert (result.rows, result.columns) == (1, 8)
    expected_df = make_df(spark, schemas.TRANSCRIPT_FEED, calls[:1]).drop(
        "dataset_split"
    )
    assert_same_table(result.data, expected_df)


def test_json_feed_allows_missing_turn_fields(spark, tmp_path):
    call = make_transcript(
        1, [{"text": "x", "speaker": "A"}], headline="h", dataset_split="train"
    )
    (tmp_path / "feed.jsonl").write_text(json.dumps(call, default=str))
    result = ingest_transcripts(
        spark, str(tmp_path / "feed.jsonl"), str(tmp_path / "raw")
    )
    expected = [(2024, CALL["date"], [("A", None, "x", None)])]
    assert values(result.data, "year", "date", "structured_content") == expected


def test_ingest_rejects_overlapping_paths_and_invalid_input_before_writing(
    spark, tmp_path
):
    feed_path = append_parquet_file(
        tmp_path / "data/feed", schemas.NESTED_CALL, [make_transcript(1, [])]
    )
    for output_path in (feed_path, f"{feed_path}/inner", f"file:{tmp_path}/data/"):
        with pytest.raises(InputError, match="overlaps"):
            ingest_transcripts(spark, feed_path, output_path)
    with pytest.raises(InputError, match="dataset_split"):
        ingest_transcripts(spark, feed_path, f"{feed_path}-raw")
    assert [path.name for path in (tmp_path / "data").iterdir()] == ["feed"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "x")
    second_path = create_scratch_folder(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_json_read_preserves_floats_and_extra_columns_in_later_files(spark, tmp_path):
    (input_dir := tmp_path / "scores.jsonl").mkdir()
    (input_dir / "a.jsonl").write_text('{"score": 0}\n{"score": 1}')
    (input_dir / "b.jsonl").write_text('{"score": 0.75, "note": "late"}')
    df = read_table(spark, str(input_dir), make_df(spark, "score double", []).schema)
    assert_same_rows(
        values(df, "score", "note"), [(0.0, None), (1.0, None), (0.75, "late")]
    )


def test_csv_files_may_differ_in_column_order_line_endings_and_number_format(
    spark, tmp_path
):
    (input_dir := tmp_path / "stage files.csv").mkdir()
    (input_dir / "a.csv").write_bytes(
        b'year,name\r\n2024.0,"a\r\nb"\r\n1,\r\n2, c \r\n3,"d ""e"""\r\n'
    )
    (input_dir / "b.csv").write_bytes(b'name,year\n"f\r\n",2023\n')
    schema = make_df(spark, "name string, year int", []).schema
    expected = [("a\r\nb", 2024), (None, 1), (" c ", 2), ('d "e"', 3), ("f\r\n", 2023)]
    assert_same_rows(
        values(read_table(spark, str(input_dir), schema), "name", "year"), expected
    )
    (input_dir / "c.csv").write_bytes(b"name\ng\n")
    with pytest.raises(InputError, match="c.csv lacks the required column.*year"):
        read_table(spark, str(input_dir), schema)


@pytest.mark.parametrize("record", ["A,2024,0,73", "B,2024"])
def test_rejects_csv_record_with_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "in.csv").write_text(f"name,year,score\n{record}\n")
    with pytest.raises(
        InputError, match="Record 0 in .*in.csv has a wrong field count"
    ):
        read_table(
            spark, str(tmp_path / "in.csv"), make_df(spark, "year int", []).schema
        )


@pytest.mark.parametrize("labels", [0, 3])
def test_jobs_report_input_row_counts(spark, tmp_path, labels):
    left_path = append_parquet_file(
        tmp_path / "left", schemas.LEXICON_SCORED, [make_block(), make_block(year=None)]
    )
    right_path = append_parquet_file(
        tmp_path / "right", schemas.CLASSIFIER_SCORED, [make_block()] * labels
    )
    merge_result = merge_scores(spark, left_path, right_path, str(tmp_path / "merged"))
    assert merge_result.rows_read == {left_path: 2, right_path: labels}
    export_result = export_metrics(
        spark, merge_result.path, str(tmp_path / "calls.csv"), "call_metrics"
    )
    assert export_result.rows_read == {merge_result.path: labels}


def test_workspace_deletes_its_tables_on_exit(spark):
    with Workspace() as workspace:
        data_file = Path(
            workspace.store(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert data_file.exists()
    assert not data_file.parent.exists() and data_file.parent.parent.exists()
