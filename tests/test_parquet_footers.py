"""Tests for schema drift across a table's Parquet files. All invalid files are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)

from calltone import schemas
from calltone.jobs.exports import export_metrics
from calltone.jobs.landing import ingest_transcripts
from calltone.sources import parquet_footers
from calltone.sources.audit import audit_files
from calltone.sources.listings import (
    PARALLEL_LISTING_THRESHOLD,
    fingerprint,
    list_table_files,
)
from calltone.sources.parquet_footers import find_layouts
from calltone.sources.tables import InputError, read_table
from calltone.streaming.runner import Target
from calltone.streaming.stages import extract_blocks, run_stage
from tests.builders import (
    make_assets,
    make_block,
    append_parquet_file,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_rows

LARGE_FILE_COUNT = PARALLEL_LISTING_THRESHOLD + 8
SCHEMA_WITH_NOTE = schemas.struct(schemas.SCORED_BLOCK, note=StringType())


def drop_field(name, schema=schemas.SCORED_BLOCK):
    return StructType([field for field in schema if field.name != name])


def write_valid_files(table_dir, count):
    return [
        append_parquet_file(table_dir, schemas.SCORED_BLOCK, [make_block()])
        for _ in range(count)
    ][0]


@pytest.mark.parametrize("files", [1, LARGE_FILE_COUNT])
def test_reports_file_with_missing_column_before_any_write(spark, tmp_path, files):
    source = write_valid_files(tmp_path / "blocks", files)
    append_parquet_file(
        tmp_path / "blocks", drop_field("sentiment_vader"), [make_block()]
    )
    with pytest.raises(
        InputError, match=f"delivery-{files}.parquet lacks .*: sentiment_vader"
    ):
        export_metrics(spark, source, str(tmp_path / "calls.csv"), "call_metrics")
    assert [path.name for path in tmp_path.iterdir()] == ["blocks"]


@pytest.mark.parametrize("files", [1, LARGE_FILE_COUNT])
def test_reports_file_without_footer(spark, tmp_path, files):
    source = write_valid_files(tmp_path / "blocks", files)
    Path(source, "torn.parquet").write_bytes(b"PAR1 and then nothing")
    with pytest.raises(InputError, match="torn.parquet is not a readable"):
        read_table(spark, source, schemas.SCORED_BLOCK)


def test_ingestion_preserves_column_added_in_later_file(spark, tmp_path):
    call = {"dataset_split": "train", "audio": "call.ogg"}
    append_parquet_file(
        tmp_path / "feed", schemas.TRANSCRIPT_FEED, [make_transcript(1, [], **call)]
    )
    evolved_schema = schemas.struct(schemas.TRANSCRIPT_FEED, audio=StringType())
    feed = append_parquet_file(
        tmp_path / "feed", evolved_schema, [make_transcript(2, [], **call)]
    )
    ingested_df = ingest_transcripts(spark, feed, str(tmp_path / "raw")).data
    assert_same_rows(
        values(ingested_df, "transcript_id", "audio"), [(1, None), (2, "call.ogg")]
    )


@pytest.mark.parametrize("kind, two", [(DoubleType(), 2.0), (StringType(), "2")])
def test_reads_partitioned_files_with_different_column_types(
    spark, tmp_path, kind, two
):
    root = tmp_path / "my blocks"
    file_schema = drop_field("year")
    append_parquet_file(root / "year=2023", file_schema, [make_block()])
    drifted_schema = schemas.struct(
        drop_field("quarter", file_schema), quarter=kind, note=StringType()
    )
    append_parquet_file(
        root / "year=2024", drifted_schema, [make_block(quarter=two, note="late")]
    )
    df = read_table(spark, str(root), schemas.SCORED_BLOCK)
    assert_same_rows(
        values(df, "year", "quarter", "note"), [(2023, 4, None), (2024, 2, "late")]
    )
    assert dict(df.dtypes)["quarter"] == "int"


def test_footers_are_read_in_tasks_unless_filesystem_requires_spark(
    spark, tmp_path, monkeypatch
):
    write_valid_files(tmp_path / "blocks", LARGE_FILE_COUNT)
    source = append_parquet_file(
        tmp_path / "blocks", SCHEMA_WITH_NOTE, [make_block(), make_block()]
    )
    spark_reads = []
    original_read = parquet_footers._read_through_spark
    monkeypatch.setattr(
        parquet_footers,
        "_read_through_spark",
        lambda *args: spark_reads.append(1) or original_read(*args),
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.link./all", tmp_path.as_uri()
    )
    for path, expected_spark_reads in (
        (source, 0),
        ("viewfs://footers/all/blocks", LARGE_FILE_COUNT + 1),
    ):
        layouts = find_layouts(spark, list_table_files(spark, path)[0])
        actual = [(len(layout.files), layout.rows, layout.schema) for layout in layouts]
        assert (actual, len(spark_reads)) == (
            [
                (LARGE_FILE_COUNT, LARGE_FILE_COUNT, schemas.SCORED_BLOCK),
                (1, 2, SCHEMA_WITH_NOTE),
            ],
            expected_spark_reads,
        )


def test_audit_lists_every_layout(spark, tmp_path):
    source = write_valid_files(tmp_path, 2)
    drifted = schemas.struct(
        drop_field("year", drop_field("speaker", SCHEMA_WITH_NOTE)), year=DoubleType()
    )
    append_parquet_file(tmp_path, drifted, [make_block(year=2024.0)] * 3)
    (tmp_path / "torn.parquet").write_bytes(b"junk")
    valid, drifted, corrupt = audit_files(spark, source, schemas.SCORED_BLOCK).collect()
    assert (valid[1:], corrupt[1:4]) == ((2, 2, True, "", "", ""), (1, 0, False))
    assert drifted == (
        f"file://{source}/delivery-2.parquet",
        1,
        3,
        True,
        "speaker",
        "year",
        "note",
    )


def test_stream_validates_only_new_files(spark, tmp_path):
    source = write_valid_files(tmp_path / "in put", LARGE_FILE_COUNT)
    target = Target.under(str(tmp_path), "out")

    def run_job():
        return run_stage(spark, source, schemas.SCORED_BLOCK, target, lambda df: df)

    run_job()
    Path(source, "delivery-0.parquet").write_bytes(b"must not be opened again")
    append_parquet_file(Path(source), SCHEMA_WITH_NOTE, [make_block(note="late")])
    assert run_job().data.filter("note = 'late'").count() == 1
    append_parquet_file(Path(source), drop_field("speaker"), [make_block()])
    with pytest.raises(
        InputError, match=f"delivery-{LARGE_FILE_COUNT + 1}.parquet lacks .*: speaker"
    ):
        run_job()


def test_stream_casts_narrower_and_wider_types_to_expected_schema(spark, tmp_path):
    source = write_valid_files(tmp_path / "in", 1)
    drifted_schema = schemas.SCORED_BLOCK
    column_types = dict(
        year=DoubleType(),
        block_length=LongType(),
        sentiment_vader=FloatType(),
        date=DateType(),
    )
    for name, data_type in column_types.items():
        drifted_schema = drop_field(name, drifted_schema).add(name, data_type)
    append_parquet_file(
        Path(source),
        drifted_schema,
        [make_block(year=2023.0, sentiment_vader=0.25, date=date(2024, 2, 1))],
    )
    target = Target.under(str(tmp_path), "out")
    run = run_stage(spark, source, schemas.SCORED_BLOCK, target, lambda df: df)
    expected = [
        (2024, 2, 0.5, make_block()["date"]),
        (2023, 2, 0.25, datetime(2024, 2, 1)),
    ]
    assert_same_rows(values(run.data, *column_types), expected)
    assert run.data.schema == schemas.SCORED_BLOCK


def test_stream_accepts_missing_nested_fields_but_rejects_incompatible_types(
    spark, tmp_path
):
    reduced_schema = schemas.struct(
        schemas.CALL, structured_content=ArrayType(drop_field("name", schemas.TURN))
    )
    for schema in (schemas.NESTED_CALL, reduced_schema):
        source = append_parquet_file(
            tmp_path / "in", schema, [make_transcript(1, [make_turn("gain")])]
        )

    def run_job():
        target = Target.under(str(tmp_path), "out")
        return extract_blocks(
            spark, source, target, make_assets(spark).lemmatizer, nested=True
        )

    assert run_job().rows_added == 2
    append_parquet_file(
        tmp_path / "in",
        schemas.struct(drop_field("year", reduced_schema), year=StringType()),
        [],
    )
    with pytest.raises(InputError, match="disagree on the type"):
        run_job()


@pytest.mark.parametrize("files", [1, LARGE_FILE_COUNT])
def test_fingerprint_changes_only_when_data_files_change(spark, tmp_path, files):
    source = write_valid_files(tmp_path / "blocks", files)
    original = fingerprint(spark, source)
    Path(source, "_marker").touch()
    assert fingerprint(spark, source) == original
    os.utime(Path(source, "delivery-0.parquet"), (1e9, 1e9))
    modified = fingerprint(spark, source)
    assert (
        len(
            {original, modified, fingerprint(spark, write_valid_files(Path(source), 1))}
        )
        == 3
    )
