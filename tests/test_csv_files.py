"""Tests for parallel CSV ingestion, checked against Python's csv module. All records are synthetic."""

import csv
import io
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltone import schemas
from calltone.jobs.merging import import_stage_files
from calltone.sources import csv_records
from calltone.sources.csv_files import ingest_csv
from calltone.sources.tables import InputError, read_table, write_csv
from calltone.streaming.runner import Target, UntrackedOutputError
from calltone.streaming.stages import extract_blocks_from_csv, run_stage
from tests.builders import (
    BROKER,
    make_assets,
    make_block,
    make_df,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_rows, assert_same_table

RAW_HEADER = ",".join(schemas.SERIALISED_CALL.names)
EDGE_CASE_VALUES = [
    "NA",
    " x ",
    "AB\r",
    '"',
    "a,b\r\nc,d\r\n",
    '\n"",\n\n',
    "first,last\r\n",
    "\ufeff\0é",
    "\n" * 300,
]


def write_file(path: Path, rows, line_end="\r\n") -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def write_records(path: Path, columns, records, line_end="\r\n") -> str:
    return write_file(
        path,
        [columns, *([record.get(name) for name in columns] for record in records)],
        line_end,
    )


@pytest.fixture
def ranges_of(configure):
    return lambda size: configure({"spark.sql.files.maxPartitionBytes": str(size)})


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text('a,"', max_size=6), min_size=1, max_size=12),
    st.sets(st.integers(1, 11)),
)
def test_record_boundaries_match_python_csv_with_unbalanced_quotes(lines, split_points):
    reader = csv.reader(f"{line}\n" for line in [*lines, "end"])
    record_ends = [reader.line_num for _ in reader][:-1]
    expected = [
        text
        for a, b in pairwise([0, *record_ends])
        if (text := "\n".join(lines[a:b]).encode())
    ]
    bounds = sorted(
        {0, len(lines), *(point for point in split_points if point < len(lines))}
    )
    batches = [pa.array(lines[a:b], pa.binary()) for a, b in pairwise(bounds)]
    counts, ends_in_quotes = csv_records.count_records(batches)
    assert (counts[0], ends_in_quotes[0]) == (
        len(expected),
        len(lines) not in record_ends,
    )
    joined = [
        texts.to_pylist()
        for texts, is_complete in csv_records.join_lines(batches, False)
        if is_complete
    ]
    assert sum(joined, []) == expected
    for record in expected:
        fields = next(csv.reader(io.StringIO(record.decode())))
        count_matches = csv_records.has_field_count(
            pa.array([record, record + b","]), len(fields)
        )
        assert count_matches.tolist() == [True, False]
        parsed = csv_records.read_fields(
            pa.array([record]), list(map(str, range(len(fields)))), False
        )
        assert list(parsed.to_pylist()[0].values()) == [
            field or None for field in fields
        ]


@pytest.mark.parametrize(
    "line_end, range_bytes", [("\r\n", 2**20), ("\r\n", 101), ("\n", 257)]
)
def test_ingested_records_are_independent_of_split_size(
    spark, tmp_path, ranges_of, line_end, range_bytes
):
    rows = [*product(EDGE_CASE_VALUES, repeat=2), (None, None), ("first", "last")]
    source = write_file(
        tmp_path / "in.csv", [("first", "last"), *rows[:9], [], *rows[9:]], line_end
    )
    ranges_of(range_bytes)
    ingested_df = ingest_csv(spark, [source], ["last"], str(tmp_path / "landed"))
    assert sorted(ingested_df.collect()) == [
        (record_no, *row) for record_no, row in enumerate(rows)
    ]
    assert len(ingested_df.inputFiles()) >= Path(source).stat().st_size // range_bytes


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        None,
        "x" * 300_000,
        *map("".join, product(["", *EDGE_CASE_VALUES[:-1], "\r", "\\", "#"], repeat=2)),
    ]
    df = make_df(spark, "first string, last string", [(text, text) for text in texts])
    path = write_csv(df, str(tmp_path / "out.csv")).path
    assert_same_table(read_table(spark, path, df.schema, keep_empty_text=True), df)


def test_header_allows_bom_and_empty_or_duplicate_names(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'\xef\xbb\xbf"name",,name\r\nA,0,B')
    df = read_table(
        spark, str(tmp_path / "in.csv"), make_df(spark, "name string", []).schema
    )
    assert df.first().asDict() == {"name": "A", "_c1": "0", "name2": "B"}


def test_malformed_records_are_rejected_or_quarantined_across_splits(
    spark, tmp_path, ranges_of
):
    source = write_file(tmp_path / "in.csv", ["ab", "cd", ["\n" * 200], "efg", "hi"])
    ranges_of(64)
    with pytest.raises(
        InputError, match="Record 1 in .*in.csv has a wrong field count"
    ):
        ingest_csv(spark, [source], ["a"], str(tmp_path / "refused"))
    assert not (tmp_path / "refused/_SUCCESS").exists()
    valid_df = ingest_csv(
        spark,
        [source],
        ["a"],
        str(tmp_path / "landed"),
        quarantine=str(tmp_path / "aside"),
    )
    assert sorted(valid_df.collect()) == [(0, "c", "d"), (3, "h", "i")]
    assert sorted(values(spark.read.parquet(str(tmp_path / "aside")), "record_no")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "body, problem",
    [
        (RAW_HEADER + '\n,,,,,\n,,,,,"open\nfor good\n', "Record 1 .* never closed"),
        ("symbol,year\nA,1\n", "lacks the required column.*structured_content"),
        (f"{RAW_HEADER}\r,,,,,\r", "neither LF nor CRLF"),
        ("", "No file has a header"),
    ],
)
def test_invalid_raw_file_fails_before_any_write(spark, tmp_path, body, problem):
    (tmp_path / "raw.csv").write_text(body)
    with pytest.raises(InputError, match=problem):
        extract_blocks_from_csv(
            spark, str(tmp_path / "raw.csv"), Target.under(str(tmp_path), "out"), None
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw.csv"]


def test_resuming_mid_file_writes_each_block_exactly_once(spark, tmp_path, ranges_of):
    payload = repr([make_turn("short", words=2), make_turn("gain")]).replace(
        ", ", ",\r\n"
    )
    calls = [
        make_transcript(7, None if n % 3 == 1 else payload, symbol=f"S{n // 2}")
        for n in range(12)
    ]
    source = write_records(tmp_path / "raw.csv", schemas.TRANSCRIPTS.names[::-1], calls)
    ranges_of(500)

    def run_job(**limits):
        target = Target.under(str(tmp_path), "out", records_per_file=2, **limits)
        return extract_blocks_from_csv(
            spark, source, target, make_assets(spark).lemmatizer
        )

    stopped = run_job(files_per_commit=6, max_commits=1)
    resumed = run_job()
    assert (
        0 < stopped.rows_added < 8 == stopped.rows_added + resumed.rows_added
        and resumed.csv_records == 12
    )
    expected = [(n, 1, f"S{n // 2}", 2024) for n in range(12) if n % 3 != 1]
    assert_same_rows(
        values(resumed.data, "record_no", "block_idx", "symbol", "year"), expected
    )
    write_records(tmp_path / "raw.csv", schemas.TRANSCRIPTS.names, calls[:3])
    with pytest.raises(UntrackedOutputError, match="written anew"):
        run_job()


def test_stream_accepts_files_with_different_column_order(spark, tmp_path):
    source = tmp_path / "in.csv"
    target = Target.under(str(tmp_path), "out")
    for index, columns in enumerate([schemas.BLOCK.names, schemas.BLOCK.names[::-1]]):
        write_records(
            source / f"[{index}].csv", columns, [make_block(symbol=f"{index}\r")]
        )
        run = run_stage(spark, str(source), schemas.BLOCK, target, lambda df: df)
    assert (run.rows_added, sorted(values(run.data, "symbol"))) == (
        1,
        [("0\r",), ("1\r",)],
    )


def test_import_stage_files_matches_hand_computed_metrics(spark, tmp_path):
    call = {"symbol": "AB\r", "company_name": "NA"}
    negative_analyst = {
        "speaker": BROKER,
        "speaker_role": "analyst",
        "finbert_sentiment": "negative",
    }
    blocks = [
        make_block(**call),
        make_block(**call),
        make_block(**call, **negative_analyst, sentiment_vader=-0.5, block_length=7),
    ]
    float_year_rows = [
        {**row, "year": "2024.0"} for row in [*blocks, make_block(symbol="ALONE")]
    ]
    write_records(
        tmp_path / "lexicon.csv/a", schemas.LEXICON_SCORED.names[::-1], float_year_rows
    )
    write_records(
        tmp_path / "labels.csv/a", schemas.CLASSIFIER_SCORED.names, blocks, "\n"
    )
    sources = [str(tmp_path / name) for name in ("lexicon.csv", "labels.csv")]
    result = import_stage_files(spark, *sources, str(tmp_path / "work"))
    # The join yields four rows for the duplicated block and one for the analyst block.
    metric_columns = [
        "symbol",
        "total_blocks",
        "avg_block_len",
        "vader_mean",
        *schemas.STORED_ROLE_GAPS,
    ]
    assert_same_rows(
        values(result.data, *metric_columns), [("AB\r", 5, 3.0, 0.3, 1.0, 2.0)]
    )
    assert list(result.rows_read.values()) == [4, 3, 5]
