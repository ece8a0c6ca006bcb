"""Tests for importing scored CSV deliveries. The files are synthetic and deliberately malformed."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from calltone import schemas
from calltone.functions.csv_text import csv_fields, csv_records
from calltone.jobs.landing import import_scored_csv, validate_scored_files
from calltone.operators import csv_deliveries
from calltone.sources.tables import InputError
from tests.builders import make_block, append_parquet_file, make_df, values
from tests.compare import assert_same_rows

COLUMNS = schemas.SCORED_BLOCK.names


def to_csv(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def make_csv_body(blocks, columns=COLUMNS):
    return to_csv([columns, *[[row.get(name) for name in columns] for row in blocks]])


def files(bodies):
    return [
        (file_id, f"file{file_id}.csv", body) for file_id, body in enumerate(bodies)
    ]


def parse_blocks_as_csv(spark, blocks):
    files_df = make_df(spark, schemas.SCORED_CSV_FILES, files([make_csv_body(blocks)]))
    return csv_deliveries.read_records(files_df)


@pytest.fixture
def mixed_delivery(tmp_path):
    bodies = [
        make_csv_body(
            [make_block(speaker='NA, "x"\r\n y', clean_text=None)],
            ["note", *reversed(COLUMNS)],
        ),
        make_csv_body([make_block(sentiment_vader="n/a"), make_block(year="FY23")])
        + "\n\ntoo,short\n",
        make_csv_body([]),
        make_csv_body(
            [make_block()],
            [name.replace("speaker_role", "Speaker_Role") for name in COLUMNS[1:]],
        ),
        "",
        None,
    ]
    return append_parquet_file(
        tmp_path / "files", schemas.SCORED_CSV_FILES, files(bodies)
    )


def test_fields_with_special_characters_round_trip(spark):
    fragments = ["", " ", "a", '"', ",", "\n", "\r\n", "\\", "$1"]
    records = [
        ["".join(parts), "".join(reversed(parts))]
        for parts in product(fragments, repeat=3)
    ]
    records.append(['say "yes", ' * 50_000, ""])
    parsed = transform(csv_records(col("body")), csv_fields)
    assert (
        make_df(spark, "body string", [(to_csv(records),)]).select(parsed).first()[0]
        == records
    )


def test_malformed_quoting_matches_stdlib_csv_reader(spark):
    bodies = list(map("".join, product(["a", ",", '"', '""', "\n", "\r\n"], repeat=5)))
    parsed = transform(csv_records(col("body")), csv_fields)
    for body, records in (
        make_df(spark, "body string", zip(bodies)).select("body", parsed).collect()
    ):
        assert records == list(
            filter(None, csv.reader(io.StringIO(body, newline="")))
        ), body


def test_non_decimal_scores_default_to_zero(spark):
    scores = {"+.25": 0.25, "1e-3": 0.001, " 0.5 ": 0.5, "-1.": -1.0}
    scores |= dict.fromkeys(["", "NaN", "inf", "1d", "0,73", "73%", ".", "0x1p2"], 0.0)
    records = parse_blocks_as_csv(
        spark, [make_block(sentiment_vader=text) for text in scores]
    )
    accepted = csv_deliveries.get_accepted_blocks(records)
    assert values(accepted, "sentiment_vader") == [
        (score,) for score in scores.values()
    ]


def test_rejects_records_with_invalid_integers_or_dates(spark):
    invalid_fields = [
        ("year", "2024.0"),
        ("quarter", " 4"),
        ("block_length", "99999999999"),
        ("date", "2023-02-30 09:00:00"),
        ("date", "2023-02-03"),
        ("date", "2023-02-03 24:00:00"),
    ]
    blocks = [make_block(**{name: text}) for name, text in invalid_fields] + [
        make_block(year=None, date=None)
    ]
    expected = [(f"invalid_{name}",) for name, _ in invalid_fields] + [(None,)]
    assert values(parse_blocks_as_csv(spark, blocks), "reason") == expected


def test_import_quarantines_invalid_files_and_records(spark, tmp_path, mixed_delivery):
    result = import_scored_csv(
        spark, mixed_delivery, str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    assert_same_rows(
        values(
            result.blocks.data, "file_id", "speaker", "clean_text", "sentiment_vader"
        ),
        [
            (0, 'NA, "x"\r\n y', "", 0.5),
            (1, make_block()["speaker"], "revenue gain", 0.0),
        ],
    )
    assert_same_rows(
        values(result.quarantine.data, "file_id", "record_number", "reason"),
        [
            (1, 2, "invalid_year"),
            (1, 3, "field_count"),
            (3, None, "missing_columns"),
            (4, None, "empty"),
            (5, None, "empty"),
        ],
    )


def test_validation_reports_counts_per_file(spark, mixed_delivery):
    report = validate_scored_files(spark, mixed_delivery).drop("file_name")
    assert_same_rows(
        report.collect(),
        [
            (0, "ok", "", 1, 0, 0),
            (1, "ok", "", 3, 2, 1),
            (2, "ok", "", 0, 0, 0),
            (3, "missing_columns", "symbol,speaker_role", None, None, None),
            (4, "empty", ",".join(COLUMNS), None, None, None),
            (5, "empty", ",".join(COLUMNS), None, None, None),
        ],
    )


def test_strict_validation_error_includes_file_and_missing_columns(
    spark, mixed_delivery
):
    with pytest.raises(InputError, match="file3.csv.*symbol,speaker_role"):
        validate_scored_files(spark, mixed_delivery, strict=True)
