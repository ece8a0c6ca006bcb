"""Tests for per-file null counts from Parquet footers, checked against the rows. Faulty files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from calltone import cli, schemas
from calltone.sources import null_counts
from calltone.sources.listings import list_table_files
from calltone.sources.null_counts import count_nulls, find_null_anomalies
from calltone.sources.parquet_footers import find_layouts
from calltone.sources.tables import InputError
from tests.builders import make_block, append_parquet_file, make_df, values
from tests.compare import assert_same_rows

COLUMNS = {
    "score": [None, 1.0, float("nan"), None, None],
    "score_note": ["", None, "x" * 10_000, "y", "z"],
    "turns": [None, [], [None], [{"speaker": None, "text": "a"}], None],
    "call": [{"year": None}, None, {"year": 1}, {"year": None}, {"year": 2}],
}
EXPECTED_NULL_COUNTS = {"score": 3, "score_note": 1, "turns": 2, "call": 1, "absent": 5}


def collect_with_file_names(df):
    return [(Path(file).name, *rest) for file, *rest in df.collect()]


def test_counts_are_exact_with_and_without_statistics(spark, tmp_path):
    partition_dir = tmp_path / "part=1"
    table = pa.table(COLUMNS)
    partition_dir.mkdir()
    pq.write_table(table, partition_dir / "noted", row_group_size=2)
    pq.write_table(
        table, partition_dir / "bare", row_group_size=2, write_statistics=False
    )
    pq.write_table(table[:0], partition_dir / "empty")
    expected = [
        (file, 5, *column)
        for file in ("noted", "bare")
        for column in EXPECTED_NULL_COUNTS.items()
    ]
    assert_same_rows(
        collect_with_file_names(
            count_nulls(spark, str(tmp_path), [*EXPECTED_NULL_COUNTS, "part"])
        ),
        expected,
    )


def test_spark_fallback_matches_arrow_null_counts(spark, tmp_path):
    pq.write_table(pa.table(COLUMNS), tmp_path / "a+b [1]")
    (layout,) = find_layouts(spark, list_table_files(spark, str(tmp_path))[0])
    counts_df = null_counts._count_nulls_with_spark(
        spark, layout, list(EXPECTED_NULL_COUNTS)
    )
    assert collect_with_file_names(counts_df) == [
        ("a+b [1]", 5, list(EXPECTED_NULL_COUNTS.values()))
    ]


def test_audit_reports_file_with_all_null_scores_using_only_footers(spark, tmp_path):
    for null_count in (1, 1, 30):
        rows = [make_block(sentiment_vader=None)] * null_count + [make_block()] * (
            30 - null_count
        )
        source = append_parquet_file(tmp_path / "blocks", schemas.LEXICON_SCORED, rows)
    for file in Path(source).iterdir():
        content = file.read_bytes()
        data_end = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(content[:4] + bytes(data_end - 4) + content[data_end:])
    report_path = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "audit-nulls",
                "--source",
                source,
                "--schema",
                "lexicon_scored",
                "--save",
                report_path,
            ]
        )
        == 0
    )
    expected = [("delivery-2.parquet", "sentiment_vader", 30, 30, 1 / 30)]
    assert_same_rows(collect_with_file_names(spark.read.parquet(report_path)), expected)


def test_anomalies_require_excess_null_rate_and_minimum_row_count(spark):
    nulls_by_column = {
        "sparse": (60, 70),
        "edge": (10, 35),
        "near": (10, 34),
        "void": (100, 100),
    }
    rows = [
        (file, 100, name, count)
        for name, counts in nulls_by_column.items()
        for file, count in zip("ab", counts)
    ]
    schema = "file string, row_count long, column_name string, null_count long"
    anomalies_df = find_null_anomalies(
        make_df(spark, schema, [*rows, ("c", 19, "tiny", 19), ("c", 20, "lone", 20)])
    )
    expected = [
        ("b", "edge", 0.1),
        ("a", "void", 1.0),
        ("b", "void", 1.0),
        ("c", "lone", None),
    ]
    assert_same_rows(
        values(anomalies_df, "file", "column_name", "usual_share"), expected
    )


@pytest.mark.parametrize(
    "name, problem", [("t", "torn is not a readable"), ("t.csv", "no footers")]
)
def test_rejects_file_without_footer(spark, tmp_path, name, problem):
    (tmp_path / name).mkdir()
    (tmp_path / name / "torn").write_bytes(b"PAR1 and then nothing")
    with pytest.raises(InputError, match=problem):
        count_nulls(spark, str(tmp_path / name), ["score"])
