"""Tests for JSON and CSV tables with inconsistent file schemas, using synthetic records and errors."""

import json
from pathlib import Path

import pytest

from calltone import schemas
from calltone.jobs.exports import export_metrics
from calltone.sources.audit import audit_files
from calltone.sources.tables import InputError, read_table
from calltone.streaming.runner import Target
from calltone.streaming.stages import run_stage
from tests.builders import make_block, make_df, values
from tests.compare import assert_same_rows


def record(*omitted_fields: str, **overrides: object) -> str:
    fields = {
        name: value
        for name, value in make_block(**overrides).items()
        if name not in omitted_fields
    }
    return json.dumps(fields, default=str)


def write(directory: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(body.encode())
    return str(directory)


def collect_audit_findings(spark, source):
    findings = audit_files(
        spark, source, make_df(spark, "a int, b string", []).schema
    ).collect()
    return [(Path(row.first_file).name, *row[1:]) for row in findings]


@pytest.mark.parametrize(
    "body, problem",
    [
        (record("sentiment_vader"), "lacks .*: sentiment_vader"),
        (f"{record()}\n{record()[:-9]}", "is not a readable"),
    ],
)
def test_invalid_json_file_is_reported_before_any_write(spark, tmp_path, body, problem):
    source = write(
        tmp_path / "my blocks.jsonl", {"a": record(), "b [1]": body, "c": record()}
    )
    with pytest.raises(InputError, match=rf"my blocks.jsonl/b \[1\] {problem}"):
        export_metrics(spark, source, str(tmp_path / "calls.csv"), "call_metrics")
    assert [path.name for path in tmp_path.iterdir()] == ["my blocks.jsonl"]


def test_required_field_may_be_null_sparse_or_a_partition_column(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    files = {
        "year=2023/sparse": "\n".join(
            [record("year", "speaker")] * 9 + [record("year", speaker=None)]
        ),
        "year=2024/listed": f"[{record('year', 'speaker')}, {record('year', speaker='Al', note='late')}]",
        "year=2024/blank": " \n",
    }
    df = read_table(spark, write(tmp_path / "blocks.json", files), schemas.SCORED_BLOCK)
    expected = [(2023, None, None)] * 10 + [(2024, None, None), (2024, "Al", "late")]
    assert_same_rows(values(df, "year", "speaker", "note"), expected)


def test_json_stream_validates_only_new_files(spark, tmp_path):
    def run_job(files):
        source = write(tmp_path / "in put.jsonl", files)
        target = Target.under(str(tmp_path), "out")
        return run_stage(spark, source, schemas.SCORED_BLOCK, target, lambda df: df)

    run_job({"0": record(sentiment_vader=1)})
    run = run_job({"0": "must not be opened again", "[1]": record(note="late")})
    assert_same_rows(
        values(run.data, "sentiment_vader", "note"), [(1.0, None), (0.5, "late")]
    )
    assert run_job({}).rows_added == 0
    with pytest.raises(InputError, match="/2 lacks .*: speaker"):
        run_job({"2": record("speaker")})


def test_audit_lists_each_json_file_layout(spark, tmp_path):
    files = {
        "0": '{"a": 1}\n\n{"b": ""}',
        "1": '{"b":1,"a":2}',
        "2": '{"a": 1, "c": 2}',
        "3": "7",
        "4": "",
    }
    assert collect_audit_findings(spark, write(tmp_path / "in.jsonl", files)) == [
        ("0", 2, 3, True, "", "", ""),
        ("2", 1, 1, True, "b", "", "c"),
        ("3", 1, 0, False, "a,b", "", ""),
    ]


def test_audit_lists_each_csv_file_layout(spark, tmp_path):
    files = {
        "0": 'a,b\n1,"x\ny"\n2,z',
        "1": "a,b\r\n3,z\r\n",
        "2": "c,a\n1,2",
        "3": 'a,b\n1,"open',
        "4": "",
    }
    assert collect_audit_findings(spark, write(tmp_path / "in.csv", files)) == [
        ("0", 2, 3, True, "", "", ""),
        ("2", 1, 1, True, "b", "", "c"),
        ("3", 1, 0, False, "a,b", "", ""),
    ]
