"""Tests for range-partitioned call tables: partition pruning, file rewrites and failure recovery."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType

from calltone import schemas
from calltone.sources.filesystem import Location
from calltone.streaming import placements
from calltone.streaming.call_tables import CallTable
from tests.builders import CALL, make_df, values
from tests.compare import assert_same_rows

COUNTS_SCHEMA = schemas.struct(schemas.CALL, count=LongType())


def counts(spark, *calls):
    """Build a DataFrame with a count of 1 for each (symbol, day of January) pair."""
    rows = [
        {**CALL, "symbol": symbol, "date": datetime(2025, 1, day), "count": 1}
        for symbol, day in calls
    ]
    return make_df(spark, COUNTS_SCHEMA, rows)


def upsert_counts(table, updates, commit):
    def merge_counts(existing):
        return (
            existing.union(updates)
            .groupBy(*schemas.CALL_FIELDS)
            .agg(F.sum("count").alias("count"))
        )

    table.update(updates, COUNTS_SCHEMA, merge_counts, commit)


def read_data_files(table_dir):
    return {
        path: path.read_bytes()
        for path in Path(table_dir).glob("fiscal_period=*/*/*.parquet")
    }


def test_insert_rewrites_no_files_and_update_rewrites_only_its_range(spark, tmp_path):
    table = CallTable(spark, str(tmp_path / "calls"), range_calls=200)
    upsert_counts(
        table, counts(spark, *[(f"S{n}", 1 + n % 28) for n in range(0, 2000, 2)]), 0
    )
    first_snapshot = read_data_files(tmp_path / "calls")
    upsert_counts(
        table, counts(spark, *[(f"S{n}", 1 + n % 28) for n in range(1, 2000, 2)]), 1
    )
    second_snapshot = read_data_files(tmp_path / "calls")
    assert len(first_snapshot) >= 5 and first_snapshot.items() < second_snapshot.items()
    upsert_counts(table, counts(spark, ("S30", 3)), 2)
    assert (
        len(second_snapshot.items() - read_data_files(tmp_path / "calls").items()) == 1
    )
    assert table.rows_added < 2000 + 300
    assert dict(table.read().groupBy("count").agg(count("*")).collect()) == {
        1: 1999,
        2: 1,
    }


def test_prunes_ranges_by_period_day_and_symbol(spark, tmp_path):
    table = CallTable(spark, str(tmp_path / "calls"))
    unrelated_batches = [
        counts(spark, ("A", 15), ("Z", 15)).withColumn("year", lit(2023)),
        counts(spark, ("A", 11), ("Z", 19)),
        counts(spark, ("A", 1), ("L", 28)),
    ]
    for commit, batch_df in enumerate(unrelated_batches):
        upsert_counts(table, batch_df, commit)
    # Corrupt the existing files so that any attempt to read them fails.
    for path in (tmp_path / "calls").rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    for commit in (3, 4):
        upsert_counts(table, counts(spark, ("M", 10), ("M", 20)), commit)
    assert (
        values(table.scan_written(4, COUNTS_SCHEMA), "symbol", "count")
        == [("M", 2)] * 2
    )


def test_prunes_ranges_that_span_but_do_not_contain_call(spark, tmp_path):
    table = CallTable(spark, str(tmp_path / "calls"))
    for commit in (0, 1):
        upsert_counts(
            table, counts(spark, (f"A{commit}", 1), (f"Z{commit}", 28)), commit
        )
    # Corrupt the existing data files so that any attempt to read them fails.
    for path in read_data_files(tmp_path / "calls"):
        path.write_bytes(b"unreadable")
    for commit in (2, 3):
        upsert_counts(table, counts(spark, ("M", 10)), commit)
    assert values(
        table.scan_near(counts(spark, ("M", 10)), COUNTS_SCHEMA), "symbol", "count"
    ) == [("M", 2)]


def test_call_with_null_key_is_found_but_never_replaced(spark, tmp_path):
    table = CallTable(spark, str(tmp_path / "calls"))
    null_name_df, null_symbol_df = (
        make_df(
            spark,
            COUNTS_SCHEMA,
            [{**CALL, "symbol": symbol, "company_name": name, "count": 1}],
        )
        for symbol, name in (("", None), (None, ""))
    )
    for commit, batch_df in enumerate([null_name_df, null_symbol_df, null_name_df]):
        table.replace(batch_df, batch_df, commit)
    assert table.read().count() == 3
    assert (
        values(table.scan_near(null_name_df, COUNTS_SCHEMA), "symbol", "company_name")
        == [("", None)] * 2
    )


def test_call_first_seen_without_rows_is_assigned_to_one_range(spark, tmp_path):
    table = CallTable(spark, str(tmp_path / "calls"))
    late_df = counts(spark, ("M", 10))
    prior_year_df = late_df.withColumn("year", lit(2023))
    table.replace(late_df.union(prior_year_df), prior_year_df, 0)
    for commit in (1, 2):
        upsert_counts(table, late_df.union(prior_year_df), commit)
    assert_same_rows(values(table.read(), "year", "count"), [(2023, 3), (2024, 2)])


def test_companion_table_stays_co_partitioned_across_restarts(spark, tmp_path):
    def open_tables():
        table = CallTable(spark, str(tmp_path / "calls"), range_calls=2)
        return table, table.companion(str(tmp_path / "repeated"))

    for commit, symbols in enumerate(["ABCD", "BDEF", "ABG"]):
        updates = counts(spark, *[(symbol, 1) for symbol in symbols])
        upsert_counts(open_tables()[0], updates, commit)
        table, companion = open_tables()
        current_df = table.scan_written(commit, COUNTS_SCHEMA).join(
            updates, "symbol", "semi"
        )
        companion.replace(updates, current_df.filter("count > 1"), commit)
    assert_same_rows(
        values(companion.read(), "symbol", "count"), [("A", 2), ("B", 3), ("D", 2)]
    )
    companion_df, calls_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("repeated", "calls")
    )
    assert set(values(companion_df, "symbol", "call_range")) < set(
        values(calls_df, "symbol", "call_range")
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_random_replacements_match_reference_dict(
    spark, tmp_path, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(placements, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = CallTable(spark, str(tmp_path / "my calls"), range_calls=3)
    rng, expected = random.Random(2), {}
    symbols = ["", "a/b=c", "é" * 40 + "x", "é" * 40 + "y", "_ %*", "Z"]
    calls = [
        {**CALL, "symbol": symbol, "year": year}
        for symbol in symbols
        for year in (-1, 2024)
    ]
    for commit, batch_size in enumerate([0, 6, 9, 0, 12]):
        indices = rng.sample(range(len(calls)), batch_size)
        expected |= {
            n: [{**calls[n], "count": commit}] * rng.randrange(3) for n in indices
        }
        batch_df = make_df(
            spark, COUNTS_SCHEMA, [row for n in indices for row in expected[n]]
        )
        table.replace(
            make_df(spark, schemas.CALL, [calls[n] for n in indices]), batch_df, commit
        )
        expected_rows = [
            tuple(row.values()) for call_rows in expected.values() for row in call_rows
        ]
        assert_same_rows(table.read().collect(), expected_rows)


@pytest.mark.parametrize(
    "owner, step, survived",
    [
        (DataFrameWriter, "save", 0),
        (DataFrameWriter, "save", 1),
        (Location, "write_text", 0),
        (Location, "move_to", 1),
        (DataFrameWriter, "parquet", 0),
        (Location, "touch", 0),
    ],
)
def test_update_applies_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, owner, step, survived
):
    table = CallTable(spark, str(tmp_path / "calls"))
    updates = counts(spark, ("OLD", 1), ("NEW", 2))
    upsert_counts(table, counts(spark, ("OLD", 1), ("CALM", 1)), 0)
    original_method = getattr(owner, step)
    invocations = []

    def inject_failure(*args, **kwargs):
        invocations.append(step)
        if len(invocations) > survived:
            raise InterruptedError("stopped for the test")
        original_method(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, inject_failure)
        upsert_counts(table, updates, 1)
    for _ in range(2):
        upsert_counts(table, updates, 1)
    assert_same_rows(
        values(table.read(), "symbol", "count"), [("OLD", 2), ("NEW", 1), ("CALM", 1)]
    )
