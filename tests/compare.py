"""Helpers that compare results as multisets of rows, with a tolerance for floats."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from calltone.sources.archive import TABLES, table_path

TOLERANCE = 1e-8


def run_sql(statement: str, archive: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(archive, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, statement: str, archive: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(statement, archive)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} differs from {expected_field}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_table(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} differs from {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so floating-point error cannot reorder distinct keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(
            mine, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return mine == theirs
