"""Key expressions for calls, fiscal periods and blocks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, translate

from calltone.schemas import CALL_FIELDS


def is_complete_call() -> Column:
    """Return whether all five call fields are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in CALL_FIELDS))


def fiscal_period() -> Column:
    """Return a sequential fiscal quarter index, in which consecutive quarters differ by one."""
    return col("year").cast("long") * 4 + col("quarter") - 1


def call_key() -> Column:
    """A readable trace id such as 'ACME-20250114-2024Q4': symbol, call day, fiscal period."""
    # Formatting the timestamp directly would apply the session time zone.
    call_date = translate(col("date").cast("date").cast("string"), "-", "")
    return concat_ws("-", "symbol", call_date, concat_ws("Q", "year", "quarter"))


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of scalar columns; null and '' hash differently.

    Using it as a join or grouping key treats nulls as equal and keeps long texts out of shuffles.
    """
    # Prefix each value with its length (-1 for null) so the concatenation is unambiguous.
    values = [f"string(`{name}`)" for name in columns]
    parts = ", ".join(
        f"string(coalesce(octet_length({value}), -1)), {value}" for value in values
    )
    return expr(f"unhex(sha2(concat_ws(':', {parts}), 256))")
