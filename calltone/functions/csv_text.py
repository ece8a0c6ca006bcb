"""Expressions that parse CSV text stored in a column and cast its fields to typed values.

Spark's ``from_csv`` parses a single record with a fixed column order. Each source file has many
records and its own column order, and field count mismatches must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

from calltone.functions.text import SPACE

# A quote is special only at the start of a field. The quantifiers are possessive, which keeps
# matching linear in the length of the text and avoids stack overflows.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_QUOTED_PARTS = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"\A([+-]?[0-9]+)\z"
_DECIMAL = rf"(?U)\A{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
_TIMESTAMP = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def csv_records(content: Column) -> Column:
    """Split file content into raw records. Empty lines are skipped; quoted line breaks are kept."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, unquote)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, or return null if it does not match that type's format.

    A plain cast is too lenient: it accepts '1d' and 'NaN' as numbers and '2024' as a timestamp.
    """
    type_patterns = (
        (IntegralType, _INTEGER),
        (DoubleType, _DECIMAL),
        (TimestampNTZType, _TIMESTAMP),
    )
    for type_class, pattern in type_patterns:
        if isinstance(data_type, type_class):
            return regexp_extract(field, pattern, 1).try_cast(data_type)
    return field.try_cast(data_type)
