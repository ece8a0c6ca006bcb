"""Decode serialised transcript payloads whose structure and syntax vary between rows.

Payloads are stored as Variant values to preserve each field's type. A fixed schema would drop an
entire call because of one malformed element, and would coerce the number 5 to the string '5'.
"""

import ast
import json
import math
import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    octet_length,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from calltone.batches import apply_in_slices, limit_arrow_batches
from calltone.functions.values import compute_once
from calltone.vocabulary import CONTAINER_KEYS, UNKNOWN_SPEAKER

_LIST_PATHS = {"list": "$", **{key: f"$.{key}" for key in CONTAINER_KEYS}}
_ELEMENTS_SCHEMA = (
    "array<struct<speaker:variant,name:variant,text:variant,content:variant>>"
)
_JSON_CONSTANT = r"[\[:,]\s*+(?:null|true|false)\s*+[,\]}]"
_PARSERS = {"json": json.loads, "python": ast.literal_eval}
_PARSER_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)
# Well below the size limits of Spark's JSON parser and Variant type.
_LARGE_JSON_THRESHOLD = 4_000_000
_TURNS_TYPE = pa.list_(pa.struct({"speaker": pa.string(), "text": pa.string()}))
_NORMALIZED_PAYLOAD_TYPE = pa.struct(
    {
        "encoding": pa.string(),
        "json": pa.string(),
        "container": pa.string(),
        "turns": _TURNS_TYPE,
    }
)


def decode_payloads(
    transcripts: DataFrame, content_col: str = "structured_content"
) -> DataFrame:
    """Add ``payload`` (Variant, null if unavailable) and its ``encoding``.

    The encoding is 'json', 'python' (a Python literal), 'missing' or 'unreadable'. Spark natively
    parses JSON and literals that differ from JSON only in quoting. Only the remaining payloads are
    sent to a Python UDF for conversion to JSON. The UDF also parses payloads too large for a
    Variant; for these, ``oversized`` holds the ``json``, ``container`` and resolved ``turns``.
    """
    limit_arrow_batches(transcripts.sparkSession)
    text = col(content_col)
    needs_fallback = isnull("_json") & isnull("_literal")
    encoding = (
        when(text.isNull() | (text == ""), "missing")
        .when(isnull("payload") & isnull("oversized"), "unreadable")
        .when(isnotnull("_json"), "json")
        .when(isnotnull("_literal"), "python")
        .otherwise(col("_rewritten.encoding"))
    )
    normalize_udf = arrow_udf(_rewrite_batch, from_arrow_type(_NORMALIZED_PAYLOAD_TYPE))
    is_oversized = isnull("payload") & (
        octet_length("_rewritten.json") > _LARGE_JSON_THRESHOLD
    )
    return (
        transcripts.withColumn("_json", _parse_complete_json(text, single_quotes=False))
        .withColumn("_literal", when(isnull("_json"), _parse_plain_literal(text)))
        .withColumn("_rewritten", normalize_udf(when(needs_fallback, text)))
        .withColumn(
            "payload", coalesce("_json", "_literal", try_parse_json("_rewritten.json"))
        )
        .withColumn("oversized", when(is_oversized, col("_rewritten")))
        .withColumn("encoding", encoding)
        .drop("_json", "_literal", "_rewritten")
    )


def extract_turn_list(payload: Column) -> Column:
    """Return the payload's list of turns, or null if absent. Non-object elements become null."""
    arrays = [
        try_variant_get(payload, path, _ELEMENTS_SCHEMA)
        for path in _LIST_PATHS.values()
    ]
    return coalesce(*arrays)


def container_name() -> Column:
    """Return the key holding a decoded payload's turns, 'list' for a top-level list, or null."""
    names = [
        when(try_variant_get("payload", path, "array<variant>").isNotNull(), name)
        for name, path in _LIST_PATHS.items()
    ]
    return coalesce(*names, "oversized.container")


def is_string(value: Column) -> Column:
    """Check whether a Variant value is a string."""
    return schema_of_variant(value) == "STRING"


def null_if_falsy(value: Column) -> Column:
    """Return the Variant value, or null if it is null, false, zero, '', [] or {}."""
    value_str = value.try_cast("string")
    is_falsy = when(is_string(value), value_str == "").otherwise(
        value_str.rlike(r"\A(?:false|-?0(?:\.0+)?|\[\]|\{\})\z")
    )
    return when(~is_falsy, value)


def _parse_complete_json(text: Column, single_quotes: bool) -> Column:
    """Parse the text as a Variant, returning null unless the entire text is one JSON value."""
    # Spark's parser stops after the first value and would accept '[...] junk'. To reject trailing
    # content, wrap the text in an array and require its hash as a sentinel in the second position.
    sentinel = xxhash64(text).cast("string")
    options = {"allowSingleQuotes": single_quotes, "allowNonNumericNumbers": False}
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = from_json(wrapped, "array<variant>", options)

    def unwrap_if_valid(values: Column) -> Column:
        return when(get(values, 1).try_cast("string") == sentinel, get(values, 0))

    return compute_once(parsed, unwrap_if_valid)


def _parse_plain_literal(text: Column) -> Column:
    """Parse a Python literal as JSON if the result is sure to match Python's, else return null."""
    is_bracketed = left(text, lit(1)).isin("[", "{") & (
        text.endswith("]") | text.endswith("}")
    )
    has_json_keyword = (
        text.contains("null") | text.contains("true") | text.contains("false")
    )
    is_json_only = text.contains("\\/") | (
        has_json_keyword & text.rlike(_JSON_CONSTANT)
    )
    return when(
        is_bracketed & ~is_json_only, _parse_complete_json(text, single_quotes=True)
    )


def _rewrite_batch(texts: pa.Array) -> pa.Array:
    return apply_in_slices(_normalize_payload_batch, texts)


def _normalize_payload_batch(texts: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        normalized = [_normalize_payload(text) for text in texts.to_pylist()]
    return pa.array(normalized, _NORMALIZED_PAYLOAD_TYPE)


def _normalize_payload(text: str | None) -> dict:
    """Return the name of the first parser that accepts the text, and the value as strict JSON."""
    for encoding, parse in _PARSERS.items() if text else ():
        try:
            value = _to_json_safe(parse(text))
            json_str = json.dumps(value)
        except _PARSER_ERRORS:
            continue
        fields = (
            _extract_payload_fields(value)
            if len(json_str) > _LARGE_JSON_THRESHOLD
            else {}
        )
        return {"encoding": encoding, "json": json_str, **fields}
    return {}


def _extract_payload_fields(value: object) -> dict:
    def resolve_turn(turn: dict) -> dict:
        speaker = turn.get("speaker") or turn.get("name") or UNKNOWN_SPEAKER
        text = turn.get("text") or turn.get("content")
        name = (
            speaker
            if isinstance(speaker, str)
            else json.dumps(speaker, separators=(",", ":"))
        )
        text_bytes = text.encode(errors="replace") if isinstance(text, str) else None
        return {"speaker": name.encode(errors="replace"), "text": text_bytes}

    containers = (
        {key: value.get(key) for key in CONTAINER_KEYS}
        if isinstance(value, dict)
        else {}
    )
    for container, elements in {"list": value, **containers}.items():
        if isinstance(elements, list):
            turns = [
                resolve_turn(turn) if isinstance(turn, dict) else None
                for turn in elements
            ]
            return {"container": container, "turns": turns}
    return {}


def _to_json_safe(value: object) -> object:
    """Wrap non-JSON values so that tuples are not mistaken for lists, or bytes for strings."""
    match value:
        case str() | int() | None:
            return value
        case float() if math.isfinite(value):
            return value
        case list():
            return [_to_json_safe(item) for item in value]
        case dict() if fields := {
            k: _to_json_safe(v) for k, v in value.items() if isinstance(k, str)
        }:
            return fields
        case _:
            return {"literal": repr(value)} if value else {}
