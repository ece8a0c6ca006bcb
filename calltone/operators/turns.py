"""Extract speaker turns from transcripts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from calltone.functions.text import has_min_words
from calltone.operators import payloads
from calltone.schemas import CALL_FIELDS
from calltone.sources.checks import require_columns
from calltone.vocabulary import UNKNOWN_SPEAKER

CONTENT_COLUMN = "structured_content"


def extract_turns(transcripts: DataFrame) -> DataFrame:
    """Return one row per turn with non-blank text, from nested or serialised transcripts.

    The output has ``transcript_id`` (if in the input), the zero-based list index ``block_idx``, the
    call fields, ``speaker`` and the unmodified ``text``. Unparseable payloads produce no rows.
    """
    return explode_turns(transcripts).filter(has_min_words(col("text")))


def explode_turns(transcripts: DataFrame) -> DataFrame:
    """Return one row per turn object with speaker and text resolved. Text may be blank or null."""
    require_columns(
        transcripts.columns, [*CALL_FIELDS, CONTENT_COLUMN], "The transcript table"
    )
    content_type = transcripts.schema[CONTENT_COLUMN].dataType
    if isinstance(content_type, ArrayType):
        turns = transform(
            CONTENT_COLUMN, lambda turn: _resolve_nested(turn, content_type.elementType)
        )
    else:
        transcripts = payloads.decode_payloads(transcripts, CONTENT_COLUMN)
        turns = decoded_turns()
    id_cols = ["transcript_id"] if "transcript_id" in transcripts.columns else []
    exploded_df = transcripts.select(
        *id_cols, *CALL_FIELDS, posexplode(turns).alias("block_idx", "turn")
    )
    valid_df = exploded_df.filter(isnotnull("turn"))
    return valid_df.select(
        *id_cols, "block_idx", *CALL_FIELDS, "turn.speaker", "turn.text"
    )


def nest_turns(transcripts: DataFrame) -> DataFrame:
    """Convert serialised transcripts to nested ones that give the same ``extract_turns`` output."""
    decoded_df = payloads.decode_payloads(transcripts, CONTENT_COLUMN)
    return decoded_df.withColumn(CONTENT_COLUMN, decoded_turns()).select(
        *transcripts.columns
    )


def audit_payloads(transcripts: DataFrame) -> DataFrame:
    """Report each serialised payload's encoding, container, and element and non-blank turn counts."""
    non_blank_turns = F.filter("_turns", lambda turn: has_min_words(turn["text"]))
    return (
        payloads.decode_payloads(transcripts, CONTENT_COLUMN)
        .withColumn("_turns", decoded_turns())
        .select(
            "transcript_id",
            "encoding",
            payloads.container_name().alias("container"),
            coalesce(array_size("_turns"), lit(0)).alias("elements"),
            coalesce(array_size(non_blank_turns), lit(0)).alias("turns"),
        )
    )


def decoded_turns() -> Column:
    """Return a decoded payload's turns as (speaker, text) structs; non-object elements are null."""
    resolved = transform(payloads.extract_turn_list(col("payload")), _resolve_decoded)
    return coalesce("oversized.turns", resolved)


def _resolve_nested(turn: Column, schema: StructType) -> Column:
    def first_non_empty(*names: str) -> Column:
        values = [turn[name] for name in names if name in schema.names]
        non_empty = [when(value != "", value) for value in values]
        return coalesce(*non_empty, lit(None).cast("string"))

    return _build_turn_struct(
        turn, first_non_empty("speaker", "name"), first_non_empty("text", "content")
    )


def _resolve_decoded(turn: Column) -> Column:
    def first_truthy(*names: str) -> Column:
        return coalesce(*[payloads.null_if_falsy(turn[name]) for name in names])

    text = first_truthy("text", "content")
    return _build_turn_struct(
        turn,
        first_truthy("speaker", "name").try_cast("string"),
        when(payloads.is_string(text), text.try_cast("string")),
    )


def _build_turn_struct(element: Column, speaker: Column, text: Column) -> Column:
    speaker_name = coalesce(speaker, lit(UNKNOWN_SPEAKER))
    return when(
        element.isNotNull(), struct(speaker_name.alias("speaker"), text.alias("text"))
    )
