"""Queries that run individual steps from payloads to blocks, for tracing how a turn is processed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    size,
    to_json,
)

from calltone.functions import text
from calltone.operators import cleaning, payloads, turns
from calltone.plans import inputs
from calltone.sources.archive import load

_TURN_KEYS = ("transcript_id", "block_idx")


def decode_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Convert each serialised payload from its source format to strict JSON, or null if unparseable."""
    decoded = payloads.decode_payloads(
        inputs.load_text_table(spark, archive, "transcripts")
    )
    payload_json = coalesce(to_json("payload"), "oversized.json")
    return decoded.select("transcript_id", "encoding", payload_json.alias("payload"))


def unwrap_turns(spark: SparkSession, archive: str) -> DataFrame:
    """Return the container name and object count for each payload that has a list of turns."""
    decoded = payloads.decode_payloads(
        inputs.load_text_table(spark, archive, "transcripts")
    )
    container = payloads.container_name().alias("container")
    object_count = array_size(array_compact(turns.decoded_turns())).alias("objects")
    return decoded.select("transcript_id", container, object_count).filter(
        isnotnull("container")
    )


def explode_turns(spark: SparkSession, archive: str) -> DataFrame:
    """Explode serialised transcripts into one row per turn object, including blank turns."""
    return turns.explode_turns(inputs.load_text_table(spark, archive, "transcripts"))


def resolve_turn_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve the speaker and text of each feed turn, using fallback fields where needed."""
    exploded = turns.explode_turns(load(spark, archive, "transcript_feed"))
    return exploded.select(*_TURN_KEYS, "speaker", "text")


def drop_blank_turns(spark: SparkSession, archive: str) -> DataFrame:
    """Return the feed turns with non-blank text."""
    return turns.extract_turns(load(spark, archive, "transcript_feed"))


def strip_boilerplate(spark: SparkSession, archive: str) -> DataFrame:
    """Lowercase each feed turn and remove legal boilerplate."""
    return _select_turn_column(
        spark, archive, text.strip_boilerplate(lower("text")).alias("text")
    )


def keep_letters(spark: SparkSession, archive: str) -> DataFrame:
    """Lowercase each feed turn and keep only a-z and whitespace."""
    return _select_turn_column(
        spark, archive, text.keep_letters(lower("text")).alias("text")
    )


def tokenize(spark: SparkSession, archive: str) -> DataFrame:
    """Split each feed turn into lowercase alphabetic tokens."""
    return _select_turn_column(
        spark, archive, text.tokenize(lower("text")).alias("tokens")
    )


def remove_stop_words(spark: SparkSession, archive: str) -> DataFrame:
    """Clean each feed turn, removing stop words without lemmatizing."""
    word_forms = load(spark, archive, "word_forms").withColumn("lemma", col("token"))
    return _cleaned(spark, archive, word_forms)


def lemmatize(spark: SparkSession, archive: str) -> DataFrame:
    """Clean and lemmatize each feed turn without removing stop words."""
    word_forms = load(spark, archive, "word_forms").withColumn("is_stop", lit(False))
    return _cleaned(spark, archive, word_forms)


def filter_short_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Return the feed turns that meet the minimum block length after cleaning."""
    return cleaning.drop_short_turns(
        _cleaned(spark, archive, load(spark, archive, "word_forms"))
    )


def block_length(spark: SparkSession, archive: str) -> DataFrame:
    """Return each block's stored length and actual word count."""
    word_count = size(text.split_lowercase_words(col("clean_text"))).alias("words")
    return load(spark, archive, "clean_blocks").select(
        "row_id", "block_length", word_count
    )


def _select_turn_column(spark: SparkSession, archive: str, result: Column) -> DataFrame:
    return inputs.load_feed_turns(spark, archive).select(*_TURN_KEYS, result)


def _cleaned(spark: SparkSession, archive: str, word_forms: DataFrame) -> DataFrame:
    lemmatizer = cleaning.TableLemmatizer(word_forms)
    cleaned = cleaning.clean_turns(inputs.load_feed_turns(spark, archive), lemmatizer)
    return cleaned.select(*_TURN_KEYS, "clean_text", "block_length")
