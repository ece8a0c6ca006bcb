"""Queries that transform raw transcripts into cleaned speaker blocks."""

from pyspark.sql import DataFrame, SparkSession

from calltone.jobs import landing
from calltone.operators import cleaning, turns
from calltone.operators.stage_sizes import compute_stage_sizes
from calltone.plans import inputs
from calltone.sources.archive import load, table_path
from calltone.sources.scratch import create_scratch_folder
from calltone.streaming.runner import Target
from calltone.streaming.stages import extract_blocks
from calltone.vocabulary import DETERMINERS

_CLEANED_COLUMNS = ("transcript_id", "block_idx", "clean_text", "block_length")


def ingest_transcripts(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the feed's train split into the raw table, preserving its nested schema."""
    output_path = f"{create_scratch_folder(spark, 'ingest')}/raw"
    return landing.ingest_transcripts(
        spark, table_path(archive, "transcript_feed"), output_path
    ).data


def land_transcripts_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Export raw transcripts to CSV files and read them back."""
    output_path = f"{create_scratch_folder(spark, 'exchange')}/transcripts.csv"
    return landing.export_transcripts_csv(
        spark, table_path(archive, "transcripts"), output_path
    ).data


def extract_turns(spark: SparkSession, archive: str) -> DataFrame:
    """Extract one row per non-blank turn from the serialised transcripts, keeping the raw text."""
    return turns.extract_turns(inputs.load_text_table(spark, archive, "transcripts"))


def payload_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the decoding method and turn count for each payload."""
    return turns.audit_payloads(inputs.load_text_table(spark, archive, "transcripts"))


def clean_turn_text(spark: SparkSession, archive: str) -> DataFrame:
    """Lemmatize each feed turn, removing boilerplate, stop words and short tokens."""
    feed_turns = inputs.load_feed_turns(spark, archive)
    return cleaning.clean_turns(feed_turns, inputs.lemmatizer(spark, archive)).select(
        *_CLEANED_COLUMNS
    )


def lemmatize_by_determiner(spark: SparkSession, archive: str) -> DataFrame:
    """Lemmatize each feed turn, preserving participles that follow a determiner."""
    feed_turns = inputs.load_feed_turns(spark, archive)
    lemmatizer = cleaning.TableLemmatizer(
        load(spark, archive, "word_forms"), DETERMINERS
    )
    return cleaning.clean_turns(feed_turns, lemmatizer).select(*_CLEANED_COLUMNS)


def cleaning_loss(spark: SparkSession, archive: str) -> DataFrame:
    """Count the words removed by each cleaning step per feed transcript."""
    feed = inputs.load_text_table(spark, archive, "transcript_feed")
    return cleaning.cleaning_loss(feed, inputs.lemmatizer(spark, archive))


def speaker_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Run the block extraction stage on the serialised transcripts."""
    return _run_block_stage(spark, archive, "transcripts", nested=False)


def speaker_blocks_nested(spark: SparkSession, archive: str) -> DataFrame:
    """Run the block extraction stage on the nested feed."""
    return _run_block_stage(spark, archive, "transcript_feed", nested=True)


def stage_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the size of each pipeline stage, from raw transcripts to metric tables."""
    transcripts = inputs.load_text_table(spark, archive, "transcripts")
    return compute_stage_sizes(transcripts, inputs.lemmatizer(spark, archive))


def _run_block_stage(
    spark: SparkSession, archive: str, table: str, nested: bool
) -> DataFrame:
    target = Target.under(create_scratch_folder(spark, "blocks"), "blocks")
    lemmatizer = inputs.lemmatizer(spark, archive)
    return extract_blocks(
        spark, table_path(archive, table), target, lemmatizer, nested
    ).data
