"""Load inputs for the named queries from an archive."""

from pyspark.sql import DataFrame, SparkSession

from calltone.jobs.end_to_end import Assets
from calltone.jobs.exports import blocks_path, export_path, read_exported_aggregates
from calltone.jobs.serving import PublishedTables
from calltone.models.linear import LinearModel
from calltone.operators.balance import repartition_if_small
from calltone.operators.cleaning import TableLemmatizer
from calltone.operators.histograms import score_histograms
from calltone.operators.lexicon import Lexicon
from calltone.operators.metrics import block_facts
from calltone.operators.turns import extract_turns
from calltone.reports.selections import Selection
from calltone.reports.tallies import tally_blocks, tally_metrics
from calltone.schemas import SCORED_BLOCK
from calltone.sources.archive import load
from calltone.sources.filesystem import Location
from calltone.sources.tables import read_table
from calltone.vocabulary import LABELS


def load_text_table(spark: SparkSession, archive: str, table_name: str) -> DataFrame:
    """Load a table for text processing, repartitioning small inputs to use all cores."""
    return repartition_if_small(load(spark, archive, table_name))


def load_feed_turns(spark: SparkSession, archive: str) -> DataFrame:
    """Load the non-blank speaker turns from the nested feed."""
    return extract_turns(load_text_table(spark, archive, "transcript_feed"))


def load_scored_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Load scored blocks from an archive or working folder. ``row_id`` is not required."""
    return read_table(spark, blocks_path(spark, archive), SCORED_BLOCK)


def load_facts(spark: SparkSession, archive: str) -> DataFrame:
    """Load scored blocks as fact rows for aggregation."""
    return block_facts(load_scored_blocks(spark, archive))


def load_tallies(spark: SparkSession, archive: str) -> DataFrame:
    """Load scored blocks as tallies."""
    return tally_blocks(load_scored_blocks(spark, archive))


def cells(
    spark: SparkSession, archive: str, selections: DataFrame | None = None
) -> DataFrame:
    """Load tallies from the smallest up-to-date table, for reports that need no block-level detail.

    Prefer ``<archive>/published``, then the export, then the scored blocks. Reads of the published
    table are pruned to the periods covered by ``selections``.
    """
    table_name = "role_section_metrics"
    if tables := _get_published_tables(spark, archive):
        selection = (
            Selection() if selections is None else Selection.covering(selections)
        )
        return tally_metrics(
            tables.roles(Selection(years=selection.years, quarters=selection.quarters))
        )
    if Location(spark, export_path(archive, table_name)).exists():
        return read_exported_aggregates(spark, archive, table_name)
    return load_tallies(spark, archive)


def histograms(spark: SparkSession, archive: str, selections: DataFrame) -> DataFrame:
    """Load published score histograms for ``selections``, or compute them from blocks if unpublished."""
    if tables := _get_published_tables(spark, archive):
        return tables.histograms(Selection.covering(selections))
    return score_histograms(load_facts(spark, archive))


def lemmatizer(spark: SparkSession, archive: str) -> TableLemmatizer:
    """Build a lemmatizer from the archive's stop words and lemmas."""
    return TableLemmatizer(load(spark, archive, "word_forms"))


def lexicon(spark: SparkSession, archive: str) -> Lexicon:
    """Load the archive's lexicon."""
    return Lexicon(load(spark, archive, "tone_lexicon"))


def load_classifier(spark: SparkSession, archive: str) -> LinearModel:
    """Load the archive's classifier."""
    return LinearModel(load(spark, archive, "classifier_weights"), LABELS)


def load_assets(spark: SparkSession, archive: str) -> Assets:
    """Load the lemmatizer, lexicon and classifier."""
    return Assets(
        lemmatizer(spark, archive),
        lexicon(spark, archive),
        load_classifier(spark, archive),
    )


def _get_published_tables(spark: SparkSession, archive: str) -> PublishedTables | None:
    folder = f"{archive}/published"
    if not Location(spark, folder).exists():
        return None
    return PublishedTables(spark, blocks_path(spark, archive), folder)
