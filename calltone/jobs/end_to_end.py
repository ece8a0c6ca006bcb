"""End-to-end pipeline from transcripts to exported metric tables, inside one working folder.

<folder>/raw             ingested transcripts (from a feed only)
<folder>/blocks          cleaned speaker blocks (from raw transcripts only)
<folder>/scored_blocks   blocks with lexicon and classifier scores
<folder>/exports         one <name>.csv folder per metric table
<folder>/progress        checkpoints for the resumable stages
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from calltone import schemas
from calltone.jobs.exports import (
    METRIC_TABLES,
    export_path,
    get_source_marker,
    publish_metrics,
    build_report_from_exports,
)
from calltone.jobs.landing import ingest_transcripts
from calltone.operators.balance import repartition_if_small
from calltone.operators.classifier import TextModel, classify_blocks
from calltone.operators.cleaning import Lemmatizer, speaker_blocks
from calltone.operators.lexicon import Lexicon
from calltone.operators.metrics import FACT_COLUMNS, block_facts
from calltone.sources.filesystem import Location
from calltone.sources.scratch import create_scratch_folder
from calltone.sources.tables import (
    WrittenTable,
    log_size,
    read_table,
    read_written_csv,
    require_disjoint_paths,
    write_table,
)
from calltone.streaming.runner import Target
from calltone.streaming.stages import extract_blocks, score_with_both


@dataclass(frozen=True)
class Assets:
    """Language resources required for cleaning and scoring."""

    lemmatizer: Lemmatizer
    lexicon: Lexicon
    model: TextModel


def process_transcripts(
    spark: SparkSession, source: str, folder: str, assets: Assets, nested: bool = False
) -> dict[str, DataFrame]:
    """Refresh all four metric tables from the raw transcripts and return them by name.

    The job can be interrupted at any point and resumed: completed commits and exports are skipped.
    """
    blocks_target, scores_target = (
        Target.under(folder, name) for name in ("blocks", "scored_blocks")
    )
    blocks = extract_blocks(spark, source, blocks_target, assets.lemmatizer, nested)
    log_size(blocks.data, blocks_target.output)
    score_with_both(
        spark, blocks_target.output, scores_target, assets.lexicon, assets.model
    )
    source_marker = get_source_marker(spark, scores_target.output)
    scored_df = read_table(spark, scores_target.output, schemas.SCORED_BLOCK)
    log_size(scored_df, scores_target.output)

    exports = {
        name: Location(spark, export_path(folder, name)) for name in METRIC_TABLES
    }
    stale_tables = [
        name
        for name, export in exports.items()
        if not (export / source_marker).exists()
    ]
    if stale_tables:
        # Materialize the fact columns shared by all tables, so the text is read and labelled once.
        projected_df = block_facts(scored_df).select(*FACT_COLUMNS)
        facts_df = write_table(
            projected_df, f"{create_scratch_folder(spark, 'exports')}/facts"
        ).data

        def publish_table(name: str) -> None:
            publish_metrics(facts_df, exports[name].uri, name)
            (exports[name] / source_marker).touch()

        with ThreadPoolExecutor() as pool:
            # Wrapping once per table gives each thread its own copy of the job properties.
            futures = [
                pool.submit(inheritable_thread_target(spark)(publish_table), name)
                for name in stale_tables
            ]
        for future in futures:
            future.result()
    return {
        name: read_written_csv(spark, export.uri, METRIC_TABLES[name].schema)
        for name, export in exports.items()
    }


def process_feed(
    spark: SparkSession, feed: str, folder: str, assets: Assets
) -> WrittenTable:
    """Rebuild the role-and-section table from the train split of a nested source dataset.

    Each delivery replaces the previous one, so every table is fully overwritten.
    """
    require_disjoint_paths(spark, folder, feed)
    raw_table = ingest_transcripts(spark, feed, f"{folder}/raw")
    blocks_df = speaker_blocks(repartition_if_small(raw_table.data), assets.lemmatizer)
    scored_df = assets.lexicon.score(classify_blocks(blocks_df, assets.model))
    scored_table = write_table(scored_df, f"{folder}/scored_blocks")
    name = "role_section_metrics"
    export = publish_metrics(
        block_facts(scored_table.data), export_path(folder, name), name
    )
    (Location(spark, export.path) / get_source_marker(spark, scored_table.path)).touch()
    return export


def build_report_from_transcripts(
    spark: SparkSession, source: str, folder: str, assets: Assets
) -> DataFrame:
    """Run all stages, then build the company report from their exports."""
    process_transcripts(spark, source, folder, assets)
    return build_report_from_exports(spark, folder)
