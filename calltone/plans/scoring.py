"""Queries for scoring blocks and merging or importing scores."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from calltone.jobs import landing, merging
from calltone.operators.csv_deliveries import quarantine, read_records
from calltone.operators.merge import reconcile
from calltone.plans import inputs
from calltone.schemas import CLASSIFIER_SCORE
from calltone.sources.archive import load, table_path
from calltone.sources.scratch import create_scratch_folder
from calltone.sources.tables import COMMIT_ID, write_csv
from calltone.streaming import stages
from calltone.streaming.runner import Target

_MERGE_INPUTS = ("lexicon_scored", "classifier_scored")


def score_lexicon(spark: SparkSession, archive: str) -> DataFrame:
    """Run the lexicon stage to assign each cleaned block a tone score from -1 to 1."""
    target = Target.under(create_scratch_folder(spark, "lexicon"), "scored")
    source = table_path(archive, "clean_blocks")
    return stages.score_with_lexicon(
        spark, source, target, inputs.lexicon(spark, archive)
    ).data


def score_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Run the classifier stage to assign each cleaned block a label and confidence."""
    target = Target.under(create_scratch_folder(spark, "classifier"), "scored")
    source = table_path(archive, "clean_blocks")
    model = inputs.load_classifier(spark, archive)
    return stages.score_with_classifier(spark, source, target, model).data


def resume_within_file(spark: SparkSession, archive: str) -> DataFrame:
    """Run the classifier stage on one file in four chunks, stopping after two commits and then resuming."""
    target = Target.under(create_scratch_folder(spark, "classifier"), "scored")
    source = table_path(archive, "clean_blocks")
    model = inputs.load_classifier(spark, archive)
    chunk_size = max(1, math.ceil(load(spark, archive, "clean_blocks").count() / 4))
    first_run = stages.classify_in_parts(
        spark, source, replace(target, max_commits=2), model, chunk_size
    )
    run_no = (
        when(col(COMMIT_ID).isin(first_run.table.commits()), 1)
        .otherwise(2)
        .alias("run_no")
    )
    table = stages.classify_in_parts(spark, source, target, model, chunk_size).table
    commit_no = (col(COMMIT_ID) + 1).cast("int").alias("commit_no")
    return table.scan(table.commits()).select(
        "row_id", *CLASSIFIER_SCORE.names, commit_no, run_no
    )


def merge_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Join lexicon and classifier scores, returning one row per matching pair."""
    return _merge(spark, archive, once=False)


def merge_scores_once(spark: SparkSession, archive: str) -> DataFrame:
    """Join lexicon and classifier scores, returning one row per block even with duplicate join keys."""
    return _merge(spark, archive, once=True)


def merge_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Report the rows that the merge would drop or duplicate for each call."""
    return reconcile(*[load(spark, archive, name) for name in _MERGE_INPUTS])


def export_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Export scored blocks to CSV files with headers and read them back."""
    output_path = f"{create_scratch_folder(spark, 'exchange')}/scored_blocks.csv"
    return write_csv(load(spark, archive, "scored_blocks"), output_path).data


def import_scored_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Import valid records from the scored CSV files into a typed table."""
    source = table_path(archive, "scored_csv_files")
    folder = create_scratch_folder(spark, "import")
    import_result = landing.import_scored_csv(
        spark, source, f"{folder}/blocks", f"{folder}/quarantine"
    )
    return import_result.blocks.data


def rejected_score_records(spark: SparkSession, archive: str) -> DataFrame:
    """Return the files and records that an import would quarantine, with rejection reasons."""
    return quarantine(
        read_records(inputs.load_text_table(spark, archive, "scored_csv_files"))
    )


def validate_scored_files(spark: SparkSession, archive: str) -> DataFrame:
    """Report missing columns, malformed records and unparseable scores for each scored CSV file."""
    return landing.validate_scored_files(spark, table_path(archive, "scored_csv_files"))


def _merge(spark: SparkSession, archive: str, once: bool) -> DataFrame:
    sources = [table_path(archive, name) for name in _MERGE_INPUTS]
    output_path = f"{create_scratch_folder(spark, 'merge')}/scored_blocks"
    return merging.merge_scores(spark, *sources, output_path, once).data
