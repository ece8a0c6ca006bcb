"""Queries that build the metric tables."""

from pyspark.sql import DataFrame, SparkSession

from calltone.jobs import end_to_end, repairs
from calltone.jobs.exports import export_metrics
from calltone.operators import histograms, metrics
from calltone.operators.roles import ROLE
from calltone.plans import inputs
from calltone.schemas import CALL_FIELDS, QUARTER, RELABELLED_GAPS
from calltone.sources.archive import table_path
from calltone.sources.scratch import create_scratch_folder


def role_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Export tone metrics per call and stored role."""
    return _export(spark, archive, "role_metrics")


def call_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Export tone metrics per call, including the gaps between stored roles."""
    return _export(spark, archive, "call_metrics")


def role_section_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Export tone metrics per call, relabelled role and section."""
    return _export(spark, archive, "role_section_metrics")


def call_metrics_v2(spark: SparkSession, archive: str) -> DataFrame:
    """Export tone metrics per call, including the gaps between relabelled roles."""
    return _export(spark, archive, "call_metrics_v2")


def pivot_roles(spark: SparkSession, archive: str) -> DataFrame:
    """Pivot each call's two mean scores by the four stored roles."""
    return metrics.pivot_stored_roles(inputs.load_facts(spark, archive))


def pivot_roles_mean(spark: SparkSession, archive: str) -> DataFrame:
    """Pivot each call's two mean scores by the four relabelled roles, weighting sections equally."""
    return metrics.pivot_relabelled_roles(inputs.load_facts(spark, archive))


def transcripts_to_call_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline from raw transcripts to call metrics with management-analyst tone gaps."""
    source = table_path(archive, "transcripts")
    folder = create_scratch_folder(spark, "transcripts")
    tables = end_to_end.process_transcripts(
        spark, source, folder, inputs.load_assets(spark, archive)
    )
    relabelled_gaps = tables["call_metrics_v2"].select(*CALL_FIELDS, *RELABELLED_GAPS)
    return tables["call_metrics"].join(relabelled_gaps, list(CALL_FIELDS))


def transcripts_to_company_report(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline on raw transcripts and build the company-quarter report from its exports."""
    source = table_path(archive, "transcripts")
    folder = create_scratch_folder(spark, "report")
    return end_to_end.build_report_from_transcripts(
        spark, source, folder, inputs.load_assets(spark, archive)
    )


def transcripts_to_repaired_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline with speaker linking and Q&A repair to get per-call gaps and Q&A tone shifts."""
    source = table_path(archive, "transcripts")
    folder = create_scratch_folder(spark, "repaired")
    return repairs.repair_metrics(
        spark, source, folder, inputs.load_assets(spark, archive)
    ).table.data


def median_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact median lexicon score per fiscal quarter and role by merging call histograms."""
    call_histograms = histograms.score_histograms(inputs.load_facts(spark, archive))
    return histograms.medians(call_histograms, [*QUARTER, ROLE])


def feed_to_role_section_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline from the nested feed to metrics by role and section."""
    feed_path = table_path(archive, "transcript_feed")
    folder = create_scratch_folder(spark, "feed")
    return end_to_end.process_feed(
        spark, feed_path, folder, inputs.load_assets(spark, archive)
    ).data


def _export(spark: SparkSession, archive: str, name: str) -> DataFrame:
    output_path = f"{create_scratch_folder(spark, 'export')}/{name}.csv"
    return export_metrics(
        spark, table_path(archive, "scored_blocks"), output_path, name
    ).data
