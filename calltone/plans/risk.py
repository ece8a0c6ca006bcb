"""Queries that flag companies, calls and passages for review."""

from pyspark.sql import DataFrame, SparkSession

from calltone.operators.roles import filter_management
from calltone.plans.inputs import cells, load_facts, load_tallies
from calltone.reports import analysts, baselines, extremes, gaps, trends, wording
from calltone.reports.tallies import tally_blocks
from calltone.sources.archive import load


def review_queue(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 20 company quarters with the largest reliable tone changes and their most negative calls."""
    return trends.review_queue(cells(spark, archive))


def unusually_negative_calls(spark: SparkSession, archive: str) -> DataFrame:
    """Find calls at least two standard deviations below their company's trailing eight-quarter baseline."""
    return baselines.unusually_negative_calls(load_tallies(spark, archive))


def qa_pressure_calls(spark: SparkSession, archive: str) -> DataFrame:
    """Find calls where tone is positive in the prepared remarks but not in the Q&A."""
    return gaps.find_qa_pressure_calls(cells(spark, archive))


def worst_call_evidence(spark: SparkSession, archive: str) -> DataFrame:
    """Return the three most negative passages from each company's lowest-scoring call."""
    return extremes.get_worst_call_passages(
        tally_blocks(load(spark, archive, "scored_blocks"))
    )


def tone_decline_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs of consecutive quarters with declining tone for each company."""
    return trends.find_decline_streaks(cells(spark, archive))


def hedging_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the quarterly trend in management's use of hedging language per company."""
    return wording.compute_hedging_trend(filter_management(load_facts(spark, archive)))


def management_peer_benchmark(spark: SparkSession, archive: str) -> DataFrame:
    """Benchmark each company's management tone against all other companies in the same fiscal quarter."""
    return baselines.peer_benchmark(filter_management(load_tallies(spark, archive)))


def coverage_peer_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each company's tone with peers connected by shared analyst coverage."""
    return analysts.coverage_peer_groups(load_tallies(spark, archive))


def analyst_adjusted_tone(spark: SparkSession, archive: str) -> DataFrame:
    """Compute analyst tone per company, adjusted for each analyst's individual bias."""
    return analysts.analyst_adjusted_tone(load_tallies(spark, archive))
