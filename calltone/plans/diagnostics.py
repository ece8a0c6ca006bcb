"""Diagnostic queries for scorer agreement and word contributions to scores."""

from pyspark.sql import DataFrame, SparkSession

from calltone.operators.balance import repartition_if_small
from calltone.operators.roles import ROLE
from calltone.plans.inputs import (
    load_facts,
    lexicon,
    load_scored_blocks,
    load_tallies,
    load_text_table,
)
from calltone.reports import agreement, gaps, wording
from calltone.schemas import COMPANY_QUARTER, QUARTER


def gap_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Report how many calls have a role gap under each labelling scheme, per fiscal quarter."""
    return gaps.compute_gap_coverage(load_facts(spark, archive), QUARTER)


def label_order_check(spark: SparkSession, archive: str) -> DataFrame:
    """Check which permutation of the three stored labels agrees best with the lexicon."""
    return agreement.label_order_check(load_scored_blocks(spark, archive))


def model_correlation(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the correlation between lexicon score and classifier label per company."""
    return agreement.model_correlation(load_facts(spark, archive), ["symbol"])


def model_disagreement(spark: SparkSession, archive: str) -> DataFrame:
    """Find the company, quarter and role groups where the two scorers disagree on polarity."""
    return agreement.model_disagreement(
        load_tallies(spark, archive), [*COMPANY_QUARTER, ROLE]
    )


def tone_driver_words(spark: SparkSession, archive: str) -> DataFrame:
    """Find the top five positive and top five negative words contributing to each company's lexicon tone."""
    blocks = load_text_table(spark, archive, "clean_blocks")
    return wording.find_top_contributing_words(blocks, lexicon(spark, archive))


def approx_frequent_words(spark: SparkSession, archive: str) -> DataFrame:
    """Find the most frequent words in negative, neutral and positive passages."""
    return wording.find_frequent_words(
        repartition_if_small(load_scored_blocks(spark, archive))
    )
