"""Agreement metrics between the VADER lexicon and the FinBERT classifier."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    inline,
    isnan,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from calltone.functions.scores import have_opposite_signs
from calltone.reports.tallies import roll_up
from calltone.vocabulary import LABELS, NEGATIVE, NEUTRAL, POSITIVE

# VADER scores with an absolute value below this threshold are classified as neutral.
NEUTRAL_BAND = 0.05


def model_disagreement(
    tallies: DataFrame, by: Sequence[str], margin: float = 0.0
) -> DataFrame:
    """Return both mean scores per group, flagging those with opposite signs beyond ``margin``."""
    return roll_up(tallies, by).select(
        *by,
        "blocks",
        "vader_mean",
        "finbert_mean",
        (col("finbert_mean") - col("vader_mean")).alias("difference"),
        have_opposite_signs("vader_mean", "finbert_mean", margin).alias("disagrees"),
    )


def model_correlation(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of both block scores per group; null if either is constant."""
    vader = col("sentiment_vader")
    finbert = col("finbert_score")
    both_vary = (F.min(vader) < F.max(vader)) & (F.min(finbert) < F.max(finbert))
    # The built-in corr raises an error on a constant column in ANSI mode.
    pearson_r = try_divide(
        covar_pop(vader, finbert), stddev_pop(vader) * stddev_pop(finbert)
    )
    correlation = when(both_vary, greatest(lit(-1.0), least(lit(1.0), pearson_r)))
    return facts.groupBy(*by).agg(
        count("*").alias("blocks"),
        correlation.alias("correlation"),
        (count_if(vader * finbert < 0) / count("*")).alias("opposed_share"),
    )


def label_order_check(scored_blocks: DataFrame) -> DataFrame:
    """Measure agreement with VADER for all six permutations of the stored FinBERT labels.

    If the identity mapping is not the best, the model was probably run with the wrong label order.
    """
    score = col("sentiment_vader")
    label = col("finbert_sentiment")
    vader_label = (
        when(score >= NEUTRAL_BAND, POSITIVE)
        .when(score <= -NEUTRAL_BAND, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    mapping_stats = []
    for permuted_labels in permutations(LABELS):
        mapping = list(zip(LABELS, permuted_labels))
        match_count = sum(
            count_if((label == a) & (vader_label == b)) for a, b in mapping
        )
        mapping_cols = [
            lit(mapped).alias(f"{stored}_means") for stored, mapped in mapping
        ]
        block_count = count("*").alias("blocks")
        mapping_stats.append(
            struct(*mapping_cols, block_count, match_count.alias("agreeing_blocks"))
        )
    return (
        scored_blocks.filter(label.isin(*LABELS) & score.isNotNull() & ~isnan(score))
        .agg(array(*mapping_stats).alias("readings"))
        .select(inline("readings"), array_max("readings.agreeing_blocks").alias("most"))
        .withColumn("agreement", try_divide("agreeing_blocks", "blocks"))
        .withColumn("is_best", col("agreeing_blocks") == col("most"))
        .drop("most")
    )
