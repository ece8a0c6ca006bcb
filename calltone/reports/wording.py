"""Word-level sentiment reports. Counts are aggregated map-side, so only distinct words are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    ln,
    size,
    try_divide,
    when,
)

from calltone.functions.scores import settled
from calltone.functions.text import split_lowercase_words
from calltone.operators.balance import join_aggregate
from calltone.operators.lexicon import Lexicon
from calltone.operators.ranking import top_per_group
from calltone.operators.word_counts import word_counts
from calltone.reports.trends import qoq_change
from calltone.schemas import COMPANY_QUARTER
from calltone.vocabulary import HEDGE_WORDS, LABELS, NEGATIVE, POSITIVE

_CONTRIBUTION_DECIMALS = 6


def find_top_contributing_words(
    blocks: DataFrame, lexicon: Lexicon, top_n: int = 5
) -> DataFrame:
    """Find the top positive and negative word contributions to each company's lexicon score."""
    texts_df = blocks.filter(isnotnull("symbol")).select("symbol", "clean_text")
    contribution = settled("contribution", _CONTRIBUTION_DECIMALS)
    contributions_df = (
        lexicon.rated_words(texts_df)
        .groupBy("symbol", "token")
        .agg(count("*").alias("occurrences"), F.sum("value").alias("contribution"))
        .filter(contribution != 0)
        .withColumn("direction", when(contribution > 0, POSITIVE).otherwise(NEGATIVE))
    )
    sort_order = [F.abs(contribution).desc(), "token"]
    return top_per_group(
        contributions_df, ["symbol", "direction"], sort_order, top_n
    ).select("symbol", "direction", "position", "token", "occurrences", "contribution")


def compute_hedging_trend(
    blocks: DataFrame, hedges: Sequence[str] = HEDGE_WORDS
) -> DataFrame:
    """Compute hedge words per thousand words and the QoQ change, by company and quarter."""
    hedge_words = F.filter("_words", lambda word: word.isin(*hedges))
    return (
        blocks.withColumn("_words", split_lowercase_words(col("clean_text")))
        .groupBy(*COMPANY_QUARTER)
        .agg(
            F.sum(size("_words")).alias("words"),
            F.sum(size(hedge_words)).alias("hedge_words"),
        )
        .withColumn("hedges_per_1000", try_divide(1000.0 * col("hedge_words"), "words"))
        .withColumn("hedges_qoq", qoq_change("hedges_per_1000", ["symbol"]))
    )


def find_frequent_words(
    scored_blocks: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the words whose relative frequency within a label is at least ``min_share``."""
    label = "finbert_sentiment"
    counts_df = word_counts(scored_blocks.filter(col(label).isin(*LABELS)), [label])
    totals_df = counts_df.groupBy(label).agg(F.sum("occurrences").alias("label_words"))
    is_frequent = col("occurrences") / col("label_words") >= min_share
    return join_aggregate(counts_df, totals_df, [label]).filter(is_frequent)


def build_domain_lexicon(
    scored_blocks: DataFrame, lexicon: DataFrame, min_blocks: int = 20
) -> DataFrame:
    """Score each word by its smoothed log-likelihood ratio in positive versus negative blocks.

    ``log_ratio`` is returned alongside the word's valence in the general lexicon, to expose
    domain terms that the lexicon lacks or assigns the wrong polarity.
    """
    label = col("finbert_sentiment")
    polar_df = scored_blocks.filter(label.isin(POSITIVE, NEGATIVE))
    label_counts = [
        count_if(label == name).alias(f"{name}_blocks") for name in (POSITIVE, NEGATIVE)
    ]
    total_positive, total_negative = polar_df.agg(*label_counts).first()
    positive = col("positive_blocks")
    negative = col("negative_blocks")
    likelihood_ratio = ((positive + 1) / (total_positive + 2)) / (
        (negative + 1) / (total_negative + 2)
    )
    valences_df = lexicon.filter("kind = 'word'").selectExpr(
        "token AS word", "valence AS lexicon_valence"
    )
    words = array_distinct(split_lowercase_words(col("clean_text")))
    return (
        polar_df.select(label, explode(words).alias("word"))
        .groupBy("word")
        .agg(*label_counts)
        .filter(positive + negative >= min_blocks)
        .withColumn("log_ratio", ln(likelihood_ratio))
        .join(valences_df, "word", "left")
    )
