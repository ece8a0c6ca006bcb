"""Queries that run individual steps from blocks to metrics, for tracing how a metric is derived."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from calltone.functions.text import has_min_words, null_to_empty
from calltone.operators import classifier, metrics
from calltone.operators.ranking import sliced_medians
from calltone.operators.roles import SECTION
from calltone.plans import inputs
from calltone.reports.tallies import SHARE_COLUMNS, roll_up
from calltone.schemas import CALL_FIELDS, RELABELLED_GAPS, STORED_ROLE_GAPS
from calltone.sources.archive import TABLES, load, count_table_nulls


def validate_inputs(spark: SparkSession, archive: str) -> DataFrame:
    """Count rows and nulls in each archive table, failing if a table or column is missing."""
    return reduce(
        DataFrame.union, [count_table_nulls(spark, archive, name) for name in TABLES]
    )


def fill_missing_text(spark: SparkSession, archive: str) -> DataFrame:
    """Replace null text in cleaned blocks with an empty string, as the lexicon stage does."""
    text = null_to_empty(col("clean_text")).alias("clean_text")
    return load(spark, archive, "clean_blocks").select("row_id", text)


def decode_logits(spark: SparkSession, archive: str) -> DataFrame:
    """Return the classifier's logits, predicted label and confidence for each cleaned block."""
    blocks = inputs.load_text_table(spark, archive, "clean_blocks")
    predictions = classifier.predict(blocks, inputs.load_classifier(spark, archive))
    return predictions.select("row_id", "logits", "predicted", "confidence")


def score_blank_text(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate scores by label for blank blocks, which both scorers skip, and non-blank blocks."""
    blocks = inputs.load_text_table(spark, archive, "clean_blocks")
    labelled = classifier.classify_blocks(
        blocks, inputs.load_classifier(spark, archive)
    )
    scored = inputs.lexicon(spark, archive).score(labelled)
    is_blank = (~has_min_words(col("clean_text"))).alias("is_blank")
    return scored.groupBy(is_blank, "finbert_sentiment").agg(
        count("*").alias("blocks"),
        avg("sentiment_vader").alias("vader_mean"),
        avg("finbert_confidence").alias("finbert_avg_conf"),
    )


def coerce_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Return each block's lexicon score and confidence for averaging, with null and NaN coerced to 0."""
    return _select_block_columns(
        spark, archive, "sentiment_vader", "finbert_confidence"
    )


def label_to_score(spark: SparkSession, archive: str) -> DataFrame:
    """Return each scored block's label and its numeric score (1, 0 or -1)."""
    return _select_block_columns(spark, archive, "finbert_sentiment", "finbert_score")


def flag_operator(spark: SparkSession, archive: str) -> DataFrame:
    """Flag scored blocks whose speaker field identifies a call operator or host."""
    return _select_block_columns(spark, archive, "speaker", "is_operator")


def flag_management(spark: SparkSession, archive: str) -> DataFrame:
    """Flag scored blocks whose speaker field contains a job title."""
    return _select_block_columns(spark, archive, "speaker", "is_management")


def flag_analyst(spark: SparkSession, archive: str) -> DataFrame:
    """Flag scored blocks that name a brokerage firm or are questions meeting the minimum length."""
    return _select_block_columns(spark, archive, "speaker", "is_analyst")


def label_sections(spark: SparkSession, archive: str) -> DataFrame:
    """Label each scored block as prepared remarks or Q&A."""
    return _select_block_columns(spark, archive, SECTION)


def label_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each label's share of the blocks in each call."""
    calls = roll_up(inputs.load_tallies(spark, archive), CALL_FIELDS)
    return calls.select(*CALL_FIELDS, "blocks", *SHARE_COLUMNS)


def median_score(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact median lexicon score per company, regardless of group size."""
    return sliced_medians(
        inputs.load_facts(spark, archive), ["symbol"], "sentiment_vader"
    )


def role_gap(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each call's management-minus-analyst gaps using the stored roles."""
    return metrics.compute_call_gaps(inputs.load_facts(spark, archive)).drop(
        *RELABELLED_GAPS
    )


def role_gap_v2(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each call's management-minus-analyst gaps using the relabelled roles."""
    return metrics.compute_call_gaps(inputs.load_facts(spark, archive)).drop(
        *STORED_ROLE_GAPS
    )


def attach_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return each call's gaps under both labelling schemes, with null where a role is missing."""
    return metrics.compute_call_gaps(inputs.load_facts(spark, archive))


def ordered_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return call metrics sorted in export order."""
    return metrics.call_metrics(inputs.load_facts(spark, archive)).orderBy(*CALL_FIELDS)


def _select_block_columns(
    spark: SparkSession, archive: str, *columns: str
) -> DataFrame:
    blocks = load(spark, archive, "scored_blocks")
    return metrics.block_facts(blocks, complete_calls_only=False).select(
        "row_id", *columns
    )
