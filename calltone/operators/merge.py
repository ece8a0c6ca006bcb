"""Merge lexicon and classifier results that were produced separately.

Blocks have no ID, so they are matched on all nine block fields with null-safe equality. The join
key is a hash of those fields, which avoids shuffling the text on the classifier side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count_if, lit, struct, when

from calltone.functions.keys import hash_columns
from calltone.functions.scores import score_or_zero
from calltone.operators.balance import join_in_tiles, filter_by_keys
from calltone.schemas import (
    BLOCK_FIELDS,
    CALL_FIELDS,
    CLASSIFIER_SCORE,
    LEXICON_SCORED,
    SCORED_BLOCK,
)
from calltone.vocabulary import LABELS

BLOCK_ID = "_block_id"


def with_block_id(blocks: DataFrame) -> DataFrame:
    """Add a block ID computed by hashing the nine block fields."""
    return blocks.withColumn(BLOCK_ID, hash_columns(BLOCK_FIELDS))


def merge_scores(lexicon_scored: DataFrame, classifier_scored: DataFrame) -> DataFrame:
    """Inner join the two results. A block with m and n copies produces m * n rows.

    To avoid skew, a heavily duplicated block is spread across all tasks, regardless of its scores.
    """
    labels = with_block_id(classifier_scored).select(BLOCK_ID, *CLASSIFIER_SCORE.names)
    blocks = with_block_id(lexicon_scored).select(BLOCK_ID, *LEXICON_SCORED.names)
    return join_in_tiles(blocks, labels, [BLOCK_ID]).select(*SCORED_BLOCK.names)


def merge_scores_once(
    lexicon_scored: DataFrame, classifier_scored: DataFrame
) -> DataFrame:
    """Deduplicate and inner join the two results, returning one row per block.

    Conflicting duplicates are resolved by value, so the result does not depend on row order: keep
    the lowest lexicon score that is not null or NaN, and the most confident valid label.
    """
    blocks = (
        with_block_id(lexicon_scored)
        .groupBy(BLOCK_ID)
        .agg(
            any_value(struct(*BLOCK_FIELDS)).alias("block"),
            F.min("sentiment_vader").alias("sentiment_vader"),
        )
    )
    sort_key = struct(
        col("finbert_sentiment").isin(*LABELS).alias("is_label"),
        score_or_zero("finbert_confidence").alias("strength"),
        *CLASSIFIER_SCORE.names,
    )
    labels = (
        with_block_id(classifier_scored)
        .groupBy(BLOCK_ID)
        .agg(F.max(sort_key).alias("best"))
    )
    return blocks.join(labels, BLOCK_ID).select(
        "block.*",
        "sentiment_vader",
        "best.finbert_sentiment",
        "best.finbert_confidence",
    )


def unmatched_blocks(blocks: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the block fields of rows in ``blocks`` but not ``processed``, keeping duplicates."""
    keyed_df = with_block_id(blocks)
    # Anti-join on the hashes first to avoid shuffling the text of the many matched blocks.
    ids, processed_ids = (
        df.select(BLOCK_ID).distinct() for df in (keyed_df, with_block_id(processed))
    )
    return filter_by_keys(
        keyed_df, ids.join(processed_ids, BLOCK_ID, "left_anti")
    ).select(*BLOCK_FIELDS)


def reconcile(lexicon_scored: DataFrame, classifier_scored: DataFrame) -> DataFrame:
    """Count, per call, the rows a merge would drop from each side and the rows it would produce."""

    def tag_source(blocks: DataFrame, is_lexicon: bool) -> DataFrame:
        tag = lit(is_lexicon).alias("is_lexicon")
        return with_block_id(blocks).select(*CALL_FIELDS, BLOCK_ID, tag)

    block_counts = (
        tag_source(lexicon_scored, True)
        .union(tag_source(classifier_scored, False))
        .groupBy(*CALL_FIELDS, BLOCK_ID)
        .agg(count_if("is_lexicon").alias("m"), count_if(~col("is_lexicon")).alias("n"))
    )
    m, n = col("m"), col("n")
    return block_counts.groupBy(*CALL_FIELDS).agg(
        F.sum(m).alias("lexicon_rows"),
        F.sum(n).alias("classifier_rows"),
        F.sum(when(n == 0, m).otherwise(0)).alias("lexicon_only_rows"),
        F.sum(when(m == 0, n).otherwise(0)).alias("classifier_only_rows"),
        count_if((m > 0) & (n > 0)).alias("matched_blocks"),
        F.sum(m * n).alias("merged_rows"),
    )
