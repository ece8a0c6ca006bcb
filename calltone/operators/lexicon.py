"""Rule-based sentiment scoring using a lexicon of sentiment words, boosters and negators.

Implements the VADER rules (Hutto and Gilbert, ICWSM 2014) that apply to cleaned text, which has
no capitalisation or punctuation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    element_at,
    get,
    inline,
    lit,
    lower,
    sqrt,
    struct,
    transform,
    when,
)

from calltone.functions.text import split_lowercase_words, null_to_empty
from calltone.operators.word_lists import (
    MAX_BROADCAST_WORDS,
    WordBatch,
    WordList,
    take_column,
)

WORD, BOOSTER, NEGATOR = KINDS = ("word", "booster", "negator")

# Weight of a booster one, two and three tokens before a sentiment word.
BOOSTER_REACH = (1.0, 0.95, 0.9)
# The summed score s is normalised to s / sqrt(s * s + NORMALISATION), rounded to SCORE_DECIMALS.
NORMALISATION = 15.0
SCORE_DECIMALS = 4

_ROUNDING_EPSILON = 1e-9


class Lexicon:
    """Sentiment lexicon with ``token``, ``kind`` ('word', 'booster' or 'negator') and ``valence``.

    A sentiment word's score starts at its valence and is adjusted by the three preceding tokens,
    nearest first. A booster shifts the score away from zero by the booster's valence, and a
    negator multiplies the score by the negator's valence.
    """

    def __init__(self, entries: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        self._entries = WordList(
            entries.select("token", "kind", "valence"), max_broadcast
        )

    def score(self, blocks: DataFrame, text: str = "clean_text") -> DataFrame:
        """Add a ``sentiment_vader`` score in [-1, 1]. Null text becomes '' and scores 0."""
        if self._entries.is_broadcast:
            score_sum = self._entries.apply(blocks, _sum_batch, lower(text), "double")
        else:
            blocks = self._join_rated(blocks, text)
            score_sum = aggregate(
                "_rated.value", lit(0.0), lambda acc, value: acc + value
            )
        total = col("_total")
        compound = F.round(total / sqrt(total * total + NORMALISATION), SCORE_DECIMALS)
        return (
            blocks.withColumn("_total", score_sum)
            .withColumns({text: null_to_empty(col(text)), "sentiment_vader": compound})
            .drop("_rated", "_total")
        )

    def rated_words(self, blocks: DataFrame, text: str = "clean_text") -> DataFrame:
        """Return one row per sentiment word occurrence, adding ``token`` and adjusted ``value``."""
        if self._entries.is_broadcast:
            result_type = "array<struct<token:string,value:double>>"
            word_scores = self._entries.apply(
                blocks, _list_word_scores, lower(text), result_type
            )
            scored_df = blocks.withColumn("_rated", word_scores)
        else:
            scored_df = self._join_rated(blocks, text)
        return scored_df.select(*blocks.columns, inline("_rated"))

    def _join_rated(self, blocks: DataFrame, text: str) -> DataFrame:
        tokenized_df = blocks.withColumn("_words", split_lowercase_words(col(text)))
        joined_df = self._entries.join(tokenized_df, "_words", "_entries")
        word_scores = _score_entries(col("_entries"))
        return joined_df.withColumn("_rated", word_scores).drop("_words", "_entries")


def _score_entries(entries: Column) -> Column:
    """Return a text's sentiment words and their scores, given each token's lexicon entry."""
    distances = lit(list(range(1, len(BOOSTER_REACH) + 1)))
    weights = lit(list(BOOSTER_REACH))

    def score_entry(entry: Column, position: Column) -> Column:
        def apply_modifier(score: Column, distance: Column) -> Column:
            preceding = get(entries, position - distance)
            boost = preceding["valence"] * element_at(weights, distance)
            boosted = when(score < -_ROUNDING_EPSILON, score - boost).otherwise(
                score + boost
            )
            return (
                when(preceding["kind"] == BOOSTER, boosted)
                .when(preceding["kind"] == NEGATOR, score * preceding["valence"])
                .otherwise(score)
            )

        score = aggregate(distances, entry["valence"], apply_modifier).alias("value")
        return when(entry["kind"] == WORD, struct(entry["token"].alias("token"), score))

    return array_compact(transform(entries, score_entry))


def _score_batch(texts: pa.Array, lexicon: pa.Table) -> tuple[WordBatch, np.ndarray]:
    """Return the sentiment words in a batch of texts, along with their scores."""
    batch = WordBatch.split(texts)
    indices = batch.find(lexicon)
    kinds = pa.table({kind: pc.equal(lexicon["kind"], kind) for kind in KINDS})
    is_word, is_booster, is_negator = (
        take_column(kinds, kind, indices, False) for kind in KINDS
    )
    valence = take_column(lexicon, "valence", indices, 0.0)
    word_idx = np.flatnonzero(is_word)
    scores = valence[word_idx]
    positions = batch.places()[word_idx]
    for distance, weight in enumerate(BOOSTER_REACH, start=1):
        # If the lookback passes the start of the text, use the word's own index, which is a no-op.
        prev_idx = np.where(positions >= distance, word_idx - distance, word_idx)
        boost = (
            np.where(scores < -_ROUNDING_EPSILON, -weight, weight) * valence[prev_idx]
        )
        choices = [scores + boost, scores * valence[prev_idx]]
        scores = np.select(
            [is_booster[prev_idx], is_negator[prev_idx]], choices, scores
        )
    return batch.keep(is_word), scores


def _sum_batch(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    batch, scores = _score_batch(texts, lexicon)
    return pa.array(batch.sum_per_text(scores))


def _list_word_scores(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    batch, scores = _score_batch(texts, lexicon)
    word_scores = pa.StructArray.from_arrays([batch.words, scores], ["token", "value"])
    return batch.list_per_text(word_scores)
