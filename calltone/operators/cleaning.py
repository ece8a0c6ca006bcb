"""Lemmatize transcript text and convert turns into speaker blocks."""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lower,
    size,
    transform,
    when,
)

from calltone.functions.text import null_to_empty, strip_boilerplate, tokenize
from calltone.operators.roles import keyword_role
from calltone.operators.turns import extract_turns
from calltone.operators.word_lists import (
    MAX_BROADCAST_WORDS,
    WordBatch,
    WordList,
    take_column,
)
from calltone.vocabulary import BOILERPLATE_OPENERS, SPEAKER_KEYWORDS, RoleKeywords

MIN_TOKEN_LETTERS = 3
MIN_BLOCK_WORDS = 30

_PARTICIPLE = "(?:ing|ed)$"


class Lemmatizer(Protocol):
    """Interface for converting lower-case text into filtered lemmas."""

    def lemmatize(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add ``clean_text`` and ``block_length``, excluding stop words and short tokens."""


class TableLemmatizer:
    """Lemmatizer backed by a lookup table of ``token``, ``lemma`` and ``is_stop``.

    Tokens are filtered on their surface form and replaced once, so a lemma may be short or a stop word.
    Out-of-vocabulary tokens are unchanged. A participle that follows one of ``determiners`` is treated
    as a noun or adjective and keeps its form: 'we are meeting' gives 'meet', 'the meeting' does not.
    """

    def __init__(
        self,
        word_forms: DataFrame,
        determiners: Sequence[str] = (),
        max_broadcast: int = MAX_BROADCAST_WORDS,
    ):
        self._forms = WordList(
            word_forms.select("token", "lemma", "is_stop"), max_broadcast
        )
        self._determiners = list(determiners)

    def lemmatize(self, rows: DataFrame, text: Column) -> DataFrame:
        if not self._forms.is_broadcast:
            return self._lemmatize_by_join(rows, text)
        kernel = partial(_lemmatize_batch, determiners=self._determiners)
        cleaned = self._forms.apply(
            rows, kernel, text, "struct<clean_text:string,block_length:int>"
        )
        return rows.withColumn("_cleaned", cleaned).select(*rows.columns, "_cleaned.*")

    def _lemmatize_by_join(self, rows: DataFrame, text: Column) -> DataFrame:
        def lemmatize_token(token: Column, index: Column) -> Column:
            form = col("_forms")[index]
            is_dropped = (F.length(token) < MIN_TOKEN_LETTERS) | form["is_stop"]
            follows_determiner = get("_tokens", index - 1).isin(self._determiners)
            return (
                when(is_dropped, None)
                .when(follows_determiner & token.rlike(_PARTICIPLE), token)
                .otherwise(coalesce(form["lemma"], token))
            )

        with_forms = self._forms.join(
            rows.withColumn("_tokens", tokenize(text)), "_tokens", "_forms"
        )
        lemmas = array_compact(transform("_tokens", lemmatize_token))
        return with_clean_text(with_forms, lemmas).drop("_tokens", "_forms")


def with_clean_text(rows: DataFrame, lemmas: Column) -> DataFrame:
    """Add ``clean_text`` (the space-separated lemmas) and ``block_length`` (the lemma count)."""
    # The generator blocks predicate pushdown. With a plain projection, a filter on the length
    # would be pushed down and compute the lemmas a second time.
    with_lemmas = rows.withColumn("_lemmas", explode(array(lemmas)))
    output_cols = {
        "clean_text": array_join("_lemmas", " "),
        "block_length": size("_lemmas"),
    }
    return with_lemmas.withColumns(output_cols).drop("_lemmas")


def clean_turns(
    turns: DataFrame,
    lemmatizer: Lemmatizer,
    text: str = "text",
    boilerplate: Sequence[str] = BOILERPLATE_OPENERS,
) -> DataFrame:
    """Add ``clean_text``: the lemmatized text without legal boilerplate, stop words or short tokens."""
    stripped = strip_boilerplate(col("_lowered"), boilerplate)
    lowercased = turns.withColumn("_lowered", lower(null_to_empty(col(text))))
    return lemmatizer.lemmatize(lowercased, stripped).drop("_lowered")


def drop_short_turns(cleaned: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Drop turns that are too short for sentiment scoring after cleaning."""
    return cleaned.filter(col("block_length") >= min_words)


def speaker_blocks(
    transcripts: DataFrame,
    lemmatizer: Lemmatizer,
    min_words: int = MIN_BLOCK_WORDS,
    keywords: RoleKeywords = SPEAKER_KEYWORDS,
) -> DataFrame:
    """Return one cleaned, role-labelled block per turn with at least ``min_words`` after cleaning."""
    turns = extract_turns(transcripts)
    return drop_short_turns(clean_turns(turns, lemmatizer), min_words).select(
        *[name for name in turns.columns if name != "text"],
        keyword_role("speaker", keywords).alias("speaker_role"),
        "clean_text",
        "block_length",
    )


def cleaning_loss(
    transcripts: DataFrame, lemmatizer: Lemmatizer, min_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Count the tokens per transcript that are kept or dropped as boilerplate, stop words or short turns."""
    text = col("text")
    stripped = col("stripped")
    length = col("block_length")
    stripped_count = when(stripped == text, col("raw")).otherwise(
        size(tokenize(stripped))
    )
    token_counts = (
        clean_turns(extract_turns(transcripts), lemmatizer)
        .withColumn("text", lower(text))
        .withColumns({"raw": size(tokenize(text)), "stripped": strip_boilerplate(text)})
        .withColumn("spoken", stripped_count)
    )
    is_kept = length >= min_words
    losses = token_counts.groupBy("transcript_id").agg(
        count("*").alias("turns"),
        count_if(is_kept).alias("kept_blocks"),
        F.sum("raw").alias("raw_tokens"),
        F.sum(col("raw") - col("spoken")).alias("boilerplate_tokens"),
        F.sum(col("spoken") - length).alias("stop_tokens"),
        F.sum(when(~is_kept, length)).alias("short_block_tokens"),
        F.sum(when(is_kept, length)).alias("kept_tokens"),
    )
    return (
        transcripts.select("transcript_id")
        .join(losses, "transcript_id", "left")
        .fillna(0)
    )


def _lemmatize_batch(
    texts: pa.Array, forms: pa.Table, determiners: list[str]
) -> pa.Array:
    tokens = WordBatch.letter_runs(texts)
    form_indices = tokens.find(forms)
    is_kept = (tokens.lengths() >= MIN_TOKEN_LETTERS) & ~take_column(
        forms, "is_stop", form_indices, False
    )
    if determiners:
        is_determiner = np.asarray(pc.is_in(tokens.words, pa.array(determiners)))
        is_nominal = np.roll(is_determiner, 1) & (tokens.places() > 0)
        words_after_determiner = tokens.keep(is_nominal).words
        is_nominal[is_nominal.nonzero()] = pc.match_substring_regex(
            words_after_determiner, _PARTICIPLE
        )
        form_indices = pc.if_else(is_nominal, None, form_indices)
    filtered_tokens = tokens.keep(is_kept)
    known_lemmas = forms["lemma"].combine_chunks().take(form_indices.filter(is_kept))
    lemmas = filtered_tokens.list_per_text(
        pc.coalesce(known_lemmas, filtered_tokens.words).cast(pa.string())
    )
    output_arrays = [pc.binary_join(lemmas, " "), pc.list_value_length(lemmas)]
    return pa.StructArray.from_arrays(output_arrays, ["clean_text", "block_length"])
