"""Language identification using the character model with the lowest cross-entropy.

A tenth of the training texts is held out for calibration. Their cross-entropies determine the
rejection threshold and the softmax temperature used for confidence scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    ceil,
    col,
    exp,
    get,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    median,
    percentile,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from calltone.functions.values import compute_once
from calltone.llm.documents import run_kernel, with_struct_fields
from calltone.llm.hashing import to_list_array
from calltone.llm.kneser_ney import CharacterModel, cross_entropies, fit_models
from calltone.sources.scratch import Workspace

UNDETERMINED = "und"
NGRAM_ORDER = 4
SAMPLE_PER_LANGUAGE = 20_000
# Limits on the broadcast size. Each n-gram takes at most 32 bytes.
MAX_NGRAMS = 4_000_000
MAX_LANGUAGES = 1_000
# The fraction of texts in a known language that may be rejected.
FALSE_REJECTION_RATE = 0.005

# A language with fewer texts needs all of them for training.
_MIN_TEXTS_FOR_HOLDOUT = 50
# Beyond this length, cross-entropy varies more with topic than with sampling noise.
_STEADY_CHARS = 1_000
_TEMPERATURES = (8.0, 4.0, 2.0, 1.0, 0.5, 0.25)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models for ``languages``, with calibration parameters for their cross-entropies."""

    languages: list[str]
    models: list[CharacterModel]
    typical_bits: list[float]
    max_surprise: float = math.inf
    temperature: float = 1.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add each text's ``best_language``, with its ``cross_entropy`` and ``confidence``.

        The best language has the fewest bits per character, with ties broken alphabetically. The
        confidence is its probability among the known languages. The added ``language`` column is
        the best language, or ``und`` if the text exceeds the rejection threshold for that model.

        The result depends only on the full text, so duplicate rows get the same result; empty input
        gives empty output. If a text is null or has no letters, or no language was trained, the row
        gets ``und`` in both columns, a null cross-entropy and confidence 0.
        """
        is_scorable = col("text").rlike(r"\p{L}") & lit(bool(self.languages))

        def predict(bits: Column) -> Column:
            n_chars = length("text")
            min_bits = array_min(bits)
            best_index = (array_position(bits, min_bits) - 1).cast("int")
            best_language = get(lit(self.languages).cast("array<string>"), best_index)
            is_accepted = (
                self._surprise(min_bits, best_index, n_chars) <= self.max_surprise
            )
            confidence = exp(
                _log_probability(bits, min_bits, n_chars, self.temperature)
            )
            return struct(
                when(is_scorable & is_accepted, best_language)
                .otherwise(UNDETERMINED)
                .alias("language"),
                when(is_scorable, best_language)
                .otherwise(UNDETERMINED)
                .alias("best_language"),
                when(is_scorable, min_bits).alias("cross_entropy"),
                when(is_scorable, confidence).otherwise(0.0).alias("confidence"),
            )

        return with_struct_fields(
            documents, compute_once(self._bits(documents), predict)
        )

    def calibrated(
        self, holdout: DataFrame, false_rejection: float
    ) -> LanguageIdentifier:
        """Fit the rejection threshold and temperature on held-out texts with a ``language`` index."""
        bits = col("bits")
        n_chars = col("chars")
        language = col("language")
        label_bits = get(bits, language)
        columns = [
            self._bits(holdout).alias("bits"),
            length("text").alias("chars"),
            language,
        ]
        with Workspace() as workspace:
            scored = workspace.store(holdout.select(columns))
            # Rounding limits the exact percentile's state to a few thousand distinct values.
            medians = dict(
                scored.groupBy(language).agg(median(F.round(label_bits, 2))).collect()
            )
            if not medians:
                return self
            typical_bits = [
                medians.get(index, math.inf) for index in range(len(self.languages))
            ]
            centred = replace(self, typical_bits=typical_bits)
            outlier_score = (
                ceil(10 * centred._surprise(label_bits, language, n_chars)) / 10
            )
            likelihood_aggs = [
                F.sum(_log_probability(bits, label_bits, n_chars, t))
                for t in _TEMPERATURES
            ]
            count, threshold, *log_likelihoods = scored.agg(
                F.count("*"),
                percentile(outlier_score, 1 - false_rejection),
                *likelihood_aggs,
            ).first()
        return replace(
            centred,
            max_surprise=threshold if count * false_rejection >= 1 else math.inf,
            temperature=_TEMPERATURES[int(np.argmax(np.round(log_likelihoods, 3)))],
        )

    def _bits(self, documents: DataFrame) -> Column:
        if not self.models:
            return array().cast("array<double>")
        models = documents.sparkSession.sparkContext.broadcast(self.models)

        def score(texts: pa.Array) -> pa.Array:
            bits = cross_entropies(models.value, texts)
            return to_list_array(bits.ravel(), np.full(len(bits), bits.shape[1]))

        return run_kernel(score, "array<double>", col("text"))

    def _surprise(self, bits: Column, language: Column, n_chars: Column) -> Column:
        """Return the cross-entropy in excess of the language's median, normalised for text length."""
        typical_bits = get(lit(self.typical_bits).cast("array<double>"), language)
        return (bits - typical_bits) / sqrt(
            1 / greatest(n_chars, lit(1)) + 1 / _STEADY_CHARS
        )


def train_identifier(
    labelled: DataFrame,
    order: int = NGRAM_ORDER,
    max_grams: int = MAX_NGRAMS,
    false_rejection: float = FALSE_REJECTION_RATE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageIdentifier:
    """Train on the full ``text`` of rows labelled with ``lang``, skipping rows where either is null.

    About ``sample_per_language`` rows per language are sampled by text hash, and no n-grams are
    pruned. More than ``max_grams`` n-grams are too many to broadcast and raise ``ValueError``.

    Duplicate rows each count. Empty input gives an identifier with no languages. If the holdout
    set is too small to measure ``false_rejection``, rejection is disabled.
    """
    rows = labelled.select("lang", "text").dropna()
    counts = dict(rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return LanguageIdentifier([], [], [])
    languages = sorted(counts)
    n_texts = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    rows = rows.filter(pmod(xxhash64("lang", "text"), n_texts) < sample_per_language)
    language_index = (
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("language")
    )
    holdout_languages = [
        name
        for name in languages
        if min(counts[name], sample_per_language) >= _MIN_TEXTS_FOR_HOLDOUT
    ]
    # Split by text hash so that duplicates do not leak between the training and holdout sets.
    is_holdout = col("lang").isin(holdout_languages) & (
        pmod(xxhash64("text"), lit(10)) == 0
    )
    training = rows.filter(~is_holdout).select(language_index, "text")
    models = fit_models(training, len(languages), order, max_grams)
    uncalibrated = LanguageIdentifier(languages, models, [math.inf] * len(languages))
    return uncalibrated.calibrated(
        rows.filter(is_holdout).select(language_index, "text"), false_rejection
    )


def _log_probability(
    bits: Column, language_bits: Column, n_chars: Column, temperature: float
) -> Column:
    """Return the log-softmax for the language with ``language_bits``. Longer texts sharpen the distribution."""
    scale = sqrt(n_chars) / temperature
    min_bits = array_min(bits)
    total = aggregate(bits, lit(0.0), lambda acc, x: acc + exp((min_bits - x) * scale))
    return (min_bits - language_bits) * scale - log(total)
