"""Score toxicity with a weighted lexicon, either hand-written or learned from labelled data."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    desc,
    explode,
    expr,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from calltone.batches import limit_arrow_batches
from calltone.llm.documents import run_kernel, to_struct_array, with_struct_fields
from calltone.llm.term_matching import TermMatcher, fold, term_to_pattern
from calltone.sources.scratch import Workspace

THRESHOLD = 0.7
# Maximum total characters in a lexicon's terms and exceptions, which are sent to every executor.
MAX_LEXICON_CHARS = 4 * 2**20
# Target number of distinct training texts per label.
SAMPLE_PER_LABEL = 10_000
# Minimum log-likelihood ratio for a term, tested against the base toxicity rate.
MIN_EVIDENCE = 3.0

# Smoothing added to every word count, so a single hit does not dominate a short text's score.
_PADDING_WORDS = 50
_STEM_LENGTHS = range(3, 9)
_MIN_EXCEPTION_TEXTS = 3
_RIDGE = 0.1
_FIT_ITERATIONS = 2_000


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: words, phrases, or stems that end in ``*``.

    The log-odds of a text are the ``bias`` plus each weight times its term's hits per 100 words.
    A hit inside one of the ``exceptions``, such as "trash" in "trash can", is ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, an ``is_toxic`` flag and the ``matched_terms``.

    Texts and terms are first normalized for case, compatibility forms, Cyrillic and Greek
    homoglyphs, invisible characters, strikethroughs and leetspeak. Accents are preserved because
    they distinguish words. The threshold is inclusive.

    Scores depend only on the full text, so duplicate rows get the same result and empty input
    returns an empty DataFrame. Null and empty texts score the same as a text with no hits.
    """
    weights = np.array(list(lexicon.weights.values()), float)
    bias = lexicon.bias
    terms = list(lexicon.weights)

    def score_batch(matcher: TermMatcher, texts: list[str | None]) -> pa.Array:
        densities = [_compute_term_densities(matcher, fold(text)) for text in texts]
        weighted_sums = [
            sum(weights[term_id] * value for term_id, value in row.items())
            for row in densities
        ]
        toxicity = _sigmoid(bias + np.array(weighted_sums, float))
        matched = pa.array(
            [[terms[term_id] for term_id in row] for row in densities],
            pa.list_(pa.utf8()),
        )
        return to_struct_array(
            toxicity=toxicity, is_toxic=toxicity >= threshold, matched_terms=matched
        )

    schema = "toxicity double, is_toxic boolean, matched_terms array<string>"
    return with_struct_fields(
        documents, _apply_matcher_udf(terms, lexicon.exceptions, score_batch, schema)
    )


def learn_lexicon(
    labelled: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    min_evidence: float = MIN_EVIDENCE,
) -> Lexicon:
    """Learn terms, exceptions and weights from full texts with a ``toxic`` label of 0 or 1.

    About ``sample_per_label`` rows per label are sampled by text hash. Terms are the words and
    stems that occur mostly in toxic texts. Exceptions are phrases containing them that occur only
    in non-toxic texts. Term weights are fitted by non-negative logistic regression. All qualifying
    entries are used; exceeding ``MAX_LEXICON_CHARS`` raises an error.

    Rows with nulls are dropped and the sample is deduplicated. If either label is missing, the
    lexicon is empty and flags nothing as toxic.
    """
    valid_df = labelled.filter(col("toxic").cast("int").isin(0, 1))
    valid_df = valid_df.select(col("toxic").cast("boolean"), "text").dropna()
    counts_by_label = dict(valid_df.groupBy("toxic").count().collect())
    if len(counts_by_label) < 2:
        return Lexicon({})
    label_count = when(col("toxic"), counts_by_label[True]).otherwise(
        counts_by_label[False]
    )
    raw_sample = valid_df.filter(
        pmod(xxhash64("text"), label_count) < sample_per_label
    ).distinct()
    normalized = run_kernel(
        lambda texts: pa.array(map(fold, texts.to_pylist())), "string", col("text")
    )
    with Workspace() as workspace:
        sample = workspace.store(raw_sample.select("toxic", normalized.alias("text")))
        terms = _select_terms(sample, min_evidence)
        if not terms:
            return Lexicon({})
        exceptions = _select_exceptions(sample, terms)
        weights, bias = _fit_weights(sample, terms, exceptions)
    return Lexicon(
        {term: w for term, w in zip(terms, weights.tolist()) if w > 0}, exceptions, bias
    )


def _collect_within_limit(entries: Iterable[str]) -> list[str]:
    """Collect lexicon entries, failing fast once their total length exceeds the limit."""
    collected, total_chars = [], 0
    for entry in entries:
        total_chars += len(entry)
        if total_chars > MAX_LEXICON_CHARS:
            raise ValueError(
                f"The lexicon has more than {MAX_LEXICON_CHARS} characters"
            )
        collected.append(entry)
    return collected


def _apply_matcher_udf(
    terms: Sequence[str],
    exceptions: Sequence[str],
    batch_fn: Callable[[TermMatcher, list], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``batch_fn`` to each batch of texts, building the matcher once per task."""
    _collect_within_limit([*terms, *exceptions])
    matcher_cache = []

    def match_batch(texts: pa.Array) -> pa.Array:
        if not matcher_cache:
            matcher_cache.append(TermMatcher(terms, exceptions))
        return batch_fn(matcher_cache[0], texts.to_pylist())

    return run_kernel(match_batch, result_type, col("text"))


def _compute_term_densities(matcher: TermMatcher, normalized: str) -> dict[int, float]:
    length_norm = (normalized.count(" ") - 1 + _PADDING_WORDS) / 100
    hit_counts = Counter(term_id for term_id, _, _ in matcher.hits(normalized))
    return {term_id: count / length_norm for term_id, count in hit_counts.items()}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_term_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum word and stem densities by label for each batch, capping each text's contribution at 1.

    Long texts contain many words by chance, so they provide weaker evidence for each one.
    """
    for batch in batches:
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["text"]))
        words = pa.table(
            {"term": tokens.flatten(), "text": pc.list_parent_indices(tokens)}
        )
        term_tables = [words]
        for length in _STEM_LENGTHS:
            words = words.filter(
                pc.greater_equal(pc.utf8_length(words["term"]), length)
            )
            stems = pc.utf8_replace_slice(words["term"], length, 2**31 - 1, "*")
            term_tables.append(words.set_column(0, "term", stems))
        grouped = pa.concat_tables(term_tables).group_by(
            ["term", "text"], use_threads=False
        )
        hits = grouped.aggregate([([], "count_all")])
        length_norm = (
            pc.list_value_length(tokens).take(hits["text"]).to_numpy() + _PADDING_WORDS
        ) / 100
        votes = np.minimum(hits["count_all"].to_numpy() / length_norm, 1)
        is_toxic = batch["toxic"].take(hits["text"]).to_numpy()
        label_votes = pa.table(
            {"term": hits["term"], "bad": votes * is_toxic, "good": votes * ~is_toxic}
        )
        sums = label_votes.group_by("term", use_threads=False).aggregate(
            [("bad", "sum"), ("good", "sum")]
        )
        yield from sums.rename_columns(["term", "bad", "good"]).to_batches()


def _select_terms(sample: DataFrame, min_evidence: float) -> list[str]:
    limit_arrow_batches(sample.sparkSession)
    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    toxic = col("bad")
    clean = col("good")
    toxic_rate = expr("try_divide(bad, bad + good)")
    evidence = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = (
        sample.mapInArrow(_compute_term_votes, "term string, bad double, good double")
        .groupBy("term")
        .agg(*[F.round(F.sum(name), 6).alias(name) for name in ("bad", "good")])
        .filter(
            (toxic_rate > base_rate + (1 - base_rate) / 3) & (evidence >= min_evidence)
        )
        # Break ties by specificity: whole words first, then longer stems.
        .orderBy(
            desc(evidence), col("term").endswith("*"), desc(F.length("term")), "term"
        )
    )
    return _collect_within_limit(
        _drop_overlapping_terms(row.term for row in candidates.toLocalIterator())
    )


def _drop_overlapping_terms(terms: Iterable[str]) -> Iterator[str]:
    """Yield terms whose pattern is neither a prefix nor an extension of one already selected."""
    selected_patterns = set()
    selected_prefixes = set()
    for term in terms:
        pattern = term_to_pattern(term)
        # Only stems can be prefixes of other patterns, so stop at the maximum stem length.
        prefixes = {pattern, *(pattern[:end] for end in range(max(_STEM_LENGTHS) + 2))}
        if pattern not in selected_prefixes and selected_patterns.isdisjoint(prefixes):
            selected_patterns.add(pattern)
            selected_prefixes |= prefixes
            yield term


def _select_exceptions(sample: DataFrame, terms: list[str]) -> list[str]:
    def iter_hit_contexts(matcher: TermMatcher, text: str) -> Iterator[str]:
        for _, start, end in matcher.hits(text):
            end = text.index(" ", end - 1)
            yield text[start:end].strip()
            yield text[max(0, text.rfind(" ", 0, start)) : end].strip()
            yield text[start : text.find(" ", end + 1)].strip()

    def extract_phrases(matcher: TermMatcher, texts: list[str]) -> pa.Array:
        return pa.array(
            [set(iter_hit_contexts(matcher, text)) for text in texts],
            pa.list_(pa.utf8()),
        )

    clean_phrases = (
        sample.select(
            "toxic",
            _apply_matcher_udf(terms, (), extract_phrases, "array<string>").alias(
                "phrases"
            ),
        )
        .select("toxic", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), bool_or("toxic").alias("toxic"))
        .filter(~col("toxic") & (col("texts") >= _MIN_EXCEPTION_TEXTS))
    )
    ordered = clean_phrases.orderBy(desc("texts"), "phrase")
    return _collect_within_limit(row.phrase for row in ordered.toLocalIterator())


def _fit_weights(
    sample: DataFrame, terms: list[str], exceptions: list[str]
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on sparse densities by accelerated projected gradient descent."""

    def extract_features(matcher: TermMatcher, texts: list[str]) -> pa.Array:
        entry_type = pa.struct([("term", pa.int32()), ("density", pa.float64())])
        return pa.array(
            [list(_compute_term_densities(matcher, text).items()) for text in texts],
            pa.list_(entry_type),
        )

    hits = _apply_matcher_udf(
        terms, exceptions, extract_features, "array<struct<term: int, density: double>>"
    )
    table = sample.select(
        xxhash64("text").alias("key"), "toxic", hits.alias("hits")
    ).toArrow()
    table = table.sort_by([("key", "ascending"), ("toxic", "ascending")])
    labels = table["toxic"].to_numpy()
    features = table["hits"].combine_chunks()
    # Model the bias as an extra feature with value 1 for every text.
    row_ids = np.append(pc.list_parent_indices(features), np.arange(len(labels)))
    term_ids = np.append(
        features.flatten().field("term"), np.full(len(labels), len(terms))
    )
    values = np.append(features.flatten().field("density"), np.ones(len(labels)))
    # Balance the classes, as they would be in a sample from a large corpus.
    sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    curvature = (
        np.bincount(
            term_ids, values * (sample_weights * np.bincount(row_ids, values))[row_ids]
        )
        / 4
        + _RIDGE
    )
    weights = lookahead = np.zeros(len(terms) + 1)
    for step in range(_FIT_ITERATIONS):
        errors = sample_weights * (
            _sigmoid(np.bincount(row_ids, values * lookahead[term_ids])) - labels
        )
        updated = (
            lookahead
            - (np.bincount(term_ids, values * errors[row_ids]) + _RIDGE * lookahead)
            / curvature
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], float(weights[-1])
