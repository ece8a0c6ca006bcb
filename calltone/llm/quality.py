"""Document quality filtering with threshold rules compiled into a single Spark expression.

No UDFs, joins or shuffles are needed: metrics are computed in the task that reads each row.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from calltone.functions.values import compute_once
from calltone.llm.documents import WORD_PATTERN, with_struct_fields, split_words

# N-gram size, in words, used for ``n_repeat_words``.
REPEAT_WINDOW = 8
# Whitespace trimmed from a line, including the carriage return left over from a CRLF.
_LINE_PADDING = " \t\v\f\r"

# The most common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

# Ratios available to rules, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive lower and upper bounds on a count or ratio."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    Rule("n_words", minimum=20),
    Rule("mean_word_length", minimum=3, maximum=10),
    Rule("symbol_ratio", maximum=0.1),
    Rule("capital_ratio", maximum=0.3),
    Rule("stop_word_ratio", minimum=0.02),
    Rule("repeat_word_ratio", maximum=0.3),
    Rule("dup_line_ratio", maximum=0.5),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.5),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text counts, ``failed_rules`` (the measures that are out of bounds) and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_capitals``, ``n_stop_words``, ``n_repeat_words`` (words in an 8-gram that
    occurs more than once in the text), ``n_lines``, ``n_dup_lines`` (duplicates of an earlier
    line), ``n_bullet_lines`` and ``n_ellipsis_lines``. Only lines containing a word are counted.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    empty input gives empty output. Null text is treated as empty: its counts and ratios are 0. A
    value equal to a threshold passes.
    """
    return with_struct_fields(documents, quality_report(col("text"), rules, stop_words))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` would mark as ``kept``, without adding columns."""
    return documents.filter(
        quality_report(col("text"), rules, stop_words)["kept"].eqNullSafe(True)
    )


def quality_report(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Compile the rules into a struct column of counts, ``failed_rules`` and ``kept``."""
    known_measures = {*RATIOS, *(name for pair in RATIOS.values() for name in pair)}
    unknown = [rule.measure for rule in rules if rule.measure not in known_measures]
    if unknown:
        raise ValueError(f"No such measure: {', '.join(unknown)}")

    def apply_rules(counts: Column) -> Column:
        violations = [
            when(_violates_rule(rule, counts), rule.measure) for rule in rules
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(split_words(text).alias("words"), lines.alias("lines"))
    counts = compute_once(
        tokenized,
        lambda doc: _compute_text_counts(text, doc["words"], doc["lines"], stop_words),
    )
    return compute_once(counts, apply_rules)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    # Matching the common case variants is cheaper than lowercasing every word.
    case_variants = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": count_matching(
            words, lambda word: word.isin(*sorted(case_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching(lines, _is_bullet),
        "n_ellipsis_lines": count_matching(lines, _ends_with_ellipsis),
    }
    return struct(*[value.cast("long").alias(name) for name, value in counts.items()])


def _is_bullet(line: Column) -> Column:
    return left(ltrim(line, lit(_LINE_PADDING)), lit(1)).isin(*"-*•")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(_LINE_PADDING))
    return compute_once(trimmed, lambda text: text.endswith("...") | text.endswith("…"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Texts without duplicates skip the sort."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(1), size(word_hashes) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        total = compute_once(
            compute_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), total).otherwise(0)

    hashes = compute_once(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return when(
        size(words) > REPEAT_WINDOW, compute_once(hashes, count_from_hashes)
    ).otherwise(0)
