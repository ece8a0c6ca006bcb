"""Column expressions for whitespace handling, tokenization, phrase matching and text cleaning."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from statistics import mode

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from calltone.vocabulary import BOILERPLATE_OPENERS

# Whitespace means Unicode whitespace plus the four information separators. These character classes
# need the (?U) flag; listing their members as ranges makes Java matching about 15 times slower.
SPACE = r"[\s\x1c-\x1f]"
NON_SPACE = r"[^\s\x1c-\x1f]"

_PRINTABLE_ASCII_ONLY = r"\A[ -~]*+\z"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_min_words(text: Column, min_words: int = 1) -> Column:
    """Return whether the text has at least ``min_words`` words, scanning no further; false for null."""
    return null_to_empty(text).rlike(
        rf"(?U)\A(?:{SPACE}*+{NON_SPACE}++){{{min_words}}}"
    )


def split_lowercase_words(text: Column) -> Column:
    """Lowercase the text and split it on whitespace; null or blank text gives an empty array."""
    text = null_to_empty(text)
    lowercase_text = lower(text)
    # Fast path: cleaned text has only plain spaces, and a single-character split skips the regex engine.
    return when(
        text.rlike(_PRINTABLE_ASCII_ONLY), array_remove(split(lowercase_text, " "), "")
    ).otherwise(regexp_extract_all(lowercase_text, lit(f"(?U){NON_SPACE}+"), 0))


def strip_boilerplate(
    lowercase_text: Column, prefixes: Sequence[str] = BOILERPLATE_OPENERS
) -> Column:
    """Replace each legal notice in lowercase text with a space, from its prefix to the next newline."""
    # Few turns contain a notice, and a substring check is much cheaper than running the regex.
    has_notice = reduce(or_, map(lowercase_text.contains, prefixes), lit(False))
    stripped = regexp_replace(
        lowercase_text, rf"{_build_alternation(prefixes)}[^\n]*", " "
    )
    return when(has_notice, stripped).otherwise(lowercase_text)


def keep_letters(lowercase_text: Column) -> Column:
    """Replace every character other than a-z and whitespace with a space."""
    return regexp_replace(lowercase_text, f"(?U)[{NON_SPACE}&&[^a-z]]", " ")


def tokenize(lowercase_text: Column) -> Column:
    """Extract runs of a-z as tokens; digits, apostrophes and accented letters all act as delimiters."""
    return regexp_extract_all(lowercase_text, lit("[a-z]+"), 0)


def contains_any(text_sql: str, phrases: Sequence[str]) -> Column:
    """Return whether a column or SQL expression contains any of the phrases, even inside a word.

    Substring checks are several times faster than one regex with many alternatives. They are
    built as a SQL string because chaining many Column API calls is slow.
    """

    def build_predicate(substrings: Iterable[str]) -> str:
        return (
            " OR ".join(
                f"contains({text_sql}, {_quote_sql_string(s)})" for s in substrings
            )
            or "false"
        )

    # Short-circuit: check phrases that share the most common word only if the text contains it.
    common_word = mode([word for phrase in phrases for word in phrase.split()] or [""])
    phrases_with_word = [phrase for phrase in phrases if common_word in phrase]
    predicate = build_predicate(phrases)
    if len(phrases_with_word) > 2:
        other_phrases = [
            phrase for phrase in phrases if phrase not in phrases_with_word
        ]
        predicate = f"{build_predicate(other_phrases)} OR {build_predicate([common_word])} AND ({build_predicate(phrases_with_word)})"
    return expr(f"coalesce({predicate}, false)")


def contains_any_word(text_sql: str, phrases: Sequence[str]) -> Column:
    """Like ``contains_any``, but match whole words only, with no adjacent letter or digit."""
    pattern = (
        f"(?<!{_LETTER_OR_DIGIT}){_build_alternation(phrases)}(?!{_LETTER_OR_DIGIT})"
    )
    return null_to_empty(expr(text_sql)).rlike(pattern)


def _build_alternation(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
