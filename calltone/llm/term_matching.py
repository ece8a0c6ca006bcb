"""Match lexicon terms in text, including obfuscated spellings."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

import ahocorasick

# Map Cyrillic and Greek letters and the dotless i to the Latin letters they resemble in either
# lowercase or uppercase.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁ", "abekmhopctyxsijhd", strict=True)),
    **dict(zip("αβεζηικμορτχ", "abezhikmoptx", strict=True)),
    "ı": "i",
}
# The soft hyphen and zero-width characters, which can split a word invisibly.
_INVISIBLE = dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
# Combining marks, such as strikethroughs, that remain after Unicode composition.
_COMBINING_MARKS = dict.fromkeys(map(chr, range(0x300, 0x370)), "")
_OBFUSCATION_MAP = _HOMOGLYPHS | _INVISIBLE | _COMBINING_MARKS
# The digit 1 and Greek nu and upsilon each resemble two letters, so they are resolved at match time.
_AMBIGUOUS = {"1": "il", "ν": "nv", "υ": "uy"}
# Unambiguous leetspeak digits and symbols.
_LEET_DIGITS = str.maketrans("0345789", "oeastbg")
_LEET_DIGITS_AND_SYMBOLS = _LEET_DIGITS | str.maketrans("!$@", "isa")

_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_OBFUSCATION_MAP)}]")
_LEET_PATTERN = re.compile(r"[0-9!$@][0-9!$@]*")
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f](?<=\W)")
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def fold(text: str | None) -> str:
    """Normalize text to deobfuscated lowercase words, each with one space before and after."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).lower()
        text = _OTHER_PUNCTUATION.sub(
            " ",
            _OBFUSCATION_PATTERN.sub(lambda match: _OBFUSCATION_MAP[match[0]], text),
        )
    text = _LEET_PATTERN.sub(_decode_leetspeak, text.lower())
    return b" ".join(
        [b"", *text.encode().translate(_PUNCTUATION_TO_SPACE).split(), b""]
    ).decode()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter, symbols between letters and a leading ``$``.

    Standalone numbers are left unchanged.
    """
    letter_before = run.string[max(0, run.start() - 1) : run.start()].isalpha()
    letter_after = run.string[run.end() : run.end() + 1].isalpha()
    if letter_after and (letter_before or run[0] == "$"):
        return run[0].translate(_LEET_DIGITS_AND_SYMBOLS)
    return run[0].translate(_LEET_DIGITS) if letter_before or letter_after else run[0]


def term_to_pattern(term: str) -> str:
    """Convert a term to its normalized search pattern. A trailing ``*`` makes it a prefix match."""
    return fold(term).rstrip() if term.endswith("*") else fold(term)


class TermMatcher:
    """Match all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = term_to_pattern(term)
            if pattern.strip():
                key = _normalize_ambiguous(pattern)
                self._automaton.add_word(
                    key, [*self._automaton.get(key, ()), (term_id, pattern)]
                )
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[tuple[int, int, int]]:
        """Return ``(term_id, start, end)`` for each match not contained in an exception phrase."""
        term_hits, exception_hits = [], []
        for last, entries in (
            self._automaton.iter(_normalize_ambiguous(normalized))
            if len(self._automaton)
            else ()
        ):
            for term_id, pattern in entries:
                start, end = last + 1 - len(pattern), last + 1
                if all(map(_char_matches, normalized[start:end], pattern)):
                    (exception_hits if term_id is None else term_hits).append(
                        (term_id, start, end)
                    )
        exception_hits.sort(key=lambda hit: hit[1])
        starts = [start for _, start, _ in exception_hits]
        max_ends = list(
            accumulate((end for _, _, end in exception_hits), max, initial=0)
        )
        return [
            hit for hit in term_hits if max_ends[bisect_right(starts, hit[1])] < hit[2]
        ]


def _char_matches(seen: str, wanted: str) -> bool:
    return seen == wanted or wanted in _AMBIGUOUS.get(seen, "")


def _normalize_ambiguous(text: str) -> str:
    """Map each ambiguous character and both letters it resembles to one canonical letter."""
    for char, (canonical, alternative) in _AMBIGUOUS.items():
        text = text.replace(alternative, canonical).replace(char, canonical)
    return text
