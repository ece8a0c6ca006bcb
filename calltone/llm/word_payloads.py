"""Hash word n-grams for a batch of texts using an Aho-Corasick automaton.

Each distinct word in the batch is added to the automaton between two delimiters, with its CRC-32
and length as the payload. A scan then emits the payloads in word order. N-gram checksums are
combined from the word checksums, so n-gram strings are never built or hashed directly.
"""

import zlib
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from calltone.llm.hashing import positions_within_groups

# Digits, a-z and non-ASCII bytes are word characters. A-Z are lowercased; other bytes become spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) if chr(code).isalnum() else 32
    for code in range(256)
)
# Normalized text has no line feeds or A-Z, so these are safe markers for text ends and long words.
_END_OF_TEXT, _STAND_IN = "\n", "W"
# The automaton uses one node per byte, so longer words are replaced with a short placeholder.
_MAX_WORD_BYTES = 128


def hash_ngrams(
    texts: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the CRC-32 of every space-joined n-gram of 1 to ``max_words`` words, ordered by text.

    Also returns the n-gram count and word count of each text. Both are 0 for a null text.
    """
    checksums, lengths, word_counts = _scan(texts)
    ngram_counts = sum(
        np.maximum(word_counts - offset, 0) for offset in range(max_words)
    )
    if max_words == 1:
        return checksums, ngram_counts, word_counts
    text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    remaining_words = word_counts[text_ids] - positions_within_groups(word_counts) - 1
    end_indices = np.arange(len(text_ids))
    hashes = [checksums]
    ngram_text_ids = [text_ids]
    for _ in range(1, max_words):
        has_next_word = remaining_words[end_indices] > 0
        end_indices = end_indices[has_next_word] + 1
        prefix_crcs = combine_crc32(
            hashes[-1][has_next_word],
            zlib.crc32(b" "),
            np.ones(len(end_indices), np.int64),
        )
        hashes.append(
            combine_crc32(prefix_crcs, checksums[end_indices], lengths[end_indices])
        )
        ngram_text_ids.append(text_ids[end_indices])
    return (
        np.concatenate(hashes)[
            np.argsort(np.concatenate(ngram_text_ids), kind="stable")
        ],
        ngram_counts,
        word_counts,
    )


def combine_crc32(
    prefix_crcs: np.ndarray, suffix_crcs: np.ndarray | int, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each concatenated prefix and suffix from their individual checksums.

    Appending a suffix transforms the prefix checksum by a linear map that depends only on the suffix
    length in bytes. The one-byte map is repeatedly squared and applied for each set bit of the length.
    """
    basis = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    table_entries = [
        zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0") for value in basis.ravel().tolist()
    ]
    shift_table = np.array(table_entries, np.uint32).reshape(basis.shape)
    shifted_crcs = prefix_crcs.copy()
    for bit in range(int(suffix_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(suffix_lengths >> bit & 1)
        shifted_crcs[indices] = _apply_linear_map(shift_table, shifted_crcs[indices])
        shift_table = _apply_linear_map(shift_table, shift_table)
    return shifted_crcs ^ suffix_crcs


def _apply_linear_map(lookup_table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map given as a lookup table with 256 entries for each of the four byte positions."""
    return np.bitwise_xor.reduce(
        [lookup_table[byte][values >> 8 * byte & 255] for byte in range(4)]
    )


def _scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the checksum and byte length of every word, and the word count of each text."""
    # One character per UTF-8 byte keeps the automaton's alphabet small.
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    sentinel = f" {_END_OF_TEXT} ".encode()
    normalized = (
        b" "
        + b"".join(text.translate(_NORMALIZATION_TABLE) + sentinel for text in encoded)
    ).decode("latin-1")
    automaton = ahocorasick.Automaton()
    placeholders = {}
    for word in set(normalized.split(" ")) - {"", _END_OF_TEXT}:
        pattern = word
        if len(word) > _MAX_WORD_BYTES:
            pattern = placeholders[word] = f"{_STAND_IN}{len(placeholders)}"
        automaton.add_word(
            f" {pattern} ", len(word) << 32 | zlib.crc32(word.encode("latin-1"))
        )
    automaton.add_word(f" {_END_OF_TEXT} ", 0)
    automaton.make_automaton()
    if placeholders:
        normalized = " ".join(
            placeholders.get(word, word) for word in normalized.split(" ")
        )
    payloads = np.fromiter(map(itemgetter(1), automaton.iter(normalized)), np.int64)
    word_counts = np.diff(np.flatnonzero(payloads == 0), prepend=-1) - 1
    payloads = payloads[payloads != 0]
    return payloads.astype(np.uint32), payloads >> 32, word_counts
