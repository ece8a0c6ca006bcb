"""Vectorized tokenization and 64-bit fingerprinting for batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mix_scalar(value: int) -> int:
    """Compute the same hash as ``mix`` for a single integer."""
    value %= 2**64
    value = (value ^ value >> 30) * _FIRST_FACTOR % 2**64
    value = (value ^ value >> 27) * _SECOND_FACTOR % 2**64
    return value ^ value >> 31


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an unsigned integer matrix. Trailing zeros do not affect the hash."""
    factors = mix(np.arange(1, rows.shape[1] + 1)) | np.uint64(1)
    return np.einsum("ij,j->i", rows, factors)


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with a window of ``width`` values per position, zero-padded at the end."""
    padded = np.concatenate([values, np.zeros(width, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[: len(values)]


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for contiguous groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all duplicated hashes, with rare false positives.

    Each index is packed into the low bits of its hash, so a plain sort can replace an argsort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    adjacent_matches = np.flatnonzero(keys[1:] ^ keys[:-1] <= index_mask)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[keys[adjacent_matches] & index_mask] = is_candidate[
        keys[adjacent_matches + 1] & index_mask
    ] = True
    return np.flatnonzero(is_candidate)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as UTF-8 byte ranges into ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Byte and word offsets of each text, plus a final entry for the end of the batch.
    first_byte: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace; a null text has no words."""
        # Padding separates the texts and allows an eight-byte read from any position in a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), " " * 8, ""
        )
        first_byte = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, first_byte[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        return cls(data, starts, ends, first_byte, np.searchsorted(starts, first_byte))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word shingles in order, and the count per text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` yields one shingle.
        """
        counts = self.counts
        sizes = np.maximum(counts - width + 1, np.minimum(counts, int(keep_short)))
        windows = sliding_windows(self._hashes(), width)
        fingerprints = hash_rows(windows)
        short_texts = np.flatnonzero((counts < width) & (sizes > 0))
        word_mask = np.arange(width) < counts[short_texts, None]
        fingerprints[self.first_word[short_texts]] = hash_rows(
            windows[self.first_word[short_texts]] * word_mask
        )
        return (
            fingerprints[
                np.repeat(self.first_word[:-1], sizes) + positions_within_groups(sizes)
            ],
            sizes,
        )

    def shingle_sets(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingles``, but deduplicate the fingerprints within each text."""
        fingerprints, sizes = self.shingles(width, keep_short)
        keys = fingerprints + np.repeat(mix(np.arange(len(sizes))), sizes)
        candidates = find_duplicate_candidates(keys)
        duplicates = np.delete(
            candidates, np.unique(keys[candidates], return_index=True)[1]
        )
        duplicate_counts = np.diff(
            np.searchsorted(duplicates, np.cumsum(sizes)), prepend=0
        )
        return np.delete(fingerprints, duplicates), sizes - duplicate_counts

    def _hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_chunk_counts)
        offset = 8 * positions_within_groups(tail_chunk_counts) + 8
        tail_chunks = uint64_view[self.starts[word_idx] + offset]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(hashes, word_idx, mix(mix(tail_chunks) + offset.astype(np.uint64)))
        return mix(hashes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
