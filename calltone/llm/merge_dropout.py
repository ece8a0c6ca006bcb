"""Vectorized BPE-dropout (Provilkov et al., 2020) for a batch of texts.

Adjacent pieces that form a longer piece are merge candidates in a priority queue. The best
candidate (the leftmost on a tie) is popped and merged, unless a keyed hash of its position and
merged piece drops it. No piece spans two characters that are never adjacent within a piece, so a
text splits into short *segments* with independent queues. Segments of similar length are
processed together.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd

from calltone.llm.hashing import mix, mix_scalar

# Marks a position whose character has been merged into the piece to its left.
ABSORBED = -1
# Sentinel priority for a pair that cannot be merged.
NO_MERGE_PRIORITY = 2**24

_WIDTHS = (1, 4, 8, 16, 32, 64)
_COLUMN_BITS = 6
_EMPTY = NO_MERGE_PRIORITY << _COLUMN_BITS


class MergeTable(NamedTuple):
    """Lookup table of id ``pairs`` that may end up in one piece, keyed by ``left * radix + right``.

    ``merged`` and ``priority`` hold each pair's merged piece and priority (lowest merges first).
    Both arrays end with a sentinel entry for pairs that are not in the table.
    """

    radix: int
    pairs: pd.Index
    merged: np.ndarray
    priority: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 if it is not found."""
        return self.pairs.get_indexer(left * np.int64(self.radix) + right)


class Merger:
    """Applies BPE merges to concatenated texts, storing each piece at its first character."""

    def __init__(
        self,
        table: MergeTable,
        pieces: np.ndarray,
        text_starts: np.ndarray,
        keys: np.ndarray,
    ):
        """Initialize from single characters. ``keys`` holds a unique 64-bit key per position."""
        self._table = table
        self._pieces = pieces
        self._keys = keys
        self._candidates = np.append(table.find(pieces[:-1], pieces[1:]), -1).astype(
            np.int32
        )
        self._candidates[text_starts - 1] = -1
        self._opens_segment = np.append(True, self._candidates < 0)
        self._next = np.arange(1, len(pieces) + 2)
        self._previous = self._next - 2
        self._entries_met: dict[int, int] = {}

    def run(self, dropout: float) -> np.ndarray:
        """Apply merges to all segments, skipping each candidate with probability ``dropout``."""
        drop_threshold = np.uint64(dropout * 2**63)
        bounds = np.flatnonzero(self._opens_segment)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in zip(_WIDTHS, _WIDTHS[1:]):
            selected = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._run_in_step(starts[selected], lengths[selected], drop_threshold)
        long_segments = np.flatnonzero(lengths > _WIDTHS[-1])
        for start, end in zip(
            bounds[long_segments].tolist(), bounds[long_segments + 1].tolist()
        ):
            self._run_alone(start, end, int(drop_threshold))
        return self._pieces

    def _run_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, drop_threshold: np.uint64
    ) -> None:
        """Apply merges to a batch of short segments with vectorized operations.

        Each queue is a column of priorities, with the offset in the segment in the low bits.
        """
        n_segments = len(starts)
        offsets = np.arange(lengths.max(initial=1), dtype=np.int32)[:, None]
        positions = starts + np.minimum(offsets, lengths - 1)
        queues = (
            self._table.priority.take(self._candidates.take(positions)) << _COLUMN_BITS
            | offsets
        )
        flat_queues = queues.reshape(-1)
        while len(segments := np.flatnonzero((best := queues.min(axis=0)) < _EMPTY)):
            offset = best[segments] & (2**_COLUMN_BITS - 1)
            flat_queues[offset * n_segments + segments] = _EMPTY
            left = starts[segments] + offset
            accepted = np.flatnonzero(self._accepts(left, drop_threshold))
            segments = segments[accepted]
            left = left[accepted]
            flat_queues[
                (self._merge(left) - starts[segments]) * n_segments + segments
            ] = _EMPTY
            merge_indices, left, priority = self._propose_around(left)
            segments = segments[merge_indices]
            offset = left - starts[segments]
            flat_queues[offset * n_segments + segments] = (
                priority << _COLUMN_BITS | offset
            )

    def _run_alone(self, start: int, end: int, drop_threshold: int) -> None:
        """Apply merges to one long segment, using a heap with lazy deletion of stale entries.

        Each entry packs priority, position and candidate into one integer. The arrays are accessed
        through memoryviews to avoid a NumPy call on every merge.
        """
        table, pair_cache = self._table, self._entries_met
        arrays = (
            self._pieces,
            self._candidates,
            self._next,
            self._previous,
            self._opens_segment,
            self._keys,
        )
        pieces, candidates, next_pos, prev_pos, is_segment_start, keys = map(
            memoryview, arrays
        )
        merged = memoryview(table.merged)
        priority = memoryview(table.priority)

        def pack_entry(pos: int) -> int:
            return (priority[candidates[pos]] << 32 | pos) << 32 | candidates[pos]

        heap = [
            pack_entry(pos)
            for pos in range(start, end)
            if priority[candidates[pos]] < NO_MERGE_PRIORITY
        ]
        heapq.heapify(heap)
        while heap:
            left, candidate = divmod(heapq.heappop(heap) % 2**64, 2**32)
            if (
                candidates[left] != candidate
                or mix_scalar(keys[left] + merged[candidate]) >> 1 < drop_threshold
            ):
                continue
            absorbed = next_pos[left]
            successor = next_pos[left] = next_pos[absorbed]
            prev_pos[successor] = left
            pieces[left], pieces[absorbed] = merged[candidate], ABSORBED
            candidates[left] = candidates[absorbed] = -1
            for right in (left, successor):
                if is_segment_start[right]:
                    continue
                pos = prev_pos[right]
                pair = pieces[pos] * table.radix + pieces[right]
                if pair not in pair_cache:
                    pair_cache[pair] = (
                        table.pairs.get_loc(pair) if pair in table.pairs else -1
                    )
                candidates[pos] = pair_cache[pair]
                if priority[pair_cache[pair]] < NO_MERGE_PRIORITY:
                    heapq.heappush(heap, pack_entry(pos))

    def _accepts(self, left: np.ndarray, drop_threshold: np.uint64) -> np.ndarray:
        merged = self._table.merged.take(self._candidates[left])
        return mix(self._keys[left] + merged) >> np.uint64(1) >= drop_threshold

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Merge each piece with its right neighbour and return the absorbed positions."""
        right = self._next[left]
        self._pieces[left] = self._table.merged.take(self._candidates[left])
        self._pieces[right] = ABSORBED
        successor = self._next[left] = self._next[right]
        self._previous[successor] = left
        return right

    def _propose_around(
        self, merged_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Update adjacent candidates and return their source merge index, position and priority."""
        successor = self._next[merged_pos]
        with_left = np.flatnonzero(~self._opens_segment[merged_pos])
        with_right = np.flatnonzero(~self._opens_segment[successor])
        right = np.concatenate([merged_pos[with_left], successor[with_right]])
        left = self._previous[right]
        pair_indices = self._candidates[left] = self._table.find(
            self._pieces[left], self._pieces[right]
        )
        return (
            np.concatenate([with_left, with_right]),
            left,
            self._table.priority[pair_indices],
        )
