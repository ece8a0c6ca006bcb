"""Word-level suffix automaton for a shard of passages.

The construction follows Blumer et al., "The smallest automaton recognizing the subwords of a
text" (1985). It has at most two states per word.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

# A (doc_id, word index) pair.
Position = tuple[int, int]


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest string lengths and earliest end positions."""

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[Position]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[int, int, Sequence[Hashable]]]
    ) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, start word index, words)`` tuples."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [(0, 0)]
        last = 0
        for doc_id, start, words in passages:
            # The None sentinel equals no word, so matches cannot cross passage boundaries.
            for word_index, word in enumerate([*words, None], start):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_ends.append((doc_id, word_index))
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                links[target] = links[last] = clone
                while state >= 0 and edges[state].get(word) == target:
                    edges[state][word] = clone
                    state = links[state]
        # Passages may be unordered, so propagate the earliest end positions along suffix links.
        for state in sorted(
            range(1, len(edges)), key=lengths.__getitem__, reverse=True
        ):
            if first_ends[state] < first_ends[links[state]]:
                first_ends[links[state]] = first_ends[state]
        return cls(edges, links, lengths, first_ends)

    def matching_statistics(
        self, words: Iterable[Hashable], max_length: int
    ) -> Iterator[tuple[int, Position]]:
        """Yield the length and earliest end position of the longest match ending at each word.

        Matches are capped at ``max_length`` words, since a longer match may first occur later.
        """
        edges, links, lengths, first_ends = self
        state = length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            if length < max_length:
                length = length + 1 if state else 0
            elif lengths[links[state]] >= max_length:
                state = links[state]
            yield length, first_ends[state]
