"""Set similarity join over the shingle sets of one tile, using adaptive prefix filtering.

Given a global shingle order, two sets with enough overlap must share a shingle in their prefixes,
and l shingles if both prefixes are extended by l - 1. A longer prefix costs more index reads but leaves
fewer candidates to verify. Each set extends its prefix while the estimated saving exceeds the cost, as
in Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012).
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain
from math import ceil
from typing import NamedTuple

# Upper bound on the number of prefix matches required of a candidate.
MAX_MATCHES = 8


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles. ``shared`` lists those that also occur in another set, rarest first.

    Sets with the same ``cluster`` are already known to be connected.
    """

    size: int
    doc_id: int
    cluster: int
    shared: list[int]


class PrefixIndex:
    """Layered inverted index. Layer 0 holds the base prefixes, and layer k their k-th extra shingle."""

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        # Probes are never smaller than the indexed sets, which raises the minimum overlap fraction.
        self._indexed_share = 2 * threshold / (1 + threshold)
        self._layers: list[dict[int, list[int]]] = [{} for _ in range(MAX_MATCHES)]
        self._count = 0

    def add(self, shingle_set: ShingleSet) -> None:
        """Add a set to the index. Sets must be added in non-decreasing order of size."""
        prefix_length = (
            len(shingle_set.shared) - ceil(self._indexed_share * shingle_set.size) + 1
        )
        for position, shingle in enumerate(
            shingle_set.shared[: max(0, prefix_length + MAX_MATCHES - 1)]
        ):
            layer = self._layers[
                0 if position < prefix_length else position - prefix_length + 1
            ]
            layer.setdefault(shingle, []).append(self._count)
        self._count += 1

    def candidates(
        self, probe: ShingleSet, excluded: set[int]
    ) -> tuple[list[int], int]:
        """Return the indices of candidate sets not in ``excluded``, and the required match count."""
        min_overlap = ceil(self._threshold * probe.size)
        prefix = probe.shared[: max(0, len(probe.shared) - min_overlap + 1)]
        match_counts = Counter(self._postings(0, prefix))
        candidates, required_matches = list(match_counts.keys() - excluded), 1
        while candidates and required_matches < min(MAX_MATCHES, min_overlap):
            # Only candidates at the minimum match count can be pruned, and only if absent from the new postings.
            prunable_count = sum(
                match_counts[set_idx] == required_matches for set_idx in candidates
            )
            if not prunable_count:
                break
            next_shingle = probe.shared[len(prefix)]
            prefix.append(next_shingle)
            postings = list(self._postings(required_matches, prefix))
            for layer in self._layers[:required_matches]:
                postings += layer.get(next_shingle, ())
            estimated_pruned = prunable_count * (1 - len(postings) / self._count)
            if estimated_pruned * len(probe.shared) <= len(postings) + len(prefix):
                break
            match_counts.update(postings)
            required_matches += 1
            candidates = [
                set_idx
                for set_idx in candidates
                if match_counts[set_idx] >= required_matches
            ]
        return (
            sorted(candidates, key=match_counts.__getitem__, reverse=True),
            required_matches,
        )

    def _postings(self, layer: int, shingles: Iterable[int]) -> Iterator[int]:
        return chain.from_iterable(filter(None, map(self._layers[layer].get, shingles)))


def find_similar_sets(
    shingle_sets: Iterable[ShingleSet], threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield (smaller id, larger id, Jaccard similarity) for each pair at or above the threshold.

    With ``spanning``, skip pairs that are already in the same connected component.
    """
    sorted_sets = sorted(shingle_sets)
    index = PrefixIndex(threshold)
    numerator, denominator = threshold.as_integer_ratio()
    clusters: dict[int, set[int]] = {}
    for probe_idx, probe in enumerate(sorted_sets):
        component = clusters.setdefault(probe.cluster, set()) if spanning else set()
        candidates = (
            index.candidates(probe, component)[0] if len(component) < probe_idx else []
        )
        component.add(probe_idx)
        probe_shingles = set(probe.shared) if candidates else set()
        for candidate_idx in candidates:
            candidate = sorted_sets[candidate_idx]
            if (
                candidate_idx in component
                or denominator * candidate.size < numerator * probe.size
            ):
                continue
            overlap = len(probe_shingles.intersection(candidate.shared))
            union_size = probe.size + candidate.size - overlap
            if denominator * overlap >= numerator * union_size:
                yield *sorted((probe.doc_id, candidate.doc_id)), overlap / union_size
                if spanning:
                    smaller, component = sorted(
                        (component, clusters[candidate.cluster]), key=len
                    )
                    component |= smaller
                    clusters.update(
                        (sorted_sets[set_idx].cluster, component) for set_idx in smaller
                    )
        index.add(probe)
