"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a *cell* is a pair of codewords, one from each. Two
codebooks of k codewords form a grid of k x k cells, and the squared distance to a cell is the sum
of the squared distances to its two codewords.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 10
# Fewer points per centroid would overfit: the sample would be closer to its cells than unseen data.
_MIN_POINTS_PER_CENTROID = 16
# Number of synthetic pairs used to calibrate the search margin (``reach``).
_CALIBRATION_PAIRS = 4_000
# Number of point-to-centroid distances held in memory per block.
_BLOCK_DISTANCES = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search margin, ``reach``: how far to probe beyond the nearest cell."""

    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, threshold: float, recall: float
    ) -> MultiIndex:
        """Fit up to ``n_centroids`` codewords per half and the smallest margin meeting ``recall``.

        A sample rarely contains both vectors of a real near-duplicate pair, so calibration uses
        synthetic pairs. Each sampled vector gets a neighbour at exactly the similarity threshold
        (the worst case), in the direction of another sampled vector.
        """
        rng = np.random.default_rng(0)
        n_centroids = max(1, min(n_centroids, len(sample) // _MIN_POINTS_PER_CENTROID))
        index = cls(
            *[
                _fit_codebook(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            ]
        )
        vectors, directions = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        tangents = directions + 1e-3 * rng.standard_normal(directions.shape)
        tangents -= vectors * np.einsum("ij,ij->i", tangents, vectors)[:, None]
        neighbours = threshold * vectors + np.sqrt(1 - threshold**2) * normalize_rows(
            tangents
        )
        required_margins = np.minimum(
            index._detours(vectors, neighbours), index._detours(neighbours, vectors)
        )
        return replace(
            index,
            reach=float(np.quantile(required_margins, recall, method="higher")) + 1e-12,
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cells within ``reach``, nearest first, and the count per vector."""
        blocks = [
            self._multi_sequence(vectors[rows]) for rows in self._blocks(len(vectors))
        ]
        return tuple(map(np.concatenate, zip(*blocks)))

    def _multi_sequence(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate cells by increasing distance with a vectorized multi-sequence algorithm.

        With both distance lists sorted, the visited cells form a prefix of each grid row.
        ``cursors`` holds each row's next column, and the nearest frontier cell is visited next.
        """
        distances = self._distances(vectors)
        row_codes, column_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_dists, column_dists = (
            np.sort(half, axis=1) - half.min(axis=1, keepdims=True)
            for half in distances
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(row_dists.shape, np.intp)
        active = np.arange(len(vectors))
        active_per_step = []
        cells = []
        frontier_size = 1
        while True:
            sums = (
                row_dists[active, :frontier_size]
                + column_dists[active[:, None], cursors[active, :frontier_size]]
            )
            in_range = sums.min(axis=1) <= self.reach
            active = active[in_range]
            row = sums.argmin(axis=1)[in_range]
            active_per_step.append(active)
            column = cursors[active, row]
            cells.append(
                row_codes[active, row] * len(self.second) + column_codes[active, column]
            )
            if not len(active):
                break
            cursors[active, row] += 1
            frontier_size = max(frontier_size, row.max() + 2)
        vector_indices = np.concatenate(active_per_step)
        order = np.argsort(vector_indices, kind="stable")
        return np.concatenate(cells)[order], np.bincount(
            vector_indices, minlength=len(vectors)
        )

    def _detours(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the search margin each vector needs to probe its neighbour's nearest cell."""
        margins = np.zeros(len(vectors))
        for rows in self._blocks(len(vectors)):
            for dists, neighbour_dists in zip(
                self._distances(vectors[rows]), self._distances(neighbours[rows])
            ):
                margins[rows] += dists[
                    np.arange(len(dists)), neighbour_dists.argmin(axis=1)
                ] - dists.min(axis=1)
        return margins

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        split = self.first.shape[1]
        resized = pad_or_truncate(vectors, split + self.second.shape[1])
        return [
            _centroid_distances(resized[:, :split], self.first),
            _centroid_distances(resized[:, split:], self.second),
        ]

    def _blocks(self, n_rows: int) -> list[slice]:
        return _blocks(n_rows, max(len(self.first), len(self.second)))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0.0))
    scaled = np.ldexp(vectors, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1.0)


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate each row to the given width."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _fit_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a codebook with Lloyd's k-means, initialized from distinct random points."""
    distinct = np.unique(points, axis=0) if points.shape[1] else points[:1]
    codebook = rng.permutation(distinct)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        blocks = _blocks(len(points), len(codebook))
        assignments = np.concatenate(
            [
                _centroid_distances(points[rows], codebook).argmin(axis=1)
                for rows in blocks
            ]
        )
        sizes = np.bincount(assignments, minlength=len(codebook))
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, points)
        codebook = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.einsum("ij,ij->i", codebook, codebook) - 2 * points @ codebook.T


def _blocks(n_rows: int, n_centroids: int) -> list[slice]:
    block_size = max(1, _BLOCK_DISTANCES // n_centroids)
    return [
        slice(start, start + block_size)
        for start in range(0, max(n_rows, 1), block_size)
    ]
