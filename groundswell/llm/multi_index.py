"""Inverted multi-index (Babenko and Lempitsky 2012) over unit vectors.

Each half of a vector has its own codebook, and a *cell* is a pair of codewords, one from each. A vector is assigned to
its nearest cell, its *home* cell. A search probes the other cells in order of distance, up to a *margin* beyond the
squared distance to the home cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
DISTANCE_BATCH_SIZE = 1 << 21


def _squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking of codewords."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(codebook) // DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [_squared_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _train_codebook(points: np.ndarray, size: int, resolution: float) -> np.ndarray:
    """Train a codebook with k-means, seeded from the first ``size`` points.

    Seeds within ``resolution`` of an earlier seed are dropped, since they would split groups of near-duplicates. Later
    centroids are not pruned: in high dimensions they all lie near the origin but still partition the points evenly.
    """
    seeds = points[:size]
    distances = _squared_distances(seeds, seeds) + (seeds**2).sum(axis=1)[:, None]
    codebook = seeds[~np.tril(distances < resolution**2, -1).any(axis=1)]
    for _ in range(KMEANS_ITERATIONS):
        _, codes, counts = np.unique(
            _find_nearest_codewords(points, codebook),
            return_inverse=True,
            return_counts=True,
        )
        codebook = np.zeros((len(counts), points.shape[1]))
        np.add.at(codebook, codes, points)
        codebook /= counts[:, None]
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the ``first`` and ``second`` halves. Cell ``i * len(second) + j`` pairs their codewords i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_codewords: int, resolution: float
    ) -> MultiIndex:
        """Train up to ``max_codewords`` codewords per half from a randomly ordered sample."""
        return cls(
            *(
                _train_codebook(half, max_codewords, resolution)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        """The vector dimension that the index expects."""
        return self.first.shape[1] + self.second.shape[1]

    def _halves(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(zip(np.array_split(vectors, 2, axis=1), (self.first, self.second)))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        row, column = (_find_nearest_codewords(*half) for half in self._halves(vectors))
        return row * len(self.second) + column

    def margins(self, vectors: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Return the margin needed to find each pair. The vector with the lower cell id acts as the query."""
        home_cells = self.homes(vectors)
        neighbor_cells = self.homes(neighbors)
        queries = np.where((home_cells <= neighbor_cells)[:, None], vectors, neighbors)

        def distance_to(cells: np.ndarray) -> np.ndarray:
            row, column = np.divmod(cells, len(self.second))
            return (
                (queries - np.hstack([self.first[row], self.second[column]])) ** 2
            ).sum(axis=1)

        return distance_to(np.maximum(home_cells, neighbor_cells)) - distance_to(
            np.minimum(home_cells, neighbor_cells)
        )

    def traverse(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized multi-sequence algorithm and return the vector index and cell of each probe.

        Probes are ordered by step, so the first ``len(vectors)`` are the home cells. With both codebooks sorted by
        distance, the next nearest cell is always the first unvisited cell of some row. ``frontier`` tracks these.
        """
        distances = [_squared_distances(*half) for half in self._halves(vectors)]
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_margins, column_margins = (
            np.sort(half, axis=1) - half.min(axis=1, keepdims=True)
            for half in distances
        )
        column_margins = np.pad(
            column_margins, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = np.zeros(row_margins.shape, np.int64)
        active, probes = np.arange(len(vectors)), []
        while len(active):
            open_rows = slice(len(probes) + 1)
            queue = (
                row_margins[active, open_rows]
                + column_margins[active[:, None], frontier[active, open_rows]]
            )
            within_margin = queue.min(axis=1) <= margin
            active = active[within_margin]
            row = queue.argmin(axis=1)[within_margin]
            cells = (
                rows[active, row] * len(self.second)
                + columns[active, frontier[active, row]]
            )
            probes.append((active, cells))
            frontier[active, row] += 1
        return tuple(map(np.concatenate, zip(*probes)))
