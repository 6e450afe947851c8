"""Approximate dot-product similarity search using an inverted file (IVF) index of k-means cells."""

import math
from collections.abc import Iterator

import numpy as np

# An index with at most this many vectors uses a single cell, so its search is exact.
VECTOR_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 2048
VECTORS_PER_CELL = 96
CLUSTERING_ITERATIONS = 4
# Each query probes PROBE_FACTOR * sqrt(number of cells) cells.
PROBE_FACTOR = 3


class CosineIndex:
    """IVF index that assigns each vector to the cell with the nearest centroid by cosine similarity."""

    def __init__(self, vectors: np.ndarray):
        num_cells = (
            len(vectors) // VECTORS_PER_CELL if len(vectors) > VECTOR_BATCH_SIZE else 1
        )
        self.vectors = vectors
        unit_vectors = _l2_normalise(vectors)
        self.centres = unit_vectors[
            np.linspace(0, len(vectors) - 1, num_cells).astype(int)
        ]
        for _ in range(CLUSTERING_ITERATIONS):
            np.add.at(
                sums := np.zeros_like(self.centres),
                self._nearest(unit_vectors),
                unit_vectors,
            )
            self.centres = _l2_normalise(sums)
        assignments = self._nearest(unit_vectors)
        self.members = [
            np.flatnonzero(assignments == cell) for cell in range(num_cells)
        ]
        self.probes = min(math.ceil(PROBE_FACTOR * num_cells**0.5), num_cells)

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, vector indices) whose dot product is at least `threshold`."""
        for query_start in range(0, len(queries), QUERY_BATCH_SIZE):
            similarities = (
                queries[query_start : query_start + QUERY_BATCH_SIZE] @ self.centres.T
            )
            is_probed = (
                similarities
                >= np.partition(similarities, -self.probes, axis=1)[
                    :, -self.probes, None
                ]
            )
            for members, query_mask in zip(self.members, is_probed.T):
                query_indices = query_start + np.flatnonzero(query_mask)
                for start in range(0, len(members), VECTOR_BATCH_SIZE):
                    vector_indices = members[start : start + VECTOR_BATCH_SIZE]
                    if len(
                        matches := np.flatnonzero(
                            queries[query_indices] @ self.vectors[vector_indices].T
                            >= threshold
                        )
                    ):
                        yield query_indices[
                            matches // len(vector_indices)
                        ], vector_indices[matches % len(vector_indices)]

    def _nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        batches = np.split(
            unit_vectors, range(QUERY_BATCH_SIZE, len(unit_vectors), QUERY_BATCH_SIZE)
        )
        return np.concatenate(
            [(batch @ self.centres.T).argmax(axis=1) for batch in batches]
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
