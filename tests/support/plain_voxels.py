"""Naive single-machine reference implementations of voxel operations. Voxels are keyed by `(volume_id, x, y, z)`."""

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np

from tests.support.plain_links import bfs_depths

NEIGHBOR_OFFSETS = list(product((-1, 0, 1), repeat=3))


def label(distance: int | None) -> int | None:
    return None if distance in (None, -1, 2, 3) else int(distance <= 1)


def checksum(vector: np.ndarray) -> int:
    return int(vector @ np.arange(1, len(vector) + 1))


def iter_neighborhoods(
    image: np.ndarray, window_shape: tuple[int, int, int]
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Yield the center and feature vector of each neighborhood that has no missing (negative) values."""
    for origin in product(
        *(range(extent - size + 1) for extent, size in zip(image.shape, window_shape))
    ):
        vector = image[
            tuple(
                slice(start, start + size) for start, size in zip(origin, window_shape)
            )
        ].ravel()
        if vector.min() >= 0:
            yield tuple(
                start + size // 2 for start, size in zip(origin, window_shape)
            ), vector


def records(
    image: np.ndarray, distance_map: np.ndarray, window_shape: tuple[int, int, int]
) -> Iterator[tuple]:
    """Yield `(x, y, z, label, vector)` for each complete neighborhood with a labeled center."""
    for center, vector in iter_neighborhoods(image, window_shape):
        if label(distance_map[center]) is not None:
            yield *center, label(distance_map[center]), vector


def vectors(
    voxels: dict[tuple, int], window_shape: tuple[int, int, int]
) -> dict[tuple, np.ndarray]:
    """Return the feature vector of each voxel that has a complete neighborhood."""
    table = np.array(
        [(*key, value) for key, value in voxels.items()], np.int64
    ).reshape(-1, 5)
    vectors_by_key = {}
    for volume_id in np.unique(table[:, 0]).tolist():
        rows = table[table[:, 0] == volume_id]
        image = np.full(rows[:, 1:4].max(axis=0) + 1, -1)
        image[tuple(rows[:, 1:4].T)] = rows[:, 4]
        vectors_by_key.update(
            {
                (volume_id, *center): vector
                for center, vector in iter_neighborhoods(image, window_shape)
            }
        )
    return vectors_by_key


def hop_counts(seeds, keys) -> dict[tuple, int]:
    """Return the minimum hop count from any seed to each voxel reachable within `keys`, using 26-connectivity."""

    def get_neighbors(key: tuple) -> list[tuple]:
        volume_id, x, y, z = key
        return [
            neighbor
            for dx, dy, dz in NEIGHBOR_OFFSETS
            if (neighbor := (volume_id, x + dx, y + dy, z + dz)) in keys
        ]

    return bfs_depths(seeds, get_neighbors)


def connected_components(keys: set[tuple]) -> dict[tuple, list[tuple]]:
    """Return the connected components, each keyed by its root: the first voxel in storage (z, y, x) order."""
    components, visited = {}, set()
    for key in sorted(keys, key=lambda key: key[::-1]):
        if key not in visited:
            components[key] = list(hop_counts([key], keys))
            visited.update(components[key])
    return components


def distances_to_marks(distances: dict[tuple, int]) -> Iterator[tuple]:
    """Yield each voxel's key, stored distance and recomputed distance to the nearest annotated (zero) voxel."""
    table = np.array(
        [(*key, value) for key, value in distances.items()], np.int64
    ).reshape(-1, 5)
    for volume_id in np.unique(table[:, 0]):
        rows = table[table[:, 0] == volume_id]
        squared_distances = np.full(len(rows), 255**2)
        for annotation in rows[rows[:, 4] == 0]:
            squared_distances = np.minimum(
                squared_distances, ((rows[:, 1:4] - annotation[1:4]) ** 2).sum(axis=1)
            )
        yield from np.column_stack(
            [rows, np.rint(np.sqrt(squared_distances)).astype(int)]
        ).tolist()


def axon_scores(segmented: set[tuple], foreground: set[tuple]) -> Iterator[tuple]:
    segments = connected_components(segmented)
    axons = connected_components(foreground)
    segment_by_voxel = {
        key: root for root, members in segments.items() for key in members
    }
    overlaps_by_axon = {
        root: Counter(segment_by_voxel[key] for key in members if key in segmented)
        for root, members in axons.items()
    }
    for root, overlaps in overlaps_by_axon.items():
        merge_count = sum(
            other != root and not other_overlaps.keys().isdisjoint(overlaps)
            for other, other_overlaps in overlaps_by_axon.items()
        )
        iou_scores = [
            count / (len(axons[root]) + len(segments[segment]) - count)
            for segment, count in overlaps.items()
        ]
        yield *root, len(axons[root]), overlaps.total(), len(
            overlaps
        ), merge_count, max(iou_scores, default=0.0)
