"""Sliding-window operations on tile arrays. Each is computed one axis at a time and preserves the array shape."""

from collections.abc import Iterator, Sequence

import numpy as np

from linkvox.box import Box
from linkvox.operators.voxels.runs import MISSING
from linkvox.operators.voxels.tiles import Tile


def iter_shifted_arrays(
    array: np.ndarray, offsets: Sequence[Sequence[int]], fill_value: int
) -> Iterator[np.ndarray]:
    """Return one view per offset, where `view[i]` is `array[i + offset]`, or `fill_value` if out of bounds."""
    pad_width = np.abs(offsets).max(axis=0)
    padded = np.full(array.shape + 2 * pad_width, fill_value, array.dtype)

    def get_view(offset: Sequence[int]) -> np.ndarray:
        return padded[
            tuple(
                slice(start, start + size)
                for start, size in zip(pad_width + offset, array.shape)
            )
        ]

    get_view((0, 0, 0))[...] = array
    return map(get_view, offsets)


def axis_offsets(axis: int, radius: int) -> np.ndarray:
    """Return the 3D offsets from `-radius` to `radius`, inclusive, along one axis."""
    return np.outer(np.arange(-radius, radius + 1), np.arange(3) == axis)


def box_sums(array: np.ndarray, box: Box) -> np.ndarray:
    """Return the sum over the box centered on each position, clipped to the array bounds."""
    for axis, radius in enumerate(box.radius):
        positions = np.arange(array.shape[axis])
        prefix_sums = np.insert(np.cumsum(array, axis, dtype=np.int64), 0, 0, axis)
        lower, upper = (
            prefix_sums.take(positions + offset, axis, mode="clip")
            for offset in (-radius, radius + 1)
        )
        array = upper - lower
    return array


def box_maxima(array: np.ndarray, box: Box) -> np.ndarray:
    """Return the maximum over the box centered on each position."""
    for axis, radius in enumerate(box.radius):
        array = np.maximum.reduce(
            list(iter_shifted_arrays(array, axis_offsets(axis, radius), MISSING))
        )
    return array


def centres(tile: Tile, box: Box) -> np.ndarray:
    """Return a mask of the tile's core voxels whose neighborhood has no missing values."""
    return tile.owns & (box_sums(tile.values != MISSING, box) == box.size)
