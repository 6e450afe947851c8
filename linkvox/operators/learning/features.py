"""Feature extraction from neighbourhood vectors."""

from dataclasses import dataclass

import numpy as np

from linkvox.box import Box
from linkvox.operators.voxels.filters import LINE_STEPS

# Inclusive upper bound of each shell, as squared distance from the centre. Remaining voxels form the last shell.
SHELL_BOUNDARIES = (0, 1, 2, 3, 5, 8, 12, 25)
LINE_RADIUS = 3


@dataclass(frozen=True)
class FeatureSet:
    """Extracts features from `box` vectors: the voxel values if `raw` is set, otherwise shape descriptors.

    The descriptors are the mean intensity of each concentric shell, the median around the centre (robust
    to hot pixels), and the mean intensities of the four lines through the centre in ascending order.
    All are invariant to 90-degree rotation and use integer sums, so identical vectors give identical features.
    """

    box: Box
    raw: bool = False

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        if self.raw or self.box.size == 1:
            return vectors.astype(float)
        offsets = self.box.offsets()
        dx, dy, dz = offsets.T
        sq_dist = (offsets**2).sum(axis=1)
        shell_ids = np.searchsorted(SHELL_BOUNDARIES, sq_dist)
        in_radius = (dz == 0) & (np.abs(offsets).max(axis=1) <= LINE_RADIUS)

        def masked_mean(mask: np.ndarray) -> np.ndarray:
            return (
                vectors.compress(mask, axis=1).sum(axis=1, dtype=np.int32) / mask.sum()
            )

        shells = [
            masked_mean(shell_ids == shell_id) for shell_id in np.unique(shell_ids)
        ]
        lines = [
            masked_mean(in_radius & (dx * step_y == dy * step_x))
            for step_x, step_y in LINE_STEPS.values()
        ]
        return np.column_stack(
            [
                *shells,
                np.median(vectors[:, sq_dist <= 2], axis=1),
                *np.sort(lines, axis=0),
            ]
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return self(np.zeros((1, self.box.size), np.uint8)).shape[1]
