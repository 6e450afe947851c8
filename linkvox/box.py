"""Geometry of the box-shaped neighbourhood around a voxel."""

import math
from dataclasses import dataclass

import numpy as np

ROTATION_ANGLES = (0, 90, 180, 270)


@dataclass(frozen=True)
class Box:
    """A box with three odd side lengths. Neighbourhood vectors flatten it with x varying slowest and z fastest."""

    x: int
    y: int
    z: int

    def __post_init__(self):
        if any(side < 1 or side % 2 == 0 for side in self.sides):
            raise ValueError(f"the sides of a box must be odd and positive, not {self}")

    def __str__(self) -> str:
        return f"{self.x}x{self.y}x{self.z}"

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse a box from a string such as `21x21x7`."""
        x, y, z = map(int, text.split("x"))
        return cls(x, y, z)

    @property
    def sides(self) -> tuple[int, int, int]:
        return self.x, self.y, self.z

    @property
    def radius(self) -> tuple[int, int, int]:
        """The distance from the centre to the edge along each axis."""
        return self.x // 2, self.y // 2, self.z // 2

    @property
    def size(self) -> int:
        """The length of a neighbourhood vector. The centre is at index `size // 2`."""
        return math.prod(self.sides)

    def offsets(self) -> np.ndarray:
        """Return the `(dx, dy, dz)` offset from the centre for each vector index."""
        return np.indices(self.sides).reshape(3, -1).T - self.radius

    def turned(self, angle: int) -> np.ndarray:
        """Return the indices that rotate a vector in the x-y plane. At 90 degrees, `(dx, dy)` reads `(dy, -dx)`."""
        if angle % 90 or (angle % 180 and self.x != self.y):
            raise ValueError(f"a {self} box cannot be turned by {angle} degrees")
        return np.rot90(np.arange(self.size).reshape(self.sides), angle // 90).ravel()

    def cropped(self, inner: "Box") -> np.ndarray:
        """Return the indices that crop a vector to a smaller box with the same centre."""
        if any(
            inner_side > outer_side
            for inner_side, outer_side in zip(inner.sides, self.sides)
        ):
            raise ValueError(f"a {inner} box does not fit into a {self} box")
        return np.flatnonzero((np.abs(self.offsets()) <= inner.radius).all(axis=1))


FULL_BOX = Box(21, 21, 7)
COMPACT_BOX = Box(5, 5, 3)
SMALL_BOX = Box(3, 3, 3)
