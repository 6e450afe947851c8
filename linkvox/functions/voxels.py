"""Column expressions for voxel classes, storage offsets and neighbourhoods."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkvox.box import Box

AXES = ("x", "y", "z")
EXTENTS = ("nx", "ny", "nz")
VOXEL_KEY = ["volume_id", *AXES]

# The two channels of a volume: image intensity, and distance to the expert annotations.
VOLUME_KINDS = ("image", "dist")


@dataclass(frozen=True)
class LabelRule:
    """Thresholds for classifying a voxel by its distance to the nearest expert annotation.

    Distances <= `foreground_max` are foreground, those >= `background_min` are background, and the rest are unknown.
    Background is labelled 0, or 1 if `foreground_label` is 0.
    """

    foreground_max: int = 1
    background_min: int = 4
    foreground_label: int = 1

    def __post_init__(self):
        if self.foreground_max >= self.background_min:
            raise ValueError("foreground must end before background begins")

    @property
    def background_label(self) -> int:
        return int(self.foreground_label == 0)

    def label(self, distance: Column) -> Column:
        """Return the label for a distance, or null if the class is unknown or the distance is null."""
        foreground = F.when(distance <= self.foreground_max, self.foreground_label)
        return foreground.when(distance >= self.background_min, self.background_label)

    def voxel_class(self, distance: Column) -> Column:
        """Classify a distance as `foreground`, `unknown` or `background`, or as `unlabeled` if it is null."""
        return (
            F.when(distance.isNull(), "unlabeled")
            .when(distance <= self.foreground_max, "foreground")
            .when(distance >= self.background_min, "background")
            .otherwise("unknown")
        )


STANDARD_LABELS = LabelRule()
LEGACY_LABELS = LabelRule(background_min=2, foreground_label=0)


def coordinates_to_offset(
    x: Column, y: Column, z: Column, nx: Column, ny: Column
) -> Column:
    """Return a voxel's linear offset in a dense volume, stored with x varying fastest and z slowest."""
    return (z.cast("long") * ny + y) * nx + x


def offset_to_coordinates(offset: Column, nx: Column, ny: Column) -> list[Column]:
    """Convert a linear offset in a dense volume to `x`, `y` and `z`. Inverse of `coordinates_to_offset`."""
    row_index = F.call_function("div", offset, nx)
    coordinates = offset % nx, row_index % ny, F.call_function("div", row_index, ny)
    return [value.cast("int").alias(axis) for axis, value in zip(AXES, coordinates)]


def is_interior(box: Box) -> Column:
    """Check whether the box around `(x, y, z)` lies within the extents `(nx, ny, nz)`."""
    in_bounds = F.lit(True)
    for axis, extent, radius in zip(AXES, EXTENTS, box.radius):
        in_bounds &= (F.col(axis) >= radius) & (F.col(axis) < F.col(extent) - radius)
    return in_bounds
