"""Per-voxel neighbourhood filters that do not materialise feature vectors."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, SMALL_BOX, Box
from linkvox.functions.voxels import STANDARD_LABELS, LabelRule
from linkvox.operators.voxels.runs import MISSING
from linkvox.operators.voxels.tiles import Columns, Tile, tile_voxels
from linkvox.operators.voxels.windows import (
    axis_offsets,
    box_maxima,
    box_sums,
    centres,
    iter_shifted_arrays,
)

# The (x, y) step of a line at each angle. Lines two entries apart are perpendicular.
LINE_STEPS = {0: (1, 0), 45: (1, 1), 90: (0, 1), 135: (-1, 1)}


def compute_local_contrast(
    image: DataFrame, box: Box = FULL_BOX, num_stddevs: int = 3
) -> DataFrame:
    """Return `value`, `box_mean`, `box_std`, `box_max` and `stands_out` for every voxel with a complete box.

    `stands_out` is true if the value is more than `num_stddevs` standard deviations above the mean. The
    comparison uses integer arithmetic to avoid rounding errors.
    """

    def contrast_kernel(tile: Tile) -> Iterator[Columns]:
        index = np.nonzero(centres(tile, box))
        total = box_sums(tile.values, box)[index]
        scaled_variance = box.size * box_sums(tile.values**2, box)[index] - total**2
        scaled_deviation = box.size * tile.values[index].astype(np.int64) - total
        yield {
            **tile.locate(index),
            "value": tile.values[index],
            "box_mean": total / box.size,
            "box_std": np.sqrt(scaled_variance) / box.size,
            "box_max": box_maxima(tile.values, box)[index],
            "stands_out": (scaled_deviation > 0)
            & (scaled_deviation**2 > num_stddevs**2 * scaled_variance),
        }

    stats_schema = "value smallint, box_mean double, box_std double, box_max smallint, stands_out boolean"
    return tile_voxels(image, box.radius).map(
        contrast_kernel, f"x int, y int, z int, {stats_schema}"
    )


def find_brightest_lines(image: DataFrame, radius: int = 3) -> DataFrame:
    """Return the `angle` and `line_sum` of the brightest of four in-plane lines through each voxel.

    `cross_sum` is the sum along the perpendicular line. Lines extend `radius` steps in both directions, and
    none of the four may contain a missing voxel. Ties go to the smallest angle.
    """
    angles = np.array(list(LINE_STEPS))
    lines = [
        np.outer(np.arange(-radius, radius + 1), (*step, 0))
        for step in LINE_STEPS.values()
    ]
    sentinel = -256 * len(lines[0])

    def line_kernel(tile: Tile) -> Iterator[Columns]:
        values = np.where(tile.values == MISSING, sentinel, tile.values)
        sums = np.stack(
            [sum(iter_shifted_arrays(values, line, sentinel)) for line in lines],
            axis=-1,
        )
        index = np.nonzero(tile.owns & (sums >= 0).all(axis=-1))
        sums = sums[index]
        rows = np.arange(len(sums))
        brightest = sums.argmax(axis=1)
        perpendicular = (brightest + 2) % len(lines)
        yield {
            **tile.locate(index),
            "angle": angles[brightest],
            "line_sum": sums[rows, brightest],
            "cross_sum": sums[rows, perpendicular],
        }

    schema = "x int, y int, z int, angle int, line_sum int, cross_sum int"
    return tile_voxels(image, (radius, radius, 0)).map(line_kernel, schema)


def filter_above_background(
    image: DataFrame,
    min_contrast: int,
    inner_box: Box = SMALL_BOX,
    outer_box: Box = FULL_BOX,
) -> DataFrame:
    """Keep voxels whose `inner_box` mean exceeds their `outer_box` mean by at least `min_contrast`.

    The rounded difference is returned as `value`. The inner mean smooths noise and hot pixels, and the outer mean
    corrects uneven illumination. Both ignore missing voxels, so voxels near borders and holes are still evaluated.
    """

    def subtract_background(tile: Tile) -> Iterator[Columns]:
        present = tile.values != MISSING
        brightness = np.where(present, tile.values, 0)
        signal, background = (
            box_sums(brightness, box) / np.maximum(box_sums(present, box), 1)
            for box in (inner_box, outer_box)
        )
        index = np.nonzero(tile.owns & present & (signal - background >= min_contrast))
        yield {
            **tile.locate(index),
            "value": np.rint(signal - background)[index].astype(np.int16),
        }

    return tile_voxels(image, outer_box.radius).map(
        subtract_background, "x int, y int, z int, value smallint"
    )


def find_inconsistent_distances(
    distances: DataFrame, rule: LabelRule = STANDARD_LABELS
) -> DataFrame:
    """Return voxels whose `stored_class` differs from the `expected_class` of their recomputed, rounded distance.

    Distances are measured to the nearest annotated voxel (distance 0). The search is limited to annotations
    close enough to rule out background.
    """
    radius = rule.background_min - 1
    max_squared = rule.background_min**2
    class_thresholds = [rule.foreground_max + 1, rule.background_min]

    def find_mismatches(tile: Tile) -> Iterator[Columns]:
        squared = np.where(tile.values == 0, 0, max_squared).astype(np.int32)
        for axis in range(3):
            steps = axis_offsets(axis, radius)
            candidates = [
                shifted + int(step @ step)
                for step, shifted in zip(
                    steps, iter_shifted_arrays(squared, steps, max_squared)
                )
            ]
            squared = np.minimum.reduce(candidates)
        expected = np.rint(np.sqrt(squared)).astype(np.int16)
        is_mismatch = np.digitize(expected, class_thresholds) != np.digitize(
            tile.values, class_thresholds
        )
        index = np.nonzero(tile.owns & (tile.values != MISSING) & is_mismatch)
        yield {
            **tile.locate(index),
            "value": tile.values[index],
            "expected": expected[index],
        }

    mismatches = tile_voxels(distances, (radius,) * 3).map(
        find_mismatches, "x int, y int, z int, value smallint, expected smallint"
    )
    classes = {
        "stored_class": rule.voxel_class(F.col("value")),
        "expected_class": rule.voxel_class(F.col("expected")),
    }
    return mismatches.withColumns(classes).drop("expected")
