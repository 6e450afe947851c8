"""Labels, extents and per-volume reports for voxel tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.box import Box
from linkvox.functions.voxels import (
    AXES,
    EXTENTS,
    STANDARD_LABELS,
    VOXEL_KEY,
    LabelRule,
    is_interior,
)
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.runs import BYTE_RUNS

CLASSES = ("foreground", "unknown", "background", "unlabeled")


def present_voxels(voxels: DataFrame) -> DataFrame:
    """Deduplicate voxels and drop those with a null value."""
    return _align_tables(value=voxels)


def known_voxels(distances: DataFrame, rule: LabelRule = STANDARD_LABELS) -> DataFrame:
    """Return the deduplicated voxels whose distance classifies them as foreground or background."""
    return present_voxels(distances.filter(rule.label(F.col("value")).isNotNull()))


def labelled_voxels(
    distances: DataFrame, rule: LabelRule = STANDARD_LABELS
) -> DataFrame:
    """Return the voxel key and `label` for each row of `known_voxels`."""
    return known_voxels(distances, rule).select(
        *VOXEL_KEY, rule.label(F.col("value")).alias("label")
    )


def align_voxels(image: DataFrame, distances: DataFrame) -> DataFrame:
    """Return `brightness` and `distance` for each voxel with a value in either table, with null for a missing side."""
    return _align_tables(brightness=image, distance=distances)


def _align_tables(**tables: DataFrame) -> DataFrame:
    voxels = BYTE_RUNS.unpack(BYTE_RUNS.pack(**tables))
    return voxels.withColumns({name: F.col(name).cast("smallint") for name in tables})


def volume_extents(voxels: DataFrame) -> DataFrame:
    """Return `(volume_id, nx, ny, nz)`, where each extent is the maximum coordinate of a non-null voxel plus one."""
    extents = [(F.max(axis) + 1).alias(extent) for axis, extent in zip(AXES, EXTENTS)]
    return voxels.filter(F.col("value").isNotNull()).groupBy("volume_id").agg(*extents)


def filter_interior_voxels(voxels: DataFrame, box: Box) -> DataFrame:
    """Return the deduplicated non-null voxels at least `box.radius` from every boundary of their volume."""
    with_extents = lookup(
        present_voxels(voxels), volume_extents(voxels), "volume_id", skewed_like=voxels
    )
    return with_extents.filter(is_interior(box)).drop(*EXTENTS)


def summarize_coverage(image: DataFrame, distances: DataFrame) -> DataFrame:
    """Count `matched`, `image_only` and `distance_only` voxels, `image_holes` and `surplus_rows` per volume.

    Only presence matters, so each run of 64 voxels along x is shuffled as a few bitmasks.
    """
    is_image = F.col("is_image")
    has_value = F.col("value").isNotNull()
    conditions = {
        "image_rows": is_image,
        "distance_rows": ~is_image,
        "image": is_image & has_value,
        "distances": ~is_image & has_value,
    }
    bit = F.expr("shiftleft(1L, x % 64)")
    bitmasks = (
        image.withColumn("is_image", F.lit(True))
        .unionByName(distances.withColumn("is_image", F.lit(False)))
        .groupBy("volume_id", F.expr("x div 64"), "y", "z")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(conditions["image"], F.col("x"))).alias("x"),
            *(
                F.bit_or(F.when(condition, bit).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )

    def count_bits(mask: Column | str) -> Column:
        return F.sum(F.bit_count(mask))

    matched_count = count_bits(F.col("image").bitwiseAND(F.col("distances")))
    volume_size = math.prod(
        F.max(F.when(F.col("image") != 0, F.col(axis))).cast("long") + 1
        for axis in AXES
    )
    return bitmasks.groupBy("volume_id").agg(
        matched_count.alias("matched"),
        (count_bits("image") - matched_count).alias("image_only"),
        (count_bits("distances") - matched_count).alias("distance_only"),
        F.coalesce(volume_size - count_bits("image"), F.lit(0)).alias("image_holes"),
        (F.sum("rows") - count_bits("image_rows") - count_bits("distance_rows")).alias(
            "surplus_rows"
        ),
    )


def count_interior_voxels(
    image: DataFrame,
    distances: DataFrame,
    boxes: Sequence[Box],
    rule: LabelRule = STANDARD_LABELS,
) -> DataFrame:
    """Count `interior` image voxels per volume and `box`, in total and by class. All boxes share one pass."""
    voxels = align_voxels(image, distances).filter(F.col("brightness").isNotNull())
    boxes_by_column = {f"fits_{box}": box for box in boxes}
    counts = (
        lookup(voxels, volume_extents(image), "volume_id", skewed_like=image)
        .withColumns({name: is_interior(box) for name, box in boxes_by_column.items()})
        .groupBy(
            "volume_id",
            rule.voxel_class(F.col("distance")).alias("class"),
            *boxes_by_column,
        )
        .count()
    )
    box_structs = [
        F.struct(
            F.lit(str(box)).alias("box"),
            F.when(F.col(name), F.col("count")).otherwise(0).alias("voxels"),
        )
        for name, box in boxes_by_column.items()
    ]
    class_counts = [
        F.sum(F.when(F.col("class") == name, F.col("voxels")).otherwise(0)).alias(name)
        for name in CLASSES
    ]
    return (
        counts.select("volume_id", "class", F.inline(F.array(*box_structs)))
        .groupBy("volume_id", "box")
        .agg(F.sum("voxels").alias("interior"), *class_counts)
    )


def project_depth(
    image: DataFrame, distances: DataFrame, rule: LabelRule = STANDARD_LABELS
) -> DataFrame:
    """Compute the maximum and mean intensity projections along z.

    Returns `max_value`, `max_z` (the lowest z with that value), `mean_value` and `foreground` for each
    `(volume_id, x, y)` in the image.
    """
    brightness = F.col("brightness")
    sort_key = F.shiftleft(brightness.cast("long"), 32) - F.col("z")
    return (
        align_voxels(image, distances)
        .groupBy("volume_id", "x", "y")
        .agg(
            F.max(brightness).alias("max_value"),
            F.max_by("z", sort_key).alias("max_z"),
            F.avg(brightness).alias("mean_value"),
            (F.min("distance") <= rule.foreground_max).alias("foreground"),
        )
        .filter(F.col("max_value").isNotNull())
    )
