"""Axon centre line extraction based on brightness alone.

Each bright region is split into sections by hop distance from one of its endpoints. The section centroids
form a tree that follows bends and branches (the level-set skeleton of Verroust and Lazarus, 2000).
No step collects a whole axon into one task, so axons may be of any length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkvox.box import SMALL_BOX
from linkvox.functions.voxels import AXES, VOXEL_KEY
from linkvox.operators.ordering import with_position
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.filters import filter_above_background
from linkvox.operators.voxels.regions import count_hops, label_regions
from linkvox.storage.workspace import checkpoint

SECTION_HOPS = 3

# Minimum weight of a leaf section, as a fraction of its parent's weight.
MIN_END_WEIGHT = 0.15


def trace_centerlines(
    image: DataFrame, min_contrast: int = 13, min_elongation: float = 1.5
) -> DataFrame:
    """Trace axon centre lines and return one row per point.

    `axon` identifies the line within its volume by its start voxel. `position` numbers its points outwards from 1,
    and `parent_position` refers to the parent point, or is null at the root. `x`, `y` and `z` are fractional.
    `is_branch_point` flags points with multiple children. `length`, in voxels, and `branch_points` are per axon.

    Voxels must be at least `min_contrast` above the local background. A region is an axon if its length-to-thickness
    ratio is at least `min_elongation`. This drops blobs and noise, but keeps axons that only cross a scan corner.
    """
    sections = _build_sections(
        _count_hops_from_endpoint(filter_above_background(image, min_contrast))
    )
    points = with_position(
        _move_forks_back(_prune_spurs(sections)), ["level", "entry"], within=["region"]
    )
    step = F.sqrt(sum((F.col(axis) - F.col("previous")[axis]) ** 2 for axis in AXES))
    tree_cols = {
        "step": step,
        "parent_position": F.col("previous.position"),
        "is_branch_point": F.col("children") > 1,
    }
    points = checkpoint(_with_parent_and_child_count(points).withColumns(tree_cols))

    root_coords = F.when(
        F.col("level") == 0, F.concat_ws(",", *(f"entry.{axis}" for axis in AXES))
    )
    axons = points.groupBy("region").agg(
        F.max(root_coords).alias("axon"),
        F.sum("step").alias("length"),
        F.sqrt(F.try_divide(F.sum("voxels"), F.sum("step"))).alias("thickness"),
        F.count_if("is_branch_point").alias("branch_points"),
    )
    return lookup(
        points,
        axons.filter(F.col("length") >= min_elongation * F.col("thickness")),
        "region",
    ).select(
        "volume_id",
        "axon",
        "position",
        "parent_position",
        *AXES,
        "is_branch_point",
        "length",
        "branch_points",
    )


def _count_hops_from_endpoint(foreground: DataFrame) -> DataFrame:
    """Add each voxel's `region` and `hops` from the region's endpoint, the voxel farthest from an arbitrary seed."""
    regions = checkpoint(label_regions(foreground))

    def count_hops_from_max(voxels: DataFrame, sort_key: Column) -> DataFrame:
        seeded = lookup(
            voxels,
            voxels.groupBy("region").agg(F.max(sort_key).alias("seed")),
            "region",
        )
        hops = count_hops(seeded, sort_key == F.col("seed"))
        return checkpoint(hops.join(regions.drop("value"), VOXEL_KEY))

    return count_hops_from_max(
        count_hops_from_max(regions, F.struct(*AXES)), F.struct("hops", *AXES)
    )


def _build_sections(voxels: DataFrame) -> DataFrame:
    """Return the weighted centroid, `entry` voxel and `parent` of each connected `section` within a `level`."""
    level = F.floor(F.col("hops") / SECTION_HOPS).cast("int")
    sections = label_regions(voxels.withColumn("value", level), split_by_value=True)
    voxels = checkpoint(
        voxels.join(sections.toDF(*VOXEL_KEY, "level", "section"), VOXEL_KEY)
    )
    weight = F.col("value").cast("long") * F.col("value")
    centroids = voxels.groupBy("volume_id", "region", "section", "level").agg(
        *((F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis) for axis in AXES),
        F.sum(weight).alias("weight"),
        F.count("*").alias("voxels"),
        F.min(F.struct("hops", *AXES)).alias("entry"),
    )

    # A section's parent contains a voxel that is adjacent to its entry voxel and one hop closer to the root.
    entry = F.col("entry")
    adjacent = centroids.select(
        "volume_id", "section", entry, (entry["hops"] - 1).alias("hops")
    )
    for axis, radius in zip(AXES, SMALL_BOX.radius):
        adjacent = adjacent.withColumn(
            axis, F.explode(F.sequence(entry[axis] - radius, entry[axis] + radius))
        )
    candidates = adjacent.join(
        voxels.select(*VOXEL_KEY, "hops", F.col("section").alias("parent")),
        [*VOXEL_KEY, "hops"],
    )
    parents = candidates.groupBy("section").agg(
        F.min_by("parent", F.struct(*AXES)).alias("parent")
    )
    # Give each root a unique placeholder parent id that matches no section, to avoid skew on the null key.
    return centroids.join(parents, "section", "left").withColumn(
        "parent", F.coalesce("parent", F.bitwise_not("section"))
    )


def _with_parent_and_child_count(sections: DataFrame) -> DataFrame:
    """Add the parent's row as the `previous` struct and the child count as `children`."""
    sections = checkpoint(sections)
    parents = sections.select(
        F.col("section").alias("parent"), F.struct("*").alias("previous")
    )
    child_counts = sections.groupBy(F.col("parent").alias("section")).agg(
        F.count("*").alias("children")
    )
    return (
        sections.join(parents, "parent", "left")
        .join(child_counts, "section", "left")
        .fillna(0, "children")
    )


def _prune_spurs(sections: DataFrame) -> DataFrame:
    """Drop leaf sections that are spurs beside a non-leaf or heavier sibling, or faint blur past an axon's tip."""
    has_children = F.col("children") > 0
    sibling_window = Window.partitionBy("parent").orderBy(
        F.desc(has_children), F.desc("weight"), "entry"
    )
    is_tip = (F.row_number().over(sibling_window) == 1) & (
        F.col("weight") >= MIN_END_WEIGHT * F.col("previous.weight")
    )
    pruned = (
        _with_parent_and_child_count(sections)
        .withColumn("is_end", is_tip)
        .filter(has_children | F.col("is_end"))
    )
    return pruned.select(sections.columns)


def _move_forks_back(sections: DataFrame) -> DataFrame:
    """Move each branch point halfway towards its parent.

    Thick branches stay in contact after they diverge, so the detected branch point lies beyond the true one.
    """
    is_branch_point = (F.col("children") > 1) & F.col("previous").isNotNull()
    midpoint = {axis: (F.col(axis) + F.col("previous")[axis]) / 2 for axis in AXES}
    adjusted_coords = {
        axis: F.when(is_branch_point, midpoint[axis]).otherwise(F.col(axis))
        for axis in AXES
    }
    return (
        _with_parent_and_child_count(sections)
        .withColumns(adjusted_coords)
        .select(sections.columns)
    )
