"""Queries that profile decoded scans and detect structures in them."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.box import FULL_BOX, SMALL_BOX, Box
from linkvox.operators.voxels.brightness import class_quantiles, sweep_thresholds
from linkvox.operators.voxels.centerlines import trace_centerlines
from linkvox.operators.voxels.distance_maps import compute_distance_transform
from linkvox.operators.voxels.filters import (
    find_brightest_lines,
    find_inconsistent_distances,
    compute_local_contrast,
)
from linkvox.operators.voxels.neighborhoods import class_means, build_tiles_for_box
from linkvox.operators.voxels.planes import build_dense_planes
from linkvox.operators.voxels.regions import (
    apply_hysteresis_threshold,
    measure_axons,
    classify_bright_regions,
)
from linkvox.operators.voxels.scoring import score_axons
from linkvox.operators.voxels.volumes import (
    summarize_coverage,
    count_interior_voxels,
    project_depth,
)
from linkvox.queries.inputs import load_voxel_tables
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder, write_table

YIELD_BOXES = (SMALL_BOX, FULL_BOX, Box(43, 43, 15))


def pack_voxel_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack image voxels into dense byte planes in stack storage order, write them to a table and return them."""
    return write_table(
        build_dense_planes(read_table(spark, sf_dir, "image_voxels")),
        new_work_folder(spark, "planes"),
    )


def voxel_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each volume's image and distance voxels are complete and aligned."""
    return summarize_coverage(*load_voxel_tables(spark, sf_dir))


def training_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count interior voxels per volume and class for three box sizes, without extracting feature vectors."""
    return count_interior_voxels(*load_voxel_tables(spark, sf_dir), YIELD_BOXES)


def brightness_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how well each brightness threshold separates foreground from background."""
    return sweep_thresholds(*load_voxel_tables(spark, sf_dir))


def brightness_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th brightness percentiles per volume and class to identify dim scans."""
    return class_quantiles(*load_voxel_tables(spark, sf_dir), percents=(5, 50, 95))


def neighborhood_contrast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each voxel's 21x21x7 neighbourhood statistics and flag voxels with high local contrast."""
    return compute_local_contrast(read_table(spark, sf_dir, "image_voxels"))


def line_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the direction and brightness of the brightest seven-voxel line through each voxel."""
    return find_brightest_lines(read_table(spark, sf_dir, "image_voxels"))


def depth_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each scan's maximum intensity projection, overlaid with the ground-truth foreground."""
    return project_depth(*load_voxel_tables(spark, sf_dir))


def distance_label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find voxels whose stored distance implies a different class than the expert annotations do."""
    return find_inconsistent_distances(read_table(spark, sf_dir, "distance_voxels"))


def rebuild_distance_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute distances from the expert annotations, write them to a voxel table for labelling and return them."""
    distances = compute_distance_transform(read_table(spark, sf_dir, "distance_voxels"))
    return write_table(distances, new_work_folder(spark, "distances"))


def class_mean_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean 21x21x7 neighbourhood of the foreground and background classes."""
    return class_means(
        build_tiles_for_box(FULL_BOX, *load_voxel_tables(spark, sf_dir)), FULL_BOX
    )


def axon_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the size and extent of each axon (connected component) in the ground-truth foreground."""
    return measure_axons(read_table(spark, sf_dir, "distance_voxels"))


def bright_blots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each connected bright region as overlapping an axon or as an isolated blob."""
    return classify_bright_regions(*load_voxel_tables(spark, sf_dir))


def grow_foreground(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment the foreground without labels using hysteresis thresholding."""
    return apply_hysteresis_threshold(read_table(spark, sf_dir, "image_voxels"))


def score_segmentation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each ground-truth axon, report whether `grow_foreground` misses it, splits it or merges it with others."""
    image, distances = load_voxel_tables(spark, sf_dir)
    return score_axons(apply_hysteresis_threshold(image), distances)


def trace_axon_centerlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered points of each axon's centreline, with the axon's length and branch points."""
    return trace_centerlines(read_table(spark, sf_dir, "image_voxels"))
