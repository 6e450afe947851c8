"""Per-axon evaluation of a segmentation against ground-truth annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.voxels import AXES, STANDARD_LABELS, VOXEL_KEY, LabelRule
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.regions import label_regions
from linkvox.storage.workspace import store


def score_axons(
    segmentation: DataFrame, distances: DataFrame, rule: LabelRule = STANDARD_LABELS
) -> DataFrame:
    """Score the segments (connected regions) of any foreground voxel table against the ground-truth axons.

    Returns one row per axon: its first voxel, its size in `voxels`, the number of voxels `found` in a segment,
    the number of overlapping segments (`pieces`), the number of other axons those segments overlap (`fused_with`),
    and the highest intersection over union with any segment (`best_overlap`).
    """
    axons = label_regions(
        distances.filter(F.col("value") <= rule.foreground_max)
    ).withColumnRenamed("region", "axon")
    segments = label_regions(
        segmentation.withColumn("value", F.lit(0))
    ).withColumnRenamed("region", "segment")
    overlaps = store(
        axons.join(segments, VOXEL_KEY)
        .groupBy("axon", "segment")
        .agg(F.count("*").alias("common"))
    )
    first_voxel = F.min(F.struct("z", "y", "x"))
    coords = [first_voxel[axis].alias(axis) for axis in AXES]
    axon_stats = store(
        axons.groupBy("volume_id", "axon").agg(*coords, F.count("*").alias("voxels"))
    )

    overlaps_with_sizes = lookup(
        overlaps, segments.groupBy("segment").count(), "segment"
    )
    scores = (
        lookup(overlaps_with_sizes, axon_stats.select("axon", "voxels"), "axon")
        .groupBy("axon")
        .agg(
            F.sum("common").alias("found"),
            F.count("*").alias("pieces"),
            F.max(
                F.col("common") / (F.col("voxels") + F.col("count") - F.col("common"))
            ).alias("best_overlap"),
        )
    )
    scored_axons = (
        axon_stats.join(scores, "axon", "left")
        .join(_count_merged_axons(overlaps), "axon", "left")
        .fillna(0)
    )
    return scored_axons.select(
        *VOXEL_KEY, "voxels", "found", "pieces", "fused_with", "best_overlap"
    )


def _count_merged_axons(overlaps: DataFrame) -> DataFrame:
    """Return `(axon, fused_with)`, avoiding a quadratic self-join when one segment covers a whole volume.

    Each axon reuses the count of its `main` segment (the one with the most axons) and adds only the extra axons
    that its other segments overlap. This is computed once per `kind`, a hash of the axon's set of shared segments.
    """
    multi_axon_segments = (
        overlaps.groupBy("segment").agg(F.count("*").alias("axons")).filter("axons > 1")
    )
    shared_overlaps = store(lookup(overlaps, multi_axon_segments, "segment"))
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "segment")) for seed in range(2))
    )
    axons = shared_overlaps.groupBy("axon").agg(
        fingerprint.alias("kind"), F.max(F.struct("axons", "segment")).alias("main")
    )
    representatives = axons.groupBy("kind", "main").agg(F.min("axon").alias("axon"))
    other_segments = (
        lookup(shared_overlaps, representatives, "axon")
        .filter("segment != main.segment")
        .select("kind", "main", "segment")
    )
    candidates = (
        other_segments.join(shared_overlaps, "segment")
        .select("kind", "main.segment", "axon")
        .distinct()
    )
    extra_counts = (
        candidates.join(shared_overlaps, ["segment", "axon"], "left_anti")
        .groupBy("kind")
        .count()
    )
    merged_count = F.col("main.axons") - 1 + F.coalesce("count", F.lit(0))
    return lookup(axons, extra_counts, "kind", "left").select(
        "axon", merged_count.alias("fused_with")
    )
