"""Brightness thresholds and per-class brightness statistics for voxel classification.

There are only 256 brightness values, so all results are exact and computed from small histograms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.voxels import STANDARD_LABELS, LabelRule
from linkvox.operators.ordering import top_rows
from linkvox.operators.voxels.volumes import align_voxels

THRESHOLD_COUNT = 257


def evaluate_thresholds(
    image: DataFrame,
    distances: DataFrame,
    num_folds: int = 1,
    rule: LabelRule = STANDARD_LABELS,
) -> DataFrame:
    """Count the total and correctly predicted voxels of each class, per `fold` and `threshold` from 0 to 256.

    Voxels at or above the threshold are predicted as foreground. A volume's fold is its id modulo `num_folds`.
    """
    distance = F.col("distance")
    histogram = (
        align_voxels(image, distances)
        .filter(F.col("brightness").isNotNull())
        .groupBy(F.pmod("volume_id", F.lit(num_folds)).alias("fold"), "brightness")
        .agg(
            F.count_if(distance <= rule.foreground_max).alias("foreground"),
            F.count_if(distance >= rule.background_min).alias("background"),
        )
    )
    all_folds = image.sparkSession.range(num_folds, numPartitions=1).select(
        "id", F.lit(0), F.lit(0), F.lit(0)
    )
    meets_threshold = F.col("brightness") >= F.col("threshold")
    return (
        histogram.union(all_folds)
        .withColumn(
            "threshold", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_COUNT - 1)))
        )
        .groupBy(F.col("fold").cast("int").alias("fold"), "threshold")
        .agg(
            F.sum("foreground").alias("foreground"),
            F.sum("background").alias("background"),
            F.sum(F.when(meets_threshold, F.col("foreground")).otherwise(0)).alias(
                "true_foreground"
            ),
            F.sum(F.when(meets_threshold, 0).otherwise(F.col("background"))).alias(
                "true_background"
            ),
        )
    )


def sweep_thresholds(image: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the confusion matrix counts for each brightness threshold across all volumes."""
    return evaluate_thresholds(image, distances).select(
        "threshold",
        "true_foreground",
        (F.col("foreground") - F.col("true_foreground")).alias("missed_foreground"),
        "true_background",
        (F.col("background") - F.col("true_background")).alias("false_foreground"),
    )


def cross_validate_threshold(
    image: DataFrame, distances: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return each fold's `evaluate_thresholds` row for the threshold with the best mean recall on the other folds."""

    def sum_training_folds(name: str) -> Column:
        return (F.sum(name).over(Window.partitionBy("threshold")) - F.col(name)).cast(
            "decimal(18,0)"
        )

    foreground = sum_training_folds("foreground")
    background = sum_training_folds("background")
    # Scale the sum of both recalls by their common denominator, so that ties compare exactly.
    score = (
        sum_training_folds("true_foreground") * background
        + sum_training_folds("true_background") * foreground
    )
    is_valid_fold = (
        (foreground > 0)
        & (background > 0)
        & (F.col("foreground") + F.col("background") > 0)
    )
    scored = (
        evaluate_thresholds(image, distances, num_folds)
        .withColumn("merit", F.when(is_valid_fold, score))
        .dropna()
    )
    return top_rows(scored, [F.desc("merit"), "threshold"], 1, within=["fold"]).drop(
        "merit", "position"
    )


def class_quantiles(
    image: DataFrame,
    distances: DataFrame,
    percents: Sequence[int],
    rule: LabelRule = STANDARD_LABELS,
) -> DataFrame:
    """Return nearest-rank brightness percentiles as `(volume_id, voxel_class, percent, voxels, brightness)`."""
    window = Window.partitionBy("volume_id", "voxel_class")
    count_cols = {
        "voxels": F.sum("count").over(window),
        "covered": F.sum("count").over(window.orderBy("brightness")),
    }
    return (
        align_voxels(image, distances)
        .filter(F.col("brightness").isNotNull())
        .groupBy(
            "volume_id",
            rule.voxel_class(F.col("distance")).alias("voxel_class"),
            "brightness",
        )
        .count()
        .withColumns(count_cols)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(F.col("covered") * 100 >= F.col("voxels") * F.col("percent"))
        .groupBy("volume_id", "voxel_class", "percent", "voxels")
        .agg(F.min("brightness").alias("brightness"))
    )
