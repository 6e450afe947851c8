"""Foreground (label 1) versus background (label 0) classification with Fisher's linear discriminant."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkvox.box import Box
from linkvox.operators.learning.features import FeatureSet
from linkvox.operators.learning.moments import Moments, compute_moments_by_group
from linkvox.operators.voxels.vectors import map_vectors

# Added to each variance (in squared intensity units) so constant or collinear features cannot cause a singular matrix.
RIDGE_PENALTY = 0.01

_MODEL_SCHEMA = "box string, raw boolean, weights array<double>, intercept double"


@dataclass(frozen=True)
class Classifier:
    """Linear classifier that predicts foreground when the weighted feature sum plus the intercept is non-negative."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    @classmethod
    def from_moments(
        cls,
        features: FeatureSet,
        background: Moments | None,
        foreground: Moments | None,
    ) -> "Classifier":
        """Fit a classifier from per-class moments. If only one class is present, it is always predicted.

        Classes are weighted equally regardless of class imbalance. The decision boundary is the same number of
        standard deviations from each class mean, because foreground has much higher variance than background.
        """
        if background is None or foreground is None:
            return cls(features, np.zeros(features.width), 1.0 if foreground else -1.0)
        class_moments = background, foreground
        covariances = [
            m.scatter / m.count + RIDGE_PENALTY * np.eye(features.width)
            for m in class_moments
        ]
        weights = np.linalg.solve(
            sum(covariances) / 2, foreground.mean - background.mean
        )
        stddevs = np.sqrt(
            [weights @ covariance @ weights for covariance in covariances]
        )
        boundary = np.average(
            [weights @ m.mean for m in class_moments],
            weights=1 / np.maximum(stddevs, 1e-12),
        )
        return cls(features, weights, -float(boundary))

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's margin, summing in a fixed order so the result is independent of batching."""
        return (
            sum(
                weight * column
                for weight, column in zip(self.weights, self.features(vectors).T)
            )
            + self.intercept
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Replace `features` with a `score` in [0, 1] and a `predicted` label, which is 1 when `score` >= 0.5."""
        margins = map_vectors(records, self.margins, "margin double")
        scored = margins.withColumn("score", 1 / (1 + F.exp(-F.col("margin")))).drop(
            "margin"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new single-row Parquet table."""
        values = str(self.features.box), self.features.raw, self.weights, self.intercept
        row = pa.table(
            [[value] for value in values], names=StructType.fromDDL(_MODEL_SCHEMA).names
        )
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by `save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            FeatureSet(Box.parse(row["box"]), row["raw"]),
            np.array(row["weights"]),
            row["intercept"],
        )


def train_classifier(records: DataFrame, features: FeatureSet) -> Classifier:
    """Fit a classifier to all `records(label, features)` in a single pass."""
    moments_by_label = compute_moments_by_group(records, F.col("label"), features)
    return Classifier.from_moments(
        features, moments_by_label.get(0), moments_by_label.get(1)
    )
