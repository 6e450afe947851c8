"""Experiments that compare classifiers on held-out volumes.

Moments are additive, so all classifiers in a study are trained in one pass over the records and evaluated in another.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.box import ROTATION_ANGLES, Box
from linkvox.operators.learning.classifier import Classifier
from linkvox.operators.learning.features import FeatureSet
from linkvox.operators.learning.moments import Moments, compute_moments_by_group
from linkvox.operators.voxels.vectors import map_vectors

FOLDS = 3


def fold_of_volume(num_folds: int = FOLDS) -> Column:
    """Assign folds by volume to avoid data leakage, since neighbouring records share most of their values."""
    return F.pmod("volume_id", F.lit(num_folds)).cast("int")


def is_held_out() -> Column:
    """Return whether a record's volume belongs to the test set (fold 0)."""
    return fold_of_volume() == 0


def compare_boxes(
    records: DataFrame, box: Box, candidates: Sequence[Box], num_folds: int = FOLDS
) -> DataFrame:
    """Cross-validate a classifier per candidate box, using centre crops of `records` extracted with `box`.

    Returns `train_records` and the per-class counts of test records and correct predictions for each `box` and `fold`.
    """
    views = [
        (FeatureSet(candidate), box.cropped(candidate)) for candidate in candidates
    ]
    feature_ranges = pairwise(
        accumulate((features.width for features, _ in views), initial=0)
    )
    moments = compute_moments_by_group(
        records,
        2 * fold_of_volume(num_folds) + F.col("label"),
        lambda vectors: np.hstack(
            [features(vectors[:, crop]) for features, crop in views]
        ),
    )
    trials, metadata = [], []
    for (features, crop), bounds in zip(views, feature_ranges):
        for fold in range(num_folds):
            train_moments = {
                key: m.of_features(range(*bounds))
                for key, m in moments.items()
                if key // 2 != fold
            }
            by_label = [
                _merge_moments(
                    m for key, m in train_moments.items() if key % 2 == label
                )
                for label in (0, 1)
            ]
            trials.append((Classifier.from_moments(features, *by_label), crop))
            metadata.append(
                {
                    "box": str(features.box),
                    "fold": fold,
                    "train_records": _count_records(by_label),
                }
            )
    out_of_fold = _predict_trials(records, trials, metadata).filter(
        F.col("fold") == fold_of_volume(num_folds)
    )
    return _aggregate_confusion_counts(out_of_fold, "box", "fold")


def compare_augmentation(
    train_df: DataFrame, test_df: DataFrame, box: Box
) -> DataFrame:
    """Compare raw-vector classifiers trained with and without rotation augmentation.

    Both are evaluated on every 90-degree rotation of `test_df`. Returns `train_records` and the per-class counts
    of test records and correct predictions for each `augmented` and `rotation`. A rotation only permutes a vector,
    so the moments of rotated records are obtained by permuting the original moments.
    """
    features = FeatureSet(box, raw=True)
    moments = compute_moments_by_group(train_df, F.col("label"), features)
    trials, metadata = [], []
    for angles in ((0,), ROTATION_ANGLES):
        by_label = [
            _merge_moments(
                moments[label].of_features(box.turned(angle))
                for angle in angles
                if label in moments
            )
            for label in (0, 1)
        ]
        classifier = Classifier.from_moments(features, *by_label)
        for angle in ROTATION_ANGLES:
            trials.append((classifier, box.turned(angle)))
            metadata.append(
                {
                    "augmented": len(angles) > 1,
                    "rotation": angle,
                    "train_records": _count_records(by_label),
                }
            )
    return _aggregate_confusion_counts(
        _predict_trials(test_df, trials, metadata), "augmented", "rotation"
    )


def _merge_moments(moments: Iterable[Moments]) -> Moments | None:
    moments = list(moments)
    return reduce(Moments.__add__, moments) if moments else None


def _count_records(class_moments: Iterable[Moments | None]) -> int:
    return sum(m.count for m in class_moments if m)


def _predict_trials(
    records: DataFrame,
    trials: list[tuple[Classifier, np.ndarray]],
    metadata: list[dict],
) -> DataFrame:
    """Return one row per record and trial, with the trial's metadata and its `finds_foreground` prediction.

    Each trial pairs a classifier with the vector indices it takes as input.
    """

    def predict_batch(vectors: np.ndarray) -> pa.Array:
        predicted = np.column_stack(
            [
                classifier.margins(vectors[:, indices]) >= 0
                for classifier, indices in trials
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(predicted) + 1) * len(trials), predicted.ravel()
        )

    scored = map_vectors(
        records.select("volume_id", "label", "features"),
        predict_batch,
        "verdicts array<boolean>",
    )
    prediction_cols = F.posexplode("verdicts").alias("trial", "finds_foreground")
    metadata_cols = {
        name: F.lit([entry[name] for entry in metadata])[F.col("trial")]
        for name in metadata[0]
    }
    return scored.select("volume_id", "label", prediction_cols).withColumns(
        metadata_cols
    )


def _aggregate_confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    is_foreground = F.col("label") == 1
    predicted_foreground = F.col("finds_foreground")
    return predictions.groupBy(*keys, F.col("train_records").cast("long")).agg(
        F.count_if(is_foreground).alias("foreground"),
        F.count_if(~is_foreground).alias("background"),
        F.count_if(is_foreground & predicted_foreground).alias("true_foreground"),
        F.count_if(~is_foreground & ~predicted_foreground).alias("true_background"),
    )
