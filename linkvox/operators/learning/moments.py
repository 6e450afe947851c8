"""Vector sums and moments, partially aggregated within each task and then merged by Spark."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.vectors import to_matrix_chunks

PartialSumFunction = Callable[
    [np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray]]
]


def sum_arrays(
    records: DataFrame, group_col: Column, partial_sum_fn: PartialSumFunction
) -> dict[int, np.ndarray]:
    """Sum by key the 1-D arrays that `partial_sum_fn(vectors, groups)` yields for each batch of `features`.

    The totals are collected to the driver, so keys must have low cardinality (labels, folds or clusters).
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            groups = batch["group"].to_numpy()
            for vectors in to_matrix_chunks(batch["features"]):
                for key, array in partial_sum_fn(vectors, groups[: len(vectors)]):
                    totals[key] = totals.get(key, 0.0) + array
                groups = groups[len(vectors) :]
        for key, total in totals.items():
            yield pa.record_batch(
                {
                    "key": np.full(len(total), int(key)),
                    "index": np.arange(len(total)),
                    "sum": total,
                }
            )

    keyed = records.select(group_col.alias("group"), "features")
    partial_sums = keyed.mapInArrow(
        aggregate_partition, "key long, index long, sum double"
    )
    totals = (
        partial_sums.groupBy("key", "index")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("index")
    )
    keys = totals["key"].to_numpy()
    sums = totals["sum"].to_numpy()
    return {int(key): sums[keys == key] for key in np.unique(keys)}


@dataclass(frozen=True)
class Moments:
    """Sum of the outer products `v v^T` over a set of records, where `v = [1, *features]`.

    Moments are additive: summing those of several sets of records gives the moments of their union.
    """

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    def of_features(self, indices: Iterable[int]) -> "Moments":
        """Return the moments of the features at `indices`, in that order."""
        selected = [0, *(index + 1 for index in indices)]
        return Moments(self.products[np.ix_(selected, selected)])

    @property
    def count(self) -> int:
        return round(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.products[0, 1:] / self.count

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: the sum of outer products of deviations from the mean."""
        return self.products[1:, 1:] - np.outer(self.products[0, 1:], self.mean)


def compute_moments_by_group(
    records: DataFrame,
    group_col: Column,
    feature_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> dict[int, Moments]:
    """Compute the moments of `feature_fn(vectors)` for each value of the integer `group_col` in a single pass."""

    def compute_gram_matrices(
        vectors: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        features = np.column_stack([np.ones(len(vectors)), feature_fn(vectors)])
        for key in np.unique(groups):
            rows = features[groups == key]
            yield key, (rows.T @ rows).ravel()

    sums = sum_arrays(records, group_col, compute_gram_matrices)
    return {
        key: Moments(flat.reshape(math.isqrt(len(flat)), -1))
        for key, flat in sums.items()
    }
