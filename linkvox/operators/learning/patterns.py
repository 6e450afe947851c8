"""Unsupervised learning on neighbourhood vectors: PCA and k-means clustering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.vectors import to_matrix_chunks, to_matrix
from linkvox.operators.learning.moments import compute_moments_by_group, sum_arrays
from linkvox.operators.voxels.vectors import map_vectors

SEED_ROUNDS = 4
DRAWS_PER_CLUSTER = 4
# Prefilter cutoff on the sampling key before distance weighting. Roughly this fraction of records falls below it.
SAMPLING_KEY_THRESHOLD = 0.02


def compute_principal_components(records: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` principal components as `(component, vectors, variance, explained_share, loadings)`.

    Spark aggregates the covariance matrix over all `features`; its size depends only on the box. The result
    is empty unless there are at least two distinct vectors.
    """
    moments = compute_moments_by_group(records, F.lit(0)).get(0)
    rows = []
    if moments and np.trace(moments.scatter) > 0:
        covariance = moments.scatter / (moments.count - 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for variance, eigenvector in list(
            zip(np.maximum(eigenvalues, 0), eigenvectors.T)
        )[::-1][:k]:
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            explained_ratio = variance / np.trace(covariance)
            rows.append(
                (
                    len(rows) + 1,
                    moments.count,
                    float(variance),
                    float(explained_ratio),
                    loadings.tolist(),
                )
            )
    schema = "component int, vectors long, variance double, explained_share double, loadings array<double>"
    return records.sparkSession.createDataFrame(rows, schema)


def fit_kmeans(records: DataFrame, k: int = 8, tolerance: float = 0.03) -> np.ndarray:
    """Fit k-means to packed `features` and return `k` centroids in ascending order of intensity.

    Returns fewer centroids if there are fewer than `k` distinct vectors. Initialization and every iteration use
    the full dataset. There is no iteration limit: fitting stops only when no cluster is empty and the fraction
    of reassigned vectors is at most `tolerance`.
    """
    previous = None
    means = _init_centroids(records, k)
    while len(means):
        sums = sum_arrays(
            records,
            F.lit(0),
            _make_cluster_aggregator(means, means if previous is None else previous),
        )
        num_vectors, num_reassigned = sum(sums.values())[:2]
        if (
            previous is not None
            and len(sums) == len(means)
            and num_reassigned <= tolerance * num_vectors
        ):
            break
        previous = means
        means = np.array([total[2:] / total[0] for total in sums.values()])
        if len(means) < len(previous):
            means = np.vstack(
                [means, _sample_by_distance(records, means, len(previous) - len(means))]
            )
    return means[np.argsort(means.sum(axis=1), kind="stable")]


def assign_clusters(records: DataFrame, means: np.ndarray) -> DataFrame:
    """Replace `features` with `cluster`, the index of the nearest centroid."""
    return map_vectors(
        records,
        lambda vectors: _nearest(vectors, means).astype(np.int32),
        "cluster int",
    )


def centroids_to_table(means: np.ndarray) -> pa.Table:
    """Convert centroids to an Arrow table of `(cluster, mean)`."""
    schema = pa.schema({"cluster": pa.int32(), "mean": pa.list_(pa.float64())})
    return pa.table([range(len(means)), list(means)], schema=schema)


def _init_centroids(records: DataFrame, k: int) -> np.ndarray:
    """Initialize centroids with k-means|| (Bahmani et al., 2012), which finds distinct textures even if very rare.

    Candidates are sampled over a few passes, and one more pass weights each by the number of vectors nearest to it.
    Centroids are then selected greedily from the candidates to minimize the weighted sum of squared distances.
    """
    candidates = _sample_by_distance(records, np.empty((0, 0)), 1)
    rounds = 0
    if not len(candidates):
        return candidates
    while rounds < SEED_ROUNDS or len(candidates) < k:
        sampled = _sample_by_distance(records, candidates, DRAWS_PER_CLUSTER * k)
        if not len(sampled):
            break
        candidates = np.vstack([candidates, sampled])
        rounds = rounds + 1

    sums = sum_arrays(
        records, F.lit(0), _make_cluster_aggregator(candidates, candidates[:1])
    )
    weights = np.array([total[0] for total in sums.values()])
    distances = _squared_distances(candidates, candidates)
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    for _ in range(min(k, len(candidates))):
        selected.append((np.minimum(distances, min_distances) @ weights).argmin())
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]


def _sample_by_distance(
    records: DataFrame, means: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample records weighted by squared distance to the nearest centroid and return their distinct vectors.

    Each record's sampling key is an exponential variate derived from its hash, divided by its weight. The
    `sample_size` smallest keys are selected. Weights are bounded by the squared distance from black to white,
    so on large inputs they only need to be computed for records with a small unweighted key.
    """

    @F.arrow_udf("double")
    def min_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _squared_distances(chunk, means).min(axis=1)
                    for chunk in to_matrix_chunks(vectors)
                ]
            )
        )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(len(means)), *records.columns), 11) + 1
    ) / 2**53
    weight = min_distance.asNondeterministic()("features") if len(means) else F.lit(1)

    def collect_sample(df: DataFrame) -> pa.Table:
        keyed = df.select(
            "features", F.try_divide(-F.log(uniform), weight).alias("time")
        ).dropna()
        return keyed.orderBy("time", "features").limit(sample_size).toArrow()

    max_weight = means.shape[1] * 255**2 if len(means) else 1
    sample = collect_sample(records.filter(-F.log(uniform) <= SAMPLING_KEY_THRESHOLD))
    if (
        len(sample) < sample_size
        or sample["time"][-1].as_py() >= SAMPLING_KEY_THRESHOLD / max_weight
    ):
        sample = collect_sample(records)
    vectors = sample["features"].unique()
    return to_matrix(vectors).astype(float) if len(vectors) else means[:0]


def _squared_distances(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, rounding `means` to 1/1024 so results are exact and batch-independent."""
    vectors = vectors.astype(float)
    means = np.rint(means * 1024) / 1024
    return (
        np.einsum("ij,ij->i", vectors, vectors)[:, None]
        - 2 * vectors @ means.T
        + (means**2).sum(axis=1)
    )


def _nearest(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid index, omitting the per-vector constant term of `_squared_distances`."""
    means = np.rint(means * 1024) / 1024
    distances = vectors.astype(float, copy=False) @ (-2 * means.T)
    distances += (means**2).sum(axis=1)
    return distances.argmin(axis=1)


def _make_cluster_aggregator(means: np.ndarray, previous_means: np.ndarray):
    """Build a function that yields each cluster's size, number of reassigned vectors and vector sum."""

    def aggregate_clusters(
        vectors: np.ndarray, _: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        float_vectors = vectors.astype(float)
        labels = _nearest(float_vectors, means)
        reassigned = np.bincount(
            labels, labels != _nearest(float_vectors, previous_means)
        )
        sizes = np.bincount(labels)
        order = np.argsort(labels.astype(np.min_scalar_type(len(means))), kind="stable")
        for label, members in enumerate(
            np.split(vectors.take(order, axis=0), np.cumsum(sizes))
        ):
            if len(members):
                yield label, np.concatenate(
                    [
                        [len(members), reassigned[label]],
                        members.sum(axis=0, dtype=np.uint32),
                    ]
                )

    return aggregate_clusters
