"""Invariant checks for queries without a unique expected result. Each function is named after its query."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
from pytest import approx

from linkvox.queries.common_sql import LISTED_CTE
from tests.support import plain_links
from tests.support.tables import ReferenceTables


def pagerank_converged(rows: list[tuple], tables: ReferenceTables):
    assert len(rows) == len(tables.true_ranks)
    assert {page: rank for page, rank, _ in rows} == approx(
        tables.true_ranks, rel=0.001
    )
    assert len({iterations for *_, iterations in rows}) <= 1


def top_pages_approx(rows: list[tuple], tables: ReferenceTables):
    true_ranks = tables.true_ranks
    expected_top = plain_links.top(tables.true_ranks)
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]), reverse=True)
    assert [position for _, position, _ in sorted_rows] == [
        position for position, *_ in expected_top
    ]
    for page, _, estimate in rows:
        assert (
            estimate == approx(true_ranks[page], rel=0.1)
            and true_ranks[page] >= 0.8 * expected_top[-1][2]
        )
    assert {
        page for _, page, rank in expected_top if rank > 1.25 * expected_top[-1][2]
    } <= {page for page, *_ in rows}


def rank_quantiles_approx(rows: list[tuple], tables: ReferenceTables):
    ranks_by_run = dict(
        tables.rows(
            f"WITH {LISTED_CTE} SELECT run_date, list(rank ORDER BY rank) FROM listed GROUP BY ALL"
        )
    )
    assert sorted(row[:2] for row in rows) == sorted(
        product(ranks_by_run, (500, 900, 990, 999))
    )
    for run, per_mille, page_count, rank in rows:
        positions = np.flatnonzero(np.array(ranks_by_run[run]) == rank) + 1
        assert (
            page_count == len(ranks_by_run[run])
            and np.abs(positions - page_count * per_mille / 1000).min()
            <= 0.0005 * page_count + 1
        )


def inlink_counts_approx(rows: list[tuple], tables: ReferenceTables):
    expected_counts = tables.rows(
        "SELECT dst, count(*) FROM page_links WHERE src <> dst GROUP BY dst"
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_counts)
    for page, _, source_count in rows:
        assert source_count >= 1 and source_count == approx(
            len(tables.crawl.sources[page]), rel=0.05, abs=2
        )


def frequent_targets_approx(rows: list[tuple], tables: ReferenceTables):
    frequency = dict(
        tables.rows(
            "SELECT dst, count(*) FROM page_links WHERE dst IS NOT NULL GROUP BY dst"
        )
    )
    total = sum(frequency.values())
    assert {page for page, count in frequency.items() if count >= 0.001 * total} <= {
        page for page, *_ in rows
    }
    for page, total_rows, estimate in rows:
        assert total_rows == total and frequency[page] >= 0.0005 * total >= abs(
            estimate - frequency[page]
        )


def page_reach_approx(rows: list[tuple], tables: ReferenceTables):
    targets = tables.crawl.targets
    assert sorted(row[:2] for row in rows) == sorted(
        (page, len(targets[page])) for page in tables.crawl.nodes
    )
    assert all(reach == 1 for _, out_degree, reach in rows if not out_degree)
    exact_reach = {
        page: len(plain_links.bfs_depths([page], targets.__getitem__, limit=3))
        for page in tables.crawl.nodes
    }
    assert {page: reach for page, _, reach in rows} == approx(exact_reach, rel=0.2)
    assert sum(reach for *_, reach in rows) == approx(
        sum(exact_reach.values()), rel=0.05
    )


def link_communities(rows: list[tuple], tables: ReferenceTables):
    graph = tables.crawl
    assert sorted(page for page, *_ in rows) == sorted(graph.nodes)
    ranks = plain_links.pagerank(graph.nodes, graph.links)
    ranks_by_community = defaultdict(dict)
    for page, community, *_ in rows:
        ranks_by_community[community][page] = ranks[page]
    stats = {
        name: (plain_links.top(members, 1)[0][1], len(members), sum(members.values()))
        for name, members in ranks_by_community.items()
    }
    assert all(row[1:4] == approx(stats[row[1]]) for row in rows)
    if graph.links:
        assert graph.modularity({page: name for page, name, *_ in rows}) > (
            0.52 if len(rows) > 1000 else 0.3
        )


def trace_axon_centerlines(rows: list[tuple], tables: ReferenceTables):
    axons = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[2]):
        axons[row[:2]].append(row)
    for points in axons.values():
        assert [point[2] for point in points] == list(range(1, len(points) + 1))
        assert points[0][3] is None and all(point[3] < point[2] for point in points[1:])
        child_counts = Counter(point[3] for point in points)
        assert all(point[7] == (child_counts[point[2]] > 1) for point in points)
        length = sum(
            np.linalg.norm(np.subtract(point[4:7], points[point[3] - 1][4:7]))
            for point in points[1:]
        )
        assert all(
            point[8:] == approx((length, sum(p[7] for p in points))) for point in points
        )

    if _has_bright_axons(tables):
        nearest_voxels = [(row[0], *map(round, row[4:7])) for row in rows]
        assert (
            np.mean(
                [
                    tables.distances[key] <= 2
                    for key in nearest_voxels
                    if key in tables.distances
                ]
            )
            > 0.85
        )
        offsets = [(0, *offset) for offset in product(range(-2, 3), repeat=3)]
        covered = {
            tuple(neighbor)
            for key in nearest_voxels
            for neighbor in np.add(key, offsets).tolist()
        }
        annotated_voxels = [
            key
            for key, value in tables.distances.items()
            if value == 0 and key in tables.image
        ]
        assert np.mean([key in covered for key in annotated_voxels]) > 0.75


def foreground_classifier(rows: list[tuple], tables: ReferenceTables):
    records = [
        (volume_id, *record[:4])
        for volume_id, records in tables.stack_records.items()
        for record in records
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        record for record in records if record[0] % 3 == 0
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    labels = [row[4] for row in rows]
    if (
        _has_bright_axons(tables)
        and _has_min_per_class(25, labels)
        and _has_min_per_class(200, [row[4] for row in records if row[0] % 3])
    ):
        intensities = [tables.pairs[row[0]][0][row[1:4]] for row in rows]
        assert _roc_auc(labels, [row[5] for row in rows]) > max(
            0.9, _roc_auc(labels, intensities)
        )
        assert _balanced_accuracy(rows) >= 0.75


def segment_volumes(rows: list[tuple], tables: ReferenceTables):
    assert (
        len(rows) == len(tables.labels)
        and {row[:4]: row[4] for row in rows} == tables.labels
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    _assert_consistent_per_vector(rows, tables)
    if _has_bright_axons(tables) and _has_min_per_class(500, tables.labels.values()):
        assert _balanced_accuracy(rows) >= 0.85
        unlabeled = [row for row in rows if row[4] is None]
        background, foreground = (
            [tables.image[row[:4]] for row in unlabeled if row[6] == predicted]
            for predicted in (0, 1)
        )
        assert np.mean(foreground) > np.mean(background)


def classifier_cross_validation(rows: list[tuple], tables: ReferenceTables):
    counts = _fold_counts(tables)
    fold_sizes = {fold: (counts[fold, 1], counts[fold, 0]) for fold, _ in counts}
    shapes = ("1x1x1", "3x3x3", "5x5x3")
    expected = [
        (shape, fold, counts.total() - sum(size), *size)
        for shape in shapes
        for fold, size in fold_sizes.items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    if _has_bright_axons(tables) and len(counts) == 6 and min(counts.values()) >= 100:
        baseline_recall, *neighborhood_recalls = (
            _mean_recall([row for row in rows if row[0] == shape]) for shape in shapes
        )
        assert (
            min(neighborhood_recalls) >= 0.8
            and max(neighborhood_recalls) > baseline_recall
        )


def rotation_benefit(rows: list[tuple], tables: ReferenceTables):
    counts = _fold_counts(tables)
    test_counts = (counts[0, 1], counts[0, 0])
    train_counts = [counts[1, label] + counts[2, label] for label in (0, 1)]
    expected = [
        (rotations > 1, angle, rotations * sum(train_counts), *test_counts)
        for rotations in (1, 4)
        for angle in (0, 90, 180, 270)
    ]
    assert sorted(row[:5] for row in rows) == (expected if sum(test_counts) else [])
    if _has_bright_axons(tables) and min(*test_counts, *train_counts) >= 100:
        accuracies = [_mean_recall([row]) for row in rows if row[0]]
        assert min(accuracies) >= 0.8 and np.ptp(accuracies) <= 0.05


def neighborhood_components(rows: list[tuple], tables: ReferenceTables):
    assert sorted(row[0] for row in rows) == (
        list(range(1, 9)) if tables.vectors else []
    )
    if rows:
        covariance = np.cov(np.array(list(tables.vectors.values())).T)
        _, counts, variances, variance_ratios, loadings = map(
            np.array, zip(*sorted(rows))
        )
        assert set(counts) == {len(tables.vectors)}
        assert variances == approx(np.linalg.eigvalsh(covariance)[:-9:-1])
        assert variance_ratios == approx(variances / covariance.trace())
        assert loadings @ loadings.T == approx(np.eye(8), abs=1e-9)
        assert covariance @ loadings.T == approx(loadings.T * variances, abs=1e-6)


def neighborhood_clusters(rows: list[tuple], tables: ReferenceTables):
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, tables.image[key]) for key in tables.vectors
    )
    _assert_consistent_per_vector(rows, tables)
    if len(rows) >= 1000:
        vectors = np.array([tables.vectors[row[:4]] for row in rows])
        clusters = np.array([row[5] for row in rows])
        assert set(clusters) == set(range(8))
        centroids = [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
        squared_distances = np.array(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        assert np.mean(squared_distances.argmin(axis=0) == clusters) >= 0.9
        assert (
            squared_distances[clusters, np.arange(len(rows))].sum()
            <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def _has_bright_axons(tables: ReferenceTables) -> bool:
    """Return whether annotated voxels average more than twice the mean image intensity.

    Without that contrast there is no signal to learn or trace.
    """
    intensities = [
        tables.image[key]
        for key, value in tables.distances.items()
        if value == 0 and key in tables.image
    ]
    return bool(intensities) and np.mean(intensities) > 2 * np.mean(
        list(tables.image.values())
    )


def _has_min_per_class(min_count: int, labels) -> bool:
    counts = Counter(labels)
    return min(counts[0], counts[1]) >= min_count


def _fold_counts(tables: ReferenceTables) -> Counter:
    return Counter(
        (key[0] % 3, label) for key, label in tables.labels.items() if label is not None
    )


def _assert_consistent_per_vector(rows: list[tuple], tables: ReferenceTables) -> None:
    vector_predictions = {(tables.vectors[row[:4]].tobytes(), row[5]) for row in rows}
    assert len(vector_predictions) == len(dict(vector_predictions))


def _roc_auc(labels: list[int], scores: list[float]) -> float:
    positive_ranks = pd.Series(scores).rank()[np.array(labels) == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labels) - len(positive_ranks)
    )


def _balanced_accuracy(predictions: list[tuple]) -> float:
    return np.mean(
        [
            np.mean([row[6] == label for row in predictions if row[4] == label])
            for label in (0, 1)
        ]
    )


def _mean_recall(confusion_rows: list[tuple]) -> float:
    positives, negatives, true_positives, true_negatives = np.sum(
        [row[3:] for row in confusion_rows], axis=0
    )
    return (true_positives / positives + true_negatives / negatives) / 2
