from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkvox.operators.voxels import regions
from linkvox.operators.voxels.centerlines import trace_centerlines
from linkvox.operators.voxels.distance_maps import compute_distance_transform
from linkvox.operators.voxels.regions import count_hops, label_regions
from linkvox.operators.voxels.scoring import score_axons
from tests.support import plain_voxels
from tests.support.built_tables import voxel_rows
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def maze() -> list[tuple]:
    """Return voxel rows for two volumes: sparse random noise and a serpentine path spanning several tiles."""
    rng = np.random.default_rng(5)
    sparse_volume = np.where(
        rng.random((14, 13, 6)) < 0.13, rng.integers(0, 2, (14, 13, 6)), -1
    )
    path_volume = np.full((12, 5, 1), -1)
    path_volume[:, ::2] = path_volume[11, 1] = path_volume[0, 3] = 0
    return voxel_rows(1, sparse_volume) + voxel_rows(2, path_volume)


@pytest.mark.parametrize("split_by_value", [False, True])
def test_connected_components_are_merged_across_tiles(frame, maze, split_by_value):
    voxels_by_region = defaultdict(list)
    for *key, _, region in collect_rows(
        label_regions(frame("image_voxels", maze * 2), split_by_value, shape=(4, 3, 2))
    ):
        voxels_by_region[region].append(tuple(key))
    value_groups = [{0}, {1}] if split_by_value else [{0, 1}]
    key_sets = [
        {row[:4] for row in maze if row[4] in values} for values in value_groups
    ]
    expected = [
        region
        for keys in key_sets
        for region in plain_voxels.connected_components(keys).values()
    ]
    assert sorted(map(sorted, voxels_by_region.values())) == sorted(
        map(sorted, expected)
    )


def test_hops_are_counted_across_tiles(frame, maze):
    values = {row[:4]: row[4] for row in maze}
    expected = plain_voxels.hop_counts(
        [key for key in values if key[1] + key[2] < 3], values
    )
    actual = count_hops(
        frame("image_voxels", maze), F.col("x") + F.col("y") < 3, shape=(5, 4, 3)
    )
    assert_same_rows(
        actual, [(*key, values[key], hops) for key, hops in expected.items()]
    )
    assert max(expected.values()) > 10


def test_later_passes_recompute_only_tiles_on_propagation_path(frame, monkeypatch):
    volume = np.full((24, 40, 8), -1)
    volume[:, 4::2, ::2], volume[:, 1, 1], volume[0, 1, 1] = 1, 0, 1
    tiles_per_pass = []
    recompute_tiles = regions._resettled

    def record_and_recompute(tiles):
        tiles_per_pass.append(collect_rows(tiles.select("tile.y")))
        return recompute_tiles(tiles)

    monkeypatch.setattr(regions, "_resettled", record_and_recompute)
    actual = count_hops(
        frame("image_voxels", voxel_rows(1, volume)),
        F.col("value") == 1,
        shape=(4, 4, 4),
    )
    assert_same_rows(
        actual.filter("hops > 0").select("x", "hops"), [(x, x) for x in range(1, 24)]
    )
    assert (
        len(tiles_per_pass) > 5
        and set(sum(tiles_per_pass, [])) == {(0,)}
        and max(map(len, tiles_per_pass[:-1])) <= 2
    )


def test_distance_transform_is_exact_across_tiles_chunks_and_gaps(frame, monkeypatch):
    monkeypatch.setattr("linkvox.operators.voxels.distance_maps.STRETCH_VOXELS", 200)
    rng, voxels = np.random.default_rng(7), {}
    for volume_id, extents in enumerate(
        [(900, 9, 5), (5, 900, 9), (9, 5, 900), (40, 40, 40)]
    ):
        coords = rng.integers(extents, size=(700, 3)).tolist()
        voxels.update(
            {(volume_id, *coord): 9 for coord in coords}
            | {(volume_id, *coord): 0 for coord in coords[:2]}
        )
    voxels[9, 1, 2, 3] = 4
    expected = list(plain_voxels.distances_to_marks(voxels))
    rows = [(*key, value) for key, value in voxels.items()] * 2 + [(9, 0, 0, 0, None)]
    assert_same_rows(
        compute_distance_transform(frame("distance_voxels", rows), shape=(16, 8, 7)),
        expected,
    )
    assert {0, 254, 255} <= {row[-1] for row in expected}


def test_axons_merged_by_multiple_segments_are_counted_once(frame):
    axons = {(1, x, y, 0) for x in range(0, 16, 2) for y in range(9)}
    segment_xs_by_y = {0: range(7), 2: range(4, 9), 4: range(6, 11), 6: [12], 8: [12]}
    segments = {(1, x, y, 0) for y, xs in segment_xs_by_y.items() for x in xs}
    scores = score_axons(
        frame("image_voxels", [*segments] * 2),
        frame("distance_voxels", [(*key, 0) for key in axons]),
    )
    assert_same_rows(scores, plain_voxels.axon_scores(segments, axons))


def test_traces_branching_axon_and_ignores_blob(frame):
    branch_point = np.array([60, 20, 4])
    endpoints = np.array([[30, 18, 3], [85, 5, 4], [84, 36, 5]])
    centerline = np.concatenate(
        [np.linspace(branch_point, endpoint, 120) for endpoint in endpoints]
    )
    coords = np.indices((92, 42, 9)).reshape(3, -1).T
    sq_dist_to_axon = np.min(
        [((coords - point) ** 2).sum(axis=1) for point in centerline], axis=0
    )
    sq_dist_to_blob = ((coords - [10, 30, 4]) ** 2).sum(axis=1)
    noise = np.random.default_rng(6).normal(30, 12, len(coords))
    image = (
        (
            noise
            + 90 * np.exp(-sq_dist_to_axon / 2.5)
            + 180 * np.exp(-sq_dist_to_blob / 3)
        )
        .clip(0, 255)
        .reshape(92, 42, 9)
    )

    points = trace_centerlines(frame("image_voxels", voxel_rows(1, image))).collect()
    assert len({point.axon for point in points}) == 1
    assert points[0].length == approx(
        np.linalg.norm(endpoints - branch_point, axis=1).sum(), rel=0.12
    )
    assert (
        max(
            np.linalg.norm(centerline - (point.x, point.y, point.z), axis=1).min()
            for point in points
        )
        < 2.5
    )
    detected_branch_points = [
        (point.x, point.y, point.z) for point in points if point.is_branch_point
    ]
    assert (
        len(detected_branch_points) == points[0].branch_points == 1
        and np.linalg.norm(detected_branch_points[0] - branch_point) < 5
    )
