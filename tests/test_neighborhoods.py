import numpy as np
import pytest
from pyspark.errors import PySparkException

from linkvox.box import ROTATION_ANGLES, SMALL_BOX, Box
from linkvox.functions.voxels import LEGACY_LABELS, STANDARD_LABELS, LabelRule
from linkvox.operators.voxels.neighborhoods import (
    build_neighborhoods,
    rotate_records,
    build_training_records,
    build_records_from_voxels,
)
from linkvox.operators.voxels.planes import build_dense_planes
from linkvox.operators.voxels.tiles import tile_voxels
from linkvox.operators.voxels.vectors import checksum_features, unpack_features
from linkvox.operators.voxels.volumes import labelled_voxels
from tests.support import plain_voxels
from tests.support.built_tables import make_noisy_volume_pair, voxel_rows
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

RAMP = np.fromfunction(lambda x, y, z: 100 * z + 10 * y + x, (5, 4, 3), dtype=int)

# Expected 3x3x1 feature vector centered on (1, 1, 1) of RAMP, by rotation angle.
RAMP_ROTATIONS = {
    0: [100, 110, 120, 101, 111, 121, 102, 112, 122],
    90: [120, 121, 122, 110, 111, 112, 100, 101, 102],
    180: [122, 112, 102, 121, 111, 101, 120, 110, 100],
    270: [102, 101, 100, 112, 111, 110, 122, 121, 120],
}


@pytest.fixture
def voxels(frame):
    return lambda volume, origin=(0, 0, 0): frame(
        "image_voxels", voxel_rows(1, volume, origin)
    )


def test_features_are_ordered_x_outermost_and_z_innermost(voxels):
    vectors = {
        row[1:4]: row[4]
        for row in collect_rows(
            build_neighborhoods(tile_voxels(voxels(RAMP), (1, 1, 1)), SMALL_BOX)
        )
    }
    assert len(vectors) == 6
    assert vectors[1, 1, 1][:12] == [
        0,
        100,
        200,
        10,
        110,
        210,
        20,
        120,
        220,
        1,
        101,
        201,
    ]


def test_in_tile_rotation_matches_rotating_stored_records(voxels):
    box = Box(3, 3, 1)
    volume_pair = (voxels(RAMP), voxels(RAMP * 0))
    for records in (
        build_records_from_voxels(*volume_pair, box, turns=ROTATION_ANGLES),
        rotate_records(build_records_from_voxels(*volume_pair, box), box),
    ):
        assert (
            dict(
                collect_rows(
                    records.filter("x = 1 AND y = 1 AND z = 1").select(
                        "rotation", "features"
                    )
                )
            )
            == RAMP_ROTATIONS
        )


def test_four_90_degree_rotations_are_identity():
    permutation = Box(5, 5, 3).turned(90)
    assert permutation[permutation][permutation][permutation].tolist() == list(
        range(75)
    )


@pytest.mark.parametrize("shape", [(1, 2, 1), (3, 4, 2), (7, 7, 7), (8, 5, 3)])
def test_records_are_independent_of_tile_shape(voxels, shape):
    image, distance = make_noisy_volume_pair(1, (17, 9, 6))
    image[8, 4, 3] = distance[3, 3, 3] = -1
    box = Box(5, 3, 3)
    records = build_training_records(
        tile_voxels(voxels(image), box.radius, voxels(distance), shape),
        box,
        packed=True,
    )
    expected = list(plain_voxels.records(image, distance, box.sides))
    assert_same_rows(
        unpack_features(records),
        [(1, *fields, vector.tolist()) for *fields, vector in expected],
    )
    assert_same_rows(
        checksum_features(records),
        [(1, *fields, plain_voxels.checksum(vector)) for *fields, vector in expected],
    )


def test_supports_coordinates_up_to_int32_max(voxels):
    origin = np.subtract(2**31, RAMP.shape)
    actual = build_neighborhoods(
        tile_voxels(voxels(RAMP, origin), (1, 1, 1)), SMALL_BOX
    )
    expected = plain_voxels.iter_neighborhoods(RAMP, (3, 3, 3))
    assert_same_rows(
        actual,
        [
            (1, *(origin + center).tolist(), vector.tolist())
            for center, vector in expected
        ],
    )


@pytest.mark.parametrize("row", [(1, 0, 0, 0, 256), (1, 0, 0, 0, -1), (1, 0, -1, 0, 7)])
def test_rejects_out_of_range_voxels(frame, row):
    with pytest.raises(PySparkException, match="values from 0 to 255"):
        labelled_voxels(frame("distance_voxels", [row])).collect()


def test_tiling_uses_partial_aggregation_before_shuffle(voxels):
    pre_shuffle_plan = get_physical_plan(
        tile_voxels(voxels(RAMP), (1, 1, 1)).runs
    ).split("Exchange")[-1]
    assert "partial_bit_or" in pre_shuffle_plan


def test_feature_vectors_are_not_shuffled(voxels):
    post_extraction_plan = get_physical_plan(
        build_records_from_voxels(voxels(RAMP), voxels(RAMP), SMALL_BOX)
    ).split("FlatMapGroupsInArrow")[0]
    assert "Exchange" not in post_extraction_plan


def test_planes_are_stitched_from_multiple_tiles(voxels):
    image, _ = make_noisy_volume_pair(2, (131, 130, 1))
    image[5:, 129] = -1
    expected = (
        1,
        2,
        131,
        130,
        2 * 131 * 130,
        np.maximum(image, 0).T.astype(np.uint8).tobytes(),
        126,
    )
    assert collect_rows(build_dense_planes(voxels(image, (0, 0, 2)))) == [expected]


@pytest.mark.parametrize(
    ("rule", "labels"),
    [
        (STANDARD_LABELS, [1, 1, None, None, 0, 0]),
        (LEGACY_LABELS, [0, 0, 1, 1, 1, 1]),
        (
            LabelRule(foreground_max=0, background_min=3, foreground_label=7),
            [7, None, None, 0, 0, 0],
        ),
        (LabelRule(foreground_label=-1), [-1, -1, None, None, 0, 0]),
    ],
)
def test_label_rules(voxels, rule, labels):
    distances = voxels(np.reshape([0, 1, 2, 3, 4, 200], (6, 1, 1)))
    for labelled_df in (
        labelled_voxels(distances, rule),
        build_records_from_voxels(distances, distances, Box(1, 1, 1), labels=rule),
    ):
        labels_by_x = dict(collect_rows(labelled_df.select("x", "label")))
        assert [labels_by_x.get(x) for x in range(6)] == labels


def test_rejects_invalid_settings(voxels):
    with pytest.raises(ValueError, match="odd"):
        Box(4, 3, 3)
    with pytest.raises(ValueError, match="turned"):
        Box(5, 3, 3).turned(90)
    with pytest.raises(ValueError, match="before background"):
        LabelRule(foreground_max=4)
    with pytest.raises(ValueError, match="margin"):
        build_neighborhoods(tile_voxels(voxels(RAMP), (1, 1, 0)), SMALL_BOX)
