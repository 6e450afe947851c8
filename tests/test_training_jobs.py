import numpy as np
import pytest
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, ROTATION_ANGLES, SMALL_BOX
from linkvox.operators.voxels.neighborhoods import (
    build_training_records,
    build_records_from_voxels,
)
from linkvox.operators.voxels.stacks import catalog_volumes, build_pair_tiles
from linkvox.operators.voxels.vectors import unpack_features
from linkvox.plans.training import (
    build_from_stacks,
    build_from_voxels,
    export_legacy_text,
    export_text,
)
from linkvox.plans.training_store import TrainingStore
from linkvox.sources.stacks import list_files
from tests.support import plain_voxels
from tests.support.built_tables import (
    make_timestamp,
    make_noisy_volume_pair,
    voxel_rows,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    snapshot_mtimes,
    read_part_files,
)
from tests.support.failures import fail_at_commit
from tests.support.tiffs import write_tiff

VOLUME_PAIRS = {
    volume_id: make_noisy_volume_pair(volume_id, (12, 7, 5))
    for volume_id in range(1, 7)
}


def write_input_volumes(input_dir, *volume_ids) -> str:
    input_dir.mkdir(exist_ok=True)
    for volume_id in volume_ids:
        for kind, volume in zip(("image", "dist"), VOLUME_PAIRS[volume_id]):
            (input_dir / f"{volume_id}_{kind}.tiff").write_bytes(
                write_tiff(volume, rows_per_strip=2, gap=1)
            )
    return str(input_dir)


def build_expected_records(*volume_ids) -> list[tuple]:
    return [
        (volume_id, *fields, features.tolist())
        for volume_id in volume_ids
        for *fields, features in plain_voxels.records(
            *VOLUME_PAIRS[volume_id], SMALL_BOX.sides
        )
    ]


def test_builds_selected_volumes_and_reports_unreadable_pairs(spark, tmp_path):
    input_dir = write_input_volumes(tmp_path / "in box %41", 1, 2, 3, 4)
    (tmp_path / "in box %41" / "4_dist.tiff").write_bytes(b"")
    records_df = build_from_stacks(
        spark, input_dir, str(tmp_path), SMALL_BOX, include=[1, 2, 4, 9], exclude=[2]
    )
    assert_same_rows(unpack_features(records_df), build_expected_records(1))
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "records").glob("volume_id=*")
    ] == ["volume_id=1"]
    catalog_df = spark.read.parquet(f"{tmp_path}/catalog")
    assert_same_rows(
        catalog_df.select("volume_id", "status"), [(1, "ok"), (4, "unreadable")]
    )


def test_reads_large_stack_in_bands_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("linkvox.sources.stacks.READ_WHOLE_BYTES", 0)
    catalog_df = catalog_volumes(list_files(spark, write_input_volumes(tmp_path, 1)))
    records_df = build_training_records(
        build_pair_tiles(catalog_df, SMALL_BOX.radius, shape=(5, 2, 2)), SMALL_BOX
    )
    assert_same_rows(records_df, build_expected_records(1))
    assert records_df.select(F.spark_partition_id()).distinct().count() > 1


def test_interrupted_build_keeps_committed_batches_and_resumes_without_duplicates(
    spark, tmp_path
):
    input_dir = write_input_volumes(tmp_path / "inbox", 1, 2, 3, 4, 5)
    output_dir = tmp_path / "set"
    store = TrainingStore(spark, str(output_dir), SMALL_BOX)
    with fail_at_commit(2), pytest.raises(InterruptedError):
        store.add_volumes(
            catalog_volumes(list_files(spark, input_dir)), voxels_per_wave=1_100
        )
    committed_ids = [volume_id for volume_id, _ in collect_rows(store.volumes())]
    assert 0 < len(committed_ids) < 5
    assert_same_rows(
        unpack_features(store.records()), build_expected_records(*committed_ids)
    )

    mtimes_before = snapshot_mtimes(output_dir)
    store.add_folder(write_input_volumes(tmp_path / "inbox", 6))
    assert_same_rows(
        unpack_features(store.records()), build_expected_records(*VOLUME_PAIRS)
    )
    assert_same_rows(
        store.volumes(),
        [
            (volume_id, 1 if volume_id in committed_ids else 2)
            for volume_id in VOLUME_PAIRS
        ],
    )
    mtimes_after = snapshot_mtimes(output_dir)
    assert mtimes_before.items() <= mtimes_after.items()

    store.add_folder(input_dir)
    assert snapshot_mtimes(output_dir) == mtimes_after


def test_text_export_writes_lines_in_coordinate_order(frame, many_tasks, tmp_path):
    rows_by_kind = [
        voxel_rows(2, VOLUME_PAIRS[2][i]) + voxel_rows(1, VOLUME_PAIRS[1][i])
        for i in (0, 1)
    ]
    image_df, distances_df = (frame("image_voxels", rows) for rows in rows_by_kind)
    exported_df = export_text(
        build_records_from_voxels(image_df, distances_df, SMALL_BOX), str(tmp_path)
    )
    expected_lines = [
        ",".join(map(str, [label, *features]))
        for *_, label, features in build_expected_records(1, 2)
    ]
    parts = read_part_files(tmp_path / "text")
    assert len(parts) > 1 and sum(parts, []) == expected_lines
    assert_same_rows(
        exported_df.select("position", "line"), enumerate(expected_lines, start=1)
    )


def test_legacy_text_export_partitions_by_volume_and_sorts_lexicographically(
    frame, many_tasks, tmp_path
):
    rows = [
        (volume_id, kind, make_timestamp(1), f"{x},{y},{z}:{value}")
        for i, kind in enumerate(("image", "dist"))
        for volume_id, x, y, z, value in voxel_rows(1, VOLUME_PAIRS[1][i])
        + voxel_rows(2, VOLUME_PAIRS[2][i])
    ]
    exported_df = export_legacy_text(frame("voxel_lines", rows), str(tmp_path))
    for volume_id in (1, 2):
        volume_df = exported_df.filter(F.col("volume_id") == volume_id)
        records = sorted(
            collect_rows(volume_df.select("position", "coordinate", "line"))
        )
        assert [coordinate for _, coordinate, _ in records[:45:15]] == [
            "1,1,1",
            "10,1,1",
            "2,1,1",
        ]
        assert sum(
            read_part_files(tmp_path / "text" / f"volume_id={volume_id}"), []
        ) == [line for *_, line in records]


def test_overlapping_rotated_vectors_compress_below_ten_percent_of_raw_size(
    frame, tmp_path
):
    volume = make_noisy_volume_pair(1, (36, 52, 7))[0]
    voxels = [
        (1, *coordinate, int(value)) for coordinate, value in np.ndenumerate(volume)
    ]
    image_df = frame("volume_id long, x int, y int, z int, value smallint", voxels)
    distances_df = image_df.withColumn("value", F.lit(0).cast("smallint"))
    records_df = build_from_voxels(
        image_df,
        distances_df,
        str(tmp_path),
        FULL_BOX,
        packed=True,
        turns=ROTATION_ANGLES,
    )
    assert records_df.count() == 16 * 32 * 4
    assert (
        sum(path.stat().st_size for path in snapshot_mtimes(tmp_path))
        < 0.1 * records_df.count() * FULL_BOX.size
    )
