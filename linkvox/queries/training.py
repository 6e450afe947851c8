"""Queries that validate and decode scans and convert them to training records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.box import COMPACT_BOX, FULL_BOX, ROTATION_ANGLES, SMALL_BOX
from linkvox.functions.vectors import get_packed_value
from linkvox.operators.voxels.neighborhoods import build_records_from_voxels
from linkvox.operators.voxels.stacks import catalog_volumes
from linkvox.operators.voxels.vectors import checksum_features
from linkvox.operators.voxels.volumes import labelled_voxels
from linkvox.plans import training
from linkvox.plans.scans import load_stacks, validate_folder
from linkvox.plans.training_store import TrainingStore, summarize_volumes
from linkvox.plans.voxel_store import VoxelStore
from linkvox.queries.inputs import (
    split_by_arrival,
    create_stack_folder,
    load_voxel_tables,
)
from linkvox.sources.stacks import write_files
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder


def training_set_from_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build labelled 21x21x7 records from a folder of stacks, with the size and checksum of each stored vector."""
    records = training.build_from_stacks(
        spark,
        create_stack_folder(spark, sf_dir),
        new_work_folder(spark, "training-set"),
    )
    return checksum_features(records.withColumn("vector_size", F.length("features")))


def training_set_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training set in two incremental runs, with new files arriving in between, and summarize it per volume."""
    input_dir = new_work_folder(spark, "stacks")
    output_dir = new_work_folder(spark, "training-set")
    for batch in split_by_arrival(
        read_table(spark, sf_dir, "stack_files"), "modified_at"
    ):
        write_files(batch, input_dir)
        TrainingStore(spark, output_dir).add_folder(input_dir)
    store = TrainingStore(spark, output_dir)
    volumes = (
        store.volumes()
        .join(summarize_volumes(store.records()), "volume_id", "left")
        .fillna(0)
    )
    return volumes.select(
        "volume_id", "built_in", "records", "foreground", "checksum_total"
    )


def load_voxel_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode a folder of stacks into a voxel table and return each plane's voxel count, sum, maximum and checksum."""
    voxels = load_stacks(
        spark, create_stack_folder(spark, sf_dir), new_work_folder(spark, "voxels")
    )
    value = F.col("value").cast("long")
    width = F.max("x") + 1
    return voxels.groupBy("volume_id", "kind", "z").agg(
        F.count("*").alias("voxels"),
        F.sum(value).alias("value_sum"),
        F.max("value").cast("int").alias("max_value"),
        (width * F.sum(F.col("y") * value) + F.sum((F.col("x") + 1) * value)).alias(
            "checksum"
        ),
    )


def validate_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate scan files against the manifest and return the status of each delivered or expected file."""
    manifest = read_table(spark, sf_dir, "stack_manifest")
    return validate_folder(
        spark,
        create_stack_folder(spark, sf_dir),
        manifest,
        new_work_folder(spark, "validation"),
    )


def stack_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each volume's two files, their dimensions and whether the pair is valid for training."""
    return catalog_volumes(read_table(spark, sf_dir, "stack_files")).drop("problem")


def training_set_from_voxels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build labelled 5x5x3 vectors from the decoded voxel tables, write them to a table and return them."""
    return training.build_from_voxels(
        *load_voxel_tables(spark, sf_dir),
        new_work_folder(spark, "training-set"),
        COMPACT_BOX
    )


def training_set_rotated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 21x21x7 records for all four 90-degree rotations, with the checksum of each stored vector."""
    image, distances = load_voxel_tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "training-set")
    records = training.build_from_voxels(
        image,
        distances,
        output_dir,
        FULL_BOX,
        packed=True,
        turns=ROTATION_ANGLES,
        by_volume=False,
    )
    return checksum_features(records)


def training_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the 3x3x3 training set to text files in coordinate order and return the numbered lines."""
    records = build_records_from_voxels(*load_voxel_tables(spark, sf_dir), SMALL_BOX)
    return training.export_text(
        records, new_work_folder(spark, "training-text")
    ).select("position", "line")


def training_text_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export voxel text as legacy 3x3x3 records: foreground is 0, no label is unknown, coordinates sort as strings."""
    records = training.export_legacy_text(
        read_table(spark, sf_dir, "voxel_lines"),
        new_work_folder(spark, "training-text"),
    )
    return records.select("volume_id", "coordinate", "position", "label", "features")


def merge_voxel_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two batches of voxel text, applying corrections and quarantining invalid lines, and return the voxels."""
    store = VoxelStore(spark, new_work_folder(spark, "voxels"))
    for batch in split_by_arrival(read_table(spark, sf_dir, "voxel_lines"), "sent_at"):
        store.merge_lines(batch)
    return store.voxels()


def voxel_neighborhoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each interior voxel's 21x21x7 vector, labelled or not, and return its size, centre value and checksum."""
    image = read_table(spark, sf_dir, "image_voxels")
    vectors = training.extract_neighborhoods(
        image, new_work_folder(spark, "neighborhoods")
    )
    center_value = get_packed_value(F.col("features"), FULL_BOX.size // 2)
    return checksum_features(
        vectors.withColumns(
            {"vector_size": F.length("features"), "middle_value": center_value}
        )
    )


def label_voxels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive foreground and background labels for whole volumes from the ground-truth distance maps."""
    return labelled_voxels(read_table(spark, sf_dir, "distance_voxels"))
