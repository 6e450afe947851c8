"""One query per step of the pipeline from scan files to training records, for debugging intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, SMALL_BOX
from linkvox.functions.voxels import (
    AXES,
    EXTENTS,
    VOXEL_KEY,
    offset_to_coordinates,
    coordinates_to_offset,
)
from linkvox.operators.ordering import with_position
from linkvox.operators.skew import lookup
from linkvox.operators.voxels import volumes
from linkvox.operators.voxels.neighborhoods import (
    attach_labels,
    build_neighborhoods,
    rotate_records,
    build_tiles_for_box,
    build_records_from_voxels,
)
from linkvox.operators.voxels.stacks import pair_by_name
from linkvox.plans.scans import load_stacks
from linkvox.plans.training import build_from_stacks
from linkvox.queries.inputs import create_stack_folder, load_voxel_tables
from linkvox.sources.stacks import inspect_files, list_files, stack_files
from linkvox.sources.tables import read_table
from linkvox.sources.training_text import read_training_text, write_training_text
from linkvox.sources.voxel_text import parse_readings
from linkvox.storage.workspace import new_work_folder


def stack_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the width, height and depth of each readable stack."""
    stacks = inspect_files(stack_files(read_table(spark, sf_dir, "stack_files")))
    return stacks.select("volume_id", "kind", *EXTENTS).dropna()


def pair_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair the image and distance files in a stack folder by volume, skipping volumes that lack either."""
    return pair_by_name(list_files(spark, create_stack_folder(spark, sf_dir)))


def scan_voxel_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all readable stacks as one row per voxel."""
    return load_stacks(
        spark, create_stack_folder(spark, sf_dir), new_work_folder(spark, "voxels")
    )


def parse_voxel_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid line of voxel text into a typed reading."""
    return parse_readings(read_table(spark, sf_dir, "voxel_lines")).drop("sent_at")


def voxel_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image voxel's linear offset (`place`) in its dense volume and the coordinates decoded from it."""
    image = read_table(spark, sf_dir, "image_voxels")
    voxels = lookup(
        volumes.present_voxels(image),
        volumes.volume_extents(image),
        "volume_id",
        skewed_like=image,
    )
    nx, ny = F.col("nx"), F.col("ny")
    indexed_voxels = voxels.withColumn(
        "place", coordinates_to_offset(*map(F.col, AXES), nx, ny)
    )
    return indexed_voxels.select(
        "volume_id", "place", *offset_to_coordinates(F.col("place"), nx, ny), "value"
    )


def drop_unknown_voxels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep only the distance voxels classified as foreground or background."""
    return volumes.known_voxels(read_table(spark, sf_dir, "distance_voxels"))


def interior_voxels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the image voxels whose 21x21x7 neighborhood is within the volume bounds."""
    return volumes.filter_interior_voxels(
        read_table(spark, sf_dir, "image_voxels"), FULL_BOX
    )


def join_labels_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 3x3x3 training records by joining labels to separately extracted feature vectors."""
    image, distances = load_voxel_tables(spark, sf_dir)
    return attach_labels(
        build_neighborhoods(build_tiles_for_box(SMALL_BOX, image), SMALL_BOX),
        volumes.labelled_voxels(distances),
    )


def rotate_neighborhoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 3x3x3 training records rotated by 0, 90, 180 and 270 degrees."""
    return rotate_records(
        build_records_from_voxels(*load_voxel_tables(spark, sf_dir), SMALL_BOX),
        SMALL_BOX,
    )


def sort_training_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 3x3x3 training records with a row number (`position`) ordered by volume and coordinates."""
    return with_position(
        build_records_from_voxels(*load_voxel_tables(spark, sf_dir), SMALL_BOX),
        VOXEL_KEY,
    )


def write_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the 3x3x3 training records as text and read back their labels and feature vectors."""
    folder = new_work_folder(spark, "training-text")
    write_training_text(
        build_records_from_voxels(*load_voxel_tables(spark, sf_dir), SMALL_BOX),
        folder,
        VOXEL_KEY,
    )
    return read_training_text(spark, folder)


def training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 3x3x3 training records from a stack folder, with feature vectors as arrays."""
    output_folder = new_work_folder(spark, "training-set")
    return build_from_stacks(
        spark,
        create_stack_folder(spark, sf_dir),
        output_folder,
        SMALL_BOX,
        packed=False,
    )
