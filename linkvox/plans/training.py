"""Jobs that build training records from scans."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, SMALL_BOX, Box
from linkvox.functions.voxels import (
    AXES,
    VOLUME_KINDS,
    LEGACY_LABELS,
    STANDARD_LABELS,
    VOXEL_KEY,
    LabelRule,
)
from linkvox.operators.voxels.neighborhoods import (
    build_neighborhoods,
    stack_records,
    build_tiles_for_box,
    build_records_from_voxels,
)
from linkvox.operators.voxels.stacks import catalog_volumes
from linkvox.sources.stacks import list_files
from linkvox.sources.training_text import write_training_text
from linkvox.sources.vector_tables import write_vectors
from linkvox.sources.voxel_text import pivot_by_kind, current_pairs, parse_readings
from linkvox.storage.workspace import checkpoint, write_table


def build_from_stacks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    box: Box = FULL_BOX,
    include: Collection[int] | None = None,
    exclude: Collection[int] = (),
    packed: bool = True,
    labels: LabelRule = STANDARD_LABELS,
    turns: Sequence[int] | None = None,
) -> DataFrame:
    """Build training records from a folder of stack pairs and write the `records` table, partitioned by volume.

    The `catalog` table reports the status of every requested volume; invalid pairs are skipped.
    """
    catalog = catalog_volumes(list_files(spark, input_folder), include, exclude)
    records = stack_records(
        write_table(catalog, f"{output_folder}/catalog"), box, packed, labels, turns
    )
    return write_vectors(records, f"{output_folder}/records")


def build_from_voxels(
    image: DataFrame,
    distances: DataFrame,
    output_folder: str,
    box: Box,
    packed: bool = False,
    turns: Sequence[int] | None = None,
    by_volume: bool = True,
) -> DataFrame:
    """Build training records from the image and distance voxel tables and write the `records` table."""
    records = build_records_from_voxels(image, distances, box, packed, turns=turns)
    return write_vectors(records, f"{output_folder}/records", by_volume)


def extract_neighborhoods(
    image: DataFrame, output_folder: str, box: Box = FULL_BOX
) -> DataFrame:
    """Write the packed vector of every voxel with a complete neighborhood to the `neighborhoods` table."""
    vectors = build_neighborhoods(build_tiles_for_box(box, image), box, packed=True)
    return write_vectors(vectors, f"{output_folder}/neighborhoods", by_volume=False)


def export_text(records: DataFrame, output_folder: str) -> DataFrame:
    """Export records with unpacked vectors to `text`, sorted by volume, coordinates and rotation, if present."""
    return write_training_text(
        records, f"{output_folder}/text", [*VOXEL_KEY, *_rotation_columns(records)]
    )


def export_text_per_volume(records: DataFrame, output_folder: str) -> DataFrame:
    """Like `export_text`, but in the legacy layout: one folder per volume, sorted lexicographically by `coordinate`."""
    keyed = records.withColumn("coordinate", F.concat_ws(",", *AXES))
    return write_training_text(
        keyed,
        f"{output_folder}/text",
        ["coordinate", *_rotation_columns(records)],
        within=["volume_id"],
    )


def export_legacy_text(
    voxel_lines: DataFrame, output_folder: str, box: Box = SMALL_BOX
) -> DataFrame:
    """Export training records from voxel text in the legacy layout, with foreground labeled 0 and no unknown class."""
    voxels = checkpoint(current_pairs(pivot_by_kind(parse_readings(voxel_lines))))
    image, distances = (
        voxels.select(*VOXEL_KEY, f"{kind}.value") for kind in VOLUME_KINDS
    )
    return export_text_per_volume(
        build_records_from_voxels(image, distances, box, labels=LEGACY_LABELS),
        output_folder,
    )


def _rotation_columns(records: DataFrame) -> list[str]:
    return ["rotation"] if "rotation" in records.columns else []
