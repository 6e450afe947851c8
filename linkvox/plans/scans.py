"""Jobs that validate and decode a folder of scan files."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.operators.voxels.stacks import validate_files, decode_stacks
from linkvox.sources.stacks import inspect_files, list_files, stack_files
from linkvox.storage.workspace import write_table


def validate_folder(
    spark: SparkSession, input_folder: str, manifest: DataFrame, output_folder: str
) -> DataFrame:
    """Validate a folder against `manifest(file_name, nx, ny, nz)` and write the `status` table."""
    return write_table(
        validate_files(list_files(spark, input_folder), manifest),
        f"{output_folder}/status",
    )


def load_stacks(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Decode the readable stacks in a folder into the `voxels` table.

    The `stacks` table lists every stack file with its extents or the reason it was skipped.
    """
    stacks = write_table(
        inspect_files(stack_files(list_files(spark, input_folder))),
        f"{output_folder}/stacks",
    )
    return write_table(decode_stacks(stacks), f"{output_folder}/voxels")
