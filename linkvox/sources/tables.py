"""Input tables, stored as `<name>.parquet` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

_VOXEL_SCHEMA = "volume_id long, x int, y int, z int, value smallint"

SCHEMAS = {
    "dump_lines": "line_id long, dump_file string, line string",
    "dump_updates": "update_id long, edited_at timestamp, received_at timestamp, deleted boolean, line string",
    "adjacency_lines": "line_id long, line string",
    "page_links": "src string, dst string, seen_at timestamp",
    "rank_lines": "run_date date, line string",
    "topic_pages": "topic string, page string",
    "pages": "page_id long, url string, html string",
    "stack_files": "file_name string, modified_at timestamp, content binary",
    "stack_manifest": "file_name string, nx int, ny int, nz int",
    "image_voxels": _VOXEL_SCHEMA,
    "distance_voxels": _VOXEL_SCHEMA,
    "voxel_lines": "volume_id long, kind string, sent_at timestamp, line string",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )
