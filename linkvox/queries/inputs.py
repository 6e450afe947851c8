"""Shared helpers for loading and staging query inputs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.links.indexed_graph import IndexedGraph, index_graph
from linkvox.session import ensure_min_partitions
from linkvox.sources.dumps import write_page_dump
from linkvox.sources.listings import parse_listing_lines
from linkvox.sources.stacks import write_files
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder

SECOND_BATCH_START = datetime(2024, 3, 15, tzinfo=timezone.utc)


def dump_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the `dump_lines` table with enough partitions to parse or compress it on all cores."""
    return ensure_min_partitions(read_table(spark, sf_dir, "dump_lines"))


def create_dump_folder(spark: SparkSession, sf_dir: str) -> str:
    """Write the `dump_lines` table to a new folder as bz2 files and return the folder path."""
    folder = new_work_folder(spark, "dump")
    write_page_dump(dump_lines(spark, sf_dir), folder)
    return folder


def create_stack_folder(spark: SparkSession, sf_dir: str) -> str:
    """Write each row of the `stack_files` table as a file in a new folder and return the folder path."""
    folder = new_work_folder(spark, "stacks")
    write_files(read_table(spark, sf_dir, "stack_files"), folder)
    return folder


def crawled_graph(spark: SparkSession, sf_dir: str) -> IndexedGraph:
    """Build an indexed graph of all pages and distinct links in `page_links`, excluding self-links."""
    return index_graph(read_table(spark, sf_dir, "page_links"))


def load_saved_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines of `rank_lines` into `(run_date, page, rank)` rows."""
    return parse_listing_lines(read_table(spark, sf_dir, "rank_lines"))


def load_voxel_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the `image_voxels` and `distance_voxels` tables."""
    return read_table(spark, sf_dir, "image_voxels"), read_table(
        spark, sf_dir, "distance_voxels"
    )


def split_by_arrival(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Split rows into two batches by arrival time: before `SECOND_BATCH_START`, and at or after it."""
    is_first_batch = F.col(arrival_col) < F.lit(SECOND_BATCH_START)
    return [df.filter(is_first_batch), df.filter(~is_first_batch)]
