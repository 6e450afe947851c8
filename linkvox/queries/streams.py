"""Queries that replay a table as a stream of micro-batches and return the streaming job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.plans.training_store import summarize_volumes
from linkvox.sources.tables import SCHEMAS, table_path
from linkvox.storage.workspace import new_work_folder
from linkvox.streaming import links, scans
from linkvox.streaming.feeds import replay_table


def stream_link_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build a deduplicated link table from a stream of dump lines."""
    return links.collect_links(
        _read_table_stream(spark, sf_dir, "dump_lines"), new_work_folder(spark, "links")
    ).catch_up()


def stream_page_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest version of each edited page, handling late, duplicate and out-of-order edits."""
    return links.follow_edits(
        _read_table_stream(spark, sf_dir, "dump_updates"),
        new_work_folder(spark, "pages"),
    ).catch_up()


def stream_update_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily volume, rejection and lateness metrics for the edit feed."""
    return links.watch_edit_feed(
        _read_table_stream(spark, sf_dir, "dump_updates"),
        new_work_folder(spark, "feed-health"),
    ).catch_up()


def stream_daily_top_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten link targets by distinct source count in the crawl stream."""
    return links.count_daily_sources(
        _read_table_stream(spark, sf_dir, "page_links"),
        new_work_folder(spark, "targets"),
    ).catch_up()


def stream_rank_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the top 100 pages after each micro-batch of the crawl and return the final listing."""
    return links.refresh_top_pages(
        _read_table_stream(spark, sf_dir, "page_links"),
        new_work_folder(spark, "top-pages"),
    ).catch_up()


def stream_stack_pairing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each volume's second file arrived on time, arrived late or is missing."""
    arrivals = replay_table(
        spark,
        table_path(sf_dir, "stack_files"),
        "file_name string, modified_at timestamp",
    )
    return scans.pair_arrivals(arrivals, new_work_folder(spark, "pairing")).catch_up()


def stream_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add each volume to the training set once both its stacks arrive, then summarize the records per volume."""
    job = scans.extend_training_set(
        _read_table_stream(spark, sf_dir, "stack_files"),
        new_work_folder(spark, "training-set"),
    )
    return summarize_volumes(job.catch_up()).drop("records")


def stream_labeled_voxels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each voxel's current brightness and label from a stream of values and corrections."""
    return scans.label_arriving_voxels(
        _read_table_stream(spark, sf_dir, "voxel_lines"),
        new_work_folder(spark, "labels"),
    ).catch_up()


def _read_table_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return replay_table(spark, table_path(sf_dir, table), SCHEMAS[table])
