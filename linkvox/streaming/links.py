"""Streaming jobs over dump lines, page edits and crawled links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order
from linkvox.functions.times import to_utc_date
from linkvox.operators.links.graph import clean_link_list, to_link_list
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.pagerank import ITERATIONS, TOP_COUNT, pagerank, top_pages
from linkvox.operators.links.pages import page_outlinks
from linkvox.operators.links.updates import parse_updates
from linkvox.operators.ordering import top_rows
from linkvox.plans.page_store import PageStore
from linkvox.storage.commits import CommitLog
from linkvox.storage.merged_table import MergedTable
from linkvox.streaming.jobs import (
    StreamJob,
    write_distinct_counts,
    write_distinct_stream,
)

_LINKS_SCHEMA = "src string, dst string"
_TOP_PAGES_SCHEMA = "position int, page string, rank double"


def collect_links(lines: DataFrame, folder: str) -> StreamJob:
    """Extract `(src, dst)` links from incoming dump lines and append each to a table on its first occurrence."""
    return write_distinct_stream(to_link_list(page_outlinks(lines)).dropna(), folder)


def follow_edits(updates: DataFrame, folder: str) -> StreamJob:
    """Upsert incoming edits into the `PageStore` under `pages`; the result is the latest version of each page."""
    store = PageStore(updates.sparkSession, f"{folder}/pages")
    return StreamJob(
        updates,
        folder,
        lambda batch_df, _: store.merge_updates(batch_df),
        store.versions,
    )


def watch_edit_feed(
    updates: DataFrame, folder: str, late_after_seconds: int = 3600
) -> StreamJob:
    """Count `edits`, `deletions`, `rejected` and `late` updates per UTC `day`, ignoring duplicates."""
    is_valid = F.col("usable")
    is_deleted = F.col("deleted")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("edited_at")
    events_df = parse_updates(updates.filter(F.col("edited_at").isNotNull())).select(
        "update_id",
        to_utc_date(F.col("edited_at")).alias("day"),
        is_valid,
        is_deleted,
        (delay_micros > late_after_seconds * 10**6).alias("is_late"),
    )
    conditions = {
        "edits": is_valid & ~is_deleted,
        "deletions": is_valid & is_deleted,
        "rejected": ~is_valid,
        "late": F.col("is_late"),
    }
    return write_distinct_counts(events_df, ["day"], conditions, folder)


def count_daily_sources(
    sightings: DataFrame, folder: str, count: int = 10
) -> StreamJob:
    """Count distinct `sources` per target `page` and UTC `day`; the result is the top `count` pages per day."""
    links_df = sightings.filter(
        (F.col("src") != F.col("dst")) & F.col("seen_at").isNotNull()
    )
    daily_links_df = links_df.select(
        to_utc_date(F.col("seen_at")).alias("day"), "src", F.col("dst").alias("page")
    )

    def get_daily_top(df: DataFrame) -> DataFrame:
        return top_rows(df, ranking_sort_order("sources"), count, ["day"]).select(
            "day", "position", "page", "sources"
        )

    return write_distinct_counts(
        daily_links_df, ["day", "page"], {"sources": F.lit(True)}, folder
    ).reporting(get_daily_top)


def refresh_top_pages(
    sightings: DataFrame,
    folder: str,
    count: int = TOP_COUNT,
    iterations: int = ITERATIONS,
) -> StreamJob:
    """Merge each micro-batch into the link graph, recompute PageRank in full and commit the top pages to `listings`."""
    graph = MergedTable(
        CommitLog(sightings.sparkSession, f"{folder}/graph"),
        _LINKS_SCHEMA,
        clean_link_list,
    )
    rankings_log = CommitLog(sightings.sparkSession, f"{folder}/listings")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        graph.merge(batch_df, batch_number)
        ranks = pagerank(index_graph(graph.read(combined=False)), iterations)
        rankings_log.write(batch_number, top_pages(ranks, count), replayable=True)

    def read_latest_ranking() -> DataFrame:
        return rankings_log.read(
            _TOP_PAGES_SCHEMA, numbers=list(rankings_log.commits())[-1:]
        )

    return StreamJob(sightings, folder, process_batch, read_latest_ranking)
