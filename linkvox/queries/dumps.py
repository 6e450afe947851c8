"""Queries over a wiki's page dump and its edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.pagerank import pagerank
from linkvox.operators.links.pages import (
    extract_content_anchors,
    find_dangling_pages,
    extract_site_links,
)
from linkvox.operators.links.updates import apply_edits, changed_links, get_latest_edits
from linkvox.plans.page_store import PageStore
from linkvox.plans.ranking import (
    LEGACY_RULES,
    audit_dump,
    build_graph,
    dump_to_link_list,
    rank_dump,
    rank_dump_lines,
)
from linkvox.plans.search_index import build_index
from linkvox.queries.inputs import split_by_arrival, create_dump_folder, dump_lines
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import checkpoint, new_work_folder


def rank_page_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the pages in a folder of bz2 dumps and write the top 100 to a single sorted file."""
    return rank_dump(
        spark, create_dump_folder(spark, sf_dir), new_work_folder(spark, "top-pages")
    )


def rank_page_dump_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 pages using nine iterations, self-loops and parallel edges, to compare with old listings."""
    return rank_dump_lines(
        dump_lines(spark, sf_dir),
        new_work_folder(spark, "top-pages"),
        rules=LEGACY_RULES,
    )


def build_link_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the graph from a folder of bz2 dumps; return the adjacency list of every page and link target."""
    return build_graph(
        spark, create_dump_folder(spark, sf_dir), new_work_folder(spark, "link-graph")
    )


def build_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save an inverted index mapping each word in the dump's articles to its pages, highest rank first."""
    return build_index(
        dump_lines(spark, sf_dir), new_work_folder(spark, "search-index")
    )


def dump_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each dump line is accepted or why it was rejected. Rejected lines go to a quarantine table."""
    return audit_dump(dump_lines(spark, sf_dir), new_work_folder(spark, "audit")).drop(
        "dump_file"
    )


def extract_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every content anchor from the dump, with its decoded URL and target article."""
    return extract_content_anchors(dump_lines(spark, sf_dir)).drop("dump_file")


def extract_links_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract site-relative links from web pages, tolerating markup that is not well-formed XML."""
    return extract_site_links(read_table(spark, sf_dir, "pages"))


def dangling_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page that has no outlinks, with the reason and its in-degree."""
    return find_dangling_pages(dump_lines(spark, sf_dir))


def merge_dump_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dump into a page store, merge two batches of inserts, updates and deletes, and return its pages."""
    store = PageStore(spark, new_work_folder(spark, "pages"))
    store.load_dump(dump_lines(spark, sf_dir))
    for updates in split_by_arrival(
        read_table(spark, sf_dir, "dump_updates"), "received_at"
    ):
        store.merge_updates(updates)
    return store.pages()


def link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links added or removed by edits since the dump."""
    return changed_links(*_load_dump_and_edits(spark, sf_dir))


def rerank_after_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's rank before and after all edits, with null where the page is absent from that graph."""
    dump_links, edits = _load_dump_and_edits(spark, sf_dir)
    old_ranks = pagerank(index_graph(dump_links)).select(
        "page", F.col("rank").alias("old_rank")
    )
    new_ranks = pagerank(index_graph(apply_edits(dump_links, edits))).select(
        "page", F.col("rank").alias("new_rank")
    )
    return old_ranks.join(new_ranks, "page", "full")


def _load_dump_and_edits(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    edits = get_latest_edits(read_table(spark, sf_dir, "dump_updates"))
    return dump_to_link_list(dump_lines(spark, sf_dir)), checkpoint(edits)
