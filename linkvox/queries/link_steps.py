"""Each step of the pipeline from page dump to top pages as a separate query, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions import links
from linkvox.operators.links import graph, pagerank, pages, rank_reports
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.skew import lookup, lookup_endpoints
from linkvox.queries.inputs import (
    crawled_graph,
    create_dump_folder,
    dump_lines,
    load_saved_listings,
)
from linkvox.sources.adjacency import format_adjacency_lines, parse_adjacency_lines
from linkvox.sources.dumps import read_page_dump
from linkvox.sources.listings import read_top_listing, write_top_listing
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder


def scan_page_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every line of the dump from a folder of bz2 files."""
    return read_page_dump(spark, create_dump_folder(spark, sf_dir)).select("line")


def split_page_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each dump line into page name and HTML, dropping lines without a colon."""
    return (
        pages.split_page_records(read_table(spark, sf_dir, "dump_lines"))
        .select("line_id", "page", "html")
        .dropna()
    )


def filter_page_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep records with a valid article name."""
    return split_page_record(spark, sf_dir).filter(links.is_article_name(F.col("page")))


def escape_ampersands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Escape ampersands in each article's HTML for the XML parser."""
    return filter_page_names(spark, sf_dir).withColumn(
        "html", links.escape_ampersands(F.col("html"))
    )


def drop_malformed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep only well-formed articles."""
    return pages.accepted_pages(dump_lines(spark, sf_dir)).select("line_id", "page")


def extract_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the raw href of each anchor in the content of well-formed articles."""
    return pages.accepted_pages(dump_lines(spark, sf_dir)).select(
        "line_id", "page", F.explode("hrefs").alias("href")
    )


def decode_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the URL-decoded form of each href."""
    return extract_links(spark, sf_dir).withColumn(
        "decoded", links.decode_link(F.col("href"))
    )


def filter_article_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep links whose decoded URL points to an article."""
    return decode_links(spark, sf_dir).filter(
        F.col("decoded").rlike(links.ARTICLE_LINK_PATTERN)
    )


def link_target_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the target page name from each article link."""
    return filter_article_links(spark, sf_dir).withColumn(
        "target", links.extract_link_target(F.col("decoded"))
    )


def link_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dump's distinct links, with a null `dst` for accepted lines that have no links."""
    return graph.clean_link_list(
        graph.to_link_list(pages.page_outlinks(dump_lines(spark, sf_dir)))
    )


def parse_adjacency_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid adjacency line into a page and its link targets."""
    return parse_adjacency_lines(read_table(spark, sf_dir, "adjacency_lines"))


def format_adjacency_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reserialize each valid adjacency line, omitting empty items."""
    return format_adjacency_lines(parse_adjacency_text(spark, sf_dir))


def drop_self_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove self-links from the crawl, keeping their pages as rows with a null `dst`."""
    return graph.drop_self_links(read_table(spark, sf_dir, "page_links"))


def distinct_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the links in the crawl."""
    return graph.distinct_links(read_table(spark, sf_dir, "page_links"))


def all_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct pages in the crawl, including those that appear only as link targets."""
    return graph.all_nodes(read_table(spark, sf_dir, "page_links"))


def node_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nodes in the PageRank graph."""
    return all_nodes(spark, sf_dir).agg(F.count("*").alias("nodes"))


def adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a sorted adjacency list for each page in the crawl."""
    return graph.adjacency_lists(read_table(spark, sf_dir, "page_links"))


def dangling_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages in the crawl that have no outlinks."""
    return (
        graph.page_degrees(read_table(spark, sf_dir, "page_links"))
        .filter(F.col("out_degree") == 0)
        .select("page")
    )


def init_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uniform initial ranks."""
    return pagerank.pagerank(crawled_graph(spark, sf_dir), iterations=0).select(
        "page", "rank"
    )


def dangling_mass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the initial ranks of pages that have no outlinks."""
    ranks = pagerank.pagerank(crawled_graph(spark, sf_dir), iterations=0)
    return ranks.agg(pagerank.dangling_mass(F.col("rank")).alias("mass"))


def join_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each link with the out-degree and initial rank of its source page."""
    crawl_graph = crawled_graph(spark, sf_dir)
    joined = lookup_endpoints(
        crawl_graph.links, pagerank.pagerank(crawl_graph, iterations=0)
    )
    return joined.select("src_page", "dst_page", "src_out_degree", "src_rank").toDF(
        "src", "dst", "out_degree", "rank"
    )


def link_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each link's rank contribution in the first iteration."""
    crawl_graph = crawled_graph(spark, sf_dir)
    contributions = rank_reports.link_contributions(
        crawl_graph, pagerank.pagerank(crawl_graph, iterations=0)
    )
    joined = lookup(
        contributions,
        crawl_graph.nodes.select("id", "page"),
        "id",
        skewed_like=crawl_graph.links.selectExpr("dst AS id"),
    )
    return joined.select("src", F.col("page").alias("dst"), "contribution")


def sum_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the first iteration's incoming contributions for each page that has inlinks."""
    crawl_graph, sums = _first_iteration_sums(spark, sf_dir)
    return crawl_graph.nodes.join(sums, "id").select(
        "page", F.col("rank").alias("incoming")
    )


def no_inlink_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages that have no incoming contributions."""
    crawl_graph, sums = _first_iteration_sums(spark, sf_dir)
    return crawl_graph.nodes.join(sums, "id", "left_anti").select("page")


def complete_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the first iteration's incoming contributions for every page, defaulting to 0."""
    crawl_graph, sums = _first_iteration_sums(spark, sf_dir)
    return pagerank.complete_contributions(crawl_graph.nodes, sums).select(
        "page", F.col("rank").alias("incoming")
    )


def rank_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranks after the first iteration."""
    return pagerank.pagerank(crawled_graph(spark, sf_dir), iterations=1).select(
        "page", "rank"
    )


def top_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl's top 100 pages by rank after ten iterations."""
    return pagerank.top_pages(pagerank.pagerank(crawled_graph(spark, sf_dir)))


def write_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest saved run's top 100 pages to a single sorted file and read it back with line numbers."""
    folder = new_work_folder(spark, "listing")
    write_top_listing(
        rank_reports.top_pages_per_run(
            rank_reports.latest_run(load_saved_listings(spark, sf_dir))
        ),
        folder,
    )
    return read_top_listing(spark, folder)


def _first_iteration_sums(
    spark: SparkSession, sf_dir: str
) -> tuple[IndexedGraph, DataFrame]:
    crawl_graph = crawled_graph(spark, sf_dir)
    return crawl_graph, pagerank.sum_contributions(
        crawl_graph.forward(), pagerank.uniform_ranking(crawl_graph).ranks
    )
