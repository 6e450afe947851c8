"""Jobs that build link graphs, run PageRank and publish listings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.links.graph import adjacency_lists, clean_link_list, to_link_list
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.pagerank import (
    DAMPING,
    ITERATIONS,
    TOP_COUNT,
    pagerank,
    top_pages,
)
from linkvox.operators.links.pages import audit_lines, page_outlinks
from linkvox.operators.links.rank_reports import top_pages_per_run
from linkvox.sources.adjacency import (
    format_adjacency_lines,
    read_adjacency_files,
    write_adjacency_files,
)
from linkvox.sources.dumps import read_page_dump
from linkvox.sources.listings import (
    read_listing_archive,
    write_listing,
    write_top_listing,
)
from linkvox.storage.workspace import checkpoint, write_table


@dataclass(frozen=True)
class RankingRules:
    """PageRank settings for ranking a dump.

    With `parallel_links`, each dump line for a page contributes its own edges, and a line that links to its
    own page more than once keeps one self-loop.
    """

    iterations: int = ITERATIONS
    damping: float = DAMPING
    parallel_links: bool = False


STANDARD_RULES = RankingRules()
LEGACY_RULES = RankingRules(iterations=9, parallel_links=True)


def dump_to_link_list(
    lines: DataFrame, keep_repeated_self_loop: bool = False
) -> DataFrame:
    """Parse dump lines into a link list. The parsed pages are checkpointed to avoid reparsing downstream."""
    return to_link_list(checkpoint(page_outlinks(lines, keep_repeated_self_loop)))


def rank_dump_lines(
    lines: DataFrame,
    output_folder: str,
    count: int = TOP_COUNT,
    rules: RankingRules = STANDARD_RULES,
) -> DataFrame:
    """Rank the pages in dump lines and write the top `count` to a single text file in `top_pages`."""
    graph = index_graph(
        dump_to_link_list(lines, rules.parallel_links), rules.parallel_links
    )
    top_ranked = checkpoint(
        top_pages(pagerank(graph, rules.iterations, rules.damping), count)
    )
    write_top_listing(top_ranked, f"{output_folder}/top_pages")
    return top_ranked


def rank_dump(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    count: int = TOP_COUNT,
    rules: RankingRules = STANDARD_RULES,
) -> DataFrame:
    """Rank the pages in a folder of bz2 dumps and write the top `count` to a single text file in `top_pages`."""
    return rank_dump_lines(
        read_page_dump(spark, input_folder), output_folder, count, rules
    )


def build_graph(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Build a link list from a folder of bz2 dumps, write it to `links` and return its adjacency lists."""
    link_list = clean_link_list(
        to_link_list(page_outlinks(read_page_dump(spark, input_folder)))
    )
    return adjacency_lists(write_table(link_list, f"{output_folder}/links"))


def audit_dump(lines: DataFrame, output_folder: str) -> DataFrame:
    """Audit all dump lines and write the rejected ones, with their status, to the `quarantine` table."""
    is_rejected = F.col("status") != "accepted"
    audit = checkpoint(
        audit_lines(lines).withColumn("line", F.when(is_rejected, F.col("line")))
    )
    write_table(
        audit.filter(is_rejected).select(*lines.columns, "status"),
        f"{output_folder}/quarantine",
    )
    return audit.drop("line")


def rank_link_list(
    link_list: DataFrame,
    output_folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank on a raw link list and write every page's rank to the `ranks` table."""
    ranks = pagerank(index_graph(link_list), iterations, damping)
    return write_table(ranks.select("page", "rank"), f"{output_folder}/ranks")


def rank_adjacency(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank on a folder of adjacency text files, keeping parallel edges, and write the full `listing`."""
    graph = index_graph(
        to_link_list(checkpoint(read_adjacency_files(spark, input_folder))),
        parallel_links=True,
    )
    ranks = pagerank(graph, iterations, damping).drop("id")
    write_listing(ranks, f"{output_folder}/listing")
    return ranks


def export_adjacency(link_list: DataFrame, output_folder: str) -> DataFrame:
    """Export a raw link list as text to the `adjacency` folder, one line per page."""
    lines = format_adjacency_lines(adjacency_lists(link_list))
    write_adjacency_files(lines, f"{output_folder}/adjacency")
    return lines


def publish_top_pages(
    spark: SparkSession, input_folder: str, output_folder: str, count: int = TOP_COUNT
) -> DataFrame:
    """Write the top `count` pages of each run in a listing archive to `top_pages`, one file per run."""
    top_ranked = checkpoint(
        top_pages_per_run(read_listing_archive(spark, input_folder), count)
    )
    write_top_listing(top_ranked, f"{output_folder}/top_pages", within=["run_date"])
    return top_ranked
