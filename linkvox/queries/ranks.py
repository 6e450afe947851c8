"""Queries that rank pages from an edge list and report on saved rank listings."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.operators.links import pagerank as power
from linkvox.operators.links import rank_reports, rank_variants
from linkvox.operators.links.estimates import estimate_rank_quantiles
from linkvox.operators.links.hits import compute_hits_scores
from linkvox.plans.ranking import publish_top_pages, rank_adjacency, rank_link_list
from linkvox.plans.resumable_ranking import run_ranking
from linkvox.queries.inputs import crawled_graph, load_saved_listings
from linkvox.sources.adjacency import write_adjacency_files
from linkvox.sources.listings import write_listing_archive
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder

DAMPING_PERCENTS = (50, 70, 85, 95)


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten PageRank iterations on the crawl, write the ranks to a table and return them."""
    return rank_link_list(
        read_table(spark, sf_dir, "page_links"), new_work_folder(spark, "ranks")
    )


def pagerank_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop PageRank after four iterations, then resume from its checkpoint folder alone and return the ranks."""
    folder = new_work_folder(spark, "ranking-run")
    run_ranking(spark, folder, read_table(spark, sf_dir, "page_links"), iterations=4)
    return run_ranking(spark, folder)


def rank_adjacency_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank every page of a graph read from adjacency text files, also saving the ranks as a listing."""
    folder = new_work_folder(spark, "adjacency")
    write_adjacency_files(read_table(spark, sf_dir, "adjacency_lines"), folder)
    return rank_adjacency(spark, folder, new_work_folder(spark, "ranks"))


def pagerank_round_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report dangling mass and rank change per iteration to check for convergence within ten iterations."""
    return rank_reports.trace_iterations(
        crawled_graph(spark, sf_dir)
    ).withColumnRenamed("iteration", "round")


def pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Iterate until every rank is within 0.1% of its limit and return the ranks with the iteration count."""
    return rank_variants.converged_pagerank(
        crawled_graph(spark, sf_dir)
    ).withColumnRenamed("iterations", "rounds")


def top_pages_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top 100 pages, stopping once every estimate has a guaranteed error of at most 10%."""
    return rank_variants.estimate_top_pages(
        crawled_graph(spark, sf_dir), power.TOP_COUNT
    )


def pagerank_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the current crawl, initialized from the latest saved listing instead of uniform ranks."""
    latest_listing = rank_reports.latest_run(load_saved_listings(spark, sf_dir))
    return rank_variants.warm_pagerank(crawled_graph(spark, sf_dir), latest_listing)


def pagerank_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for every page, restricting teleportation to each topic's pages."""
    return rank_variants.topic_pagerank(
        crawled_graph(spark, sf_dir), read_table(spark, sf_dir, "topic_pages")
    )


def pagerank_damping_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 pages for each of four damping factors."""
    ranks = rank_variants.pagerank_per_damping(
        crawled_graph(spark, sf_dir), DAMPING_PERCENTS
    )
    return power.top_pages(ranks, within=["damping_percent"])


def rank_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's top three inlinks by rank contribution."""
    graph = crawled_graph(spark, sf_dir)
    return rank_reports.top_contributors(graph, power.pagerank(graph))


def most_referenced_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 pages by in-degree with their PageRank positions, to compare link quantity and quality."""
    graph = crawled_graph(spark, sf_dir)
    return rank_reports.most_linked_pages(graph, power.pagerank(graph))


def hubs_and_authorities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for every page."""
    return compute_hits_scores(crawled_graph(spark, sf_dir))


def top_pages_from_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the top 100 pages of each run in a listing archive as one sorted file per run."""
    archive_dir = new_work_folder(spark, "listings")
    write_listing_archive(read_table(spark, sf_dir, "rank_lines"), archive_dir)
    return publish_top_pages(spark, archive_dir, new_work_folder(spark, "top-pages"))


def rank_full_ordering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed page's position and cumulative share of total rank within its run."""
    return rank_reports.with_position_and_cumulative_share(
        load_saved_listings(spark, sf_dir)
    )


def rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which pages entered, left or stayed in the top 100 between consecutive runs."""
    return rank_reports.top_list_changes(load_saved_listings(spark, sf_dir))


def rank_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 99th and 99.9th percentiles of rank for each run."""
    return estimate_rank_quantiles(
        load_saved_listings(spark, sf_dir), per_milles=(500, 900, 990, 999)
    )
