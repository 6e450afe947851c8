"""Reports that explain ranks and compare ranking runs."""

import math
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order, round_rank
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.pagerank import (
    ITERATIONS,
    TOP_COUNT,
    power_iterations,
    shares_per_link,
    uniform_ranking,
)
from linkvox.operators.ordering import (
    number_sliced_rows,
    sort_into_slices,
    top_rows,
    with_position,
    with_running_share,
)
from linkvox.operators.skew import lookup
from linkvox.session import bind_to_session, build_iteration_session
from linkvox.storage.workspace import checkpoint

LINKS_PER_TASK = 1_000_000


def trace_iterations(graph: IndexedGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Return each iteration's input `dangling_mass` and resulting `total_change`, `max_rank` and `rank_sum`."""
    initial = uniform_ranking(graph)
    steps = enumerate(
        pairwise(chain([initial], power_iterations(graph, initial, iterations))),
        start=1,
    )
    trace = [
        (iteration, before.dangling["rank"], *after.movement["rank"])
        for iteration, (before, after) in steps
    ]
    schema = "iteration int, dangling_mass double, total_change double, max_rank double, rank_sum double"
    return graph.nodes.sparkSession.createDataFrame(
        trace if graph.node_count else [], schema
    )


def link_contributions(graph: IndexedGraph, ranks: DataFrame) -> DataFrame:
    """Return the target `id`, source page name `src` and rank `contribution` of each link."""
    sources = shares_per_link(ranks, ["id", "page"]).withColumnRenamed("id", "src")
    contribution = (
        F.col("rank") * F.col("weight")
        if "weight" in graph.links.columns
        else F.col("rank")
    )
    links = lookup(graph.links, sources, "src")
    return links.select(
        F.col("dst").alias("id"),
        F.col("page").alias("src"),
        contribution.alias("contribution"),
    )


def top_contributors(
    graph: IndexedGraph, ranks: DataFrame, count: int = 3
) -> DataFrame:
    """Return each page's top `count` inlinks by contribution, with their `share` of its total incoming rank.

    Adding the source name makes a link row many times larger than its shuffled size. Tasks are therefore sized
    by link count rather than by bytes, so that they can sort in memory.
    """
    spark = graph.links.sparkSession
    contribution = F.col("contribution")
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(graph.link_count / LINKS_PER_TASK),
    )
    links = link_contributions(graph, ranks)
    totals = links.groupBy("id").agg(F.sum(contribution).alias("total"))
    top_links = top_rows(
        links, ranking_sort_order(round_rank(contribution), "src"), count, within=["id"]
    )
    share = F.try_divide(contribution, F.col("total")).alias("share")
    report = top_links.join(graph.named(totals), "id").select(
        "page", "position", "src", "contribution", share
    )
    return bind_to_session(
        spark,
        checkpoint(bind_to_session(build_iteration_session(spark, num_tasks), report)),
    )


def most_linked_pages(
    graph: IndexedGraph, ranks: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top `count` pages by in-degree, each with its `rank_position` among all pages."""
    pages = (
        graph.in_degrees()
        .join(ranks.select("id", "rank"), "id")
        .select("page", "in_degree", "rank")
    )
    ranked = with_position(
        pages, ranking_sort_order(round_rank(F.col("rank"))), name="rank_position"
    )
    return top_rows(ranked, ranking_sort_order("in_degree"), count).select(
        "position", *ranked.columns
    )


def latest_run(listings: DataFrame) -> DataFrame:
    """Filter `listings(run_date, page, rank)` to the latest run."""
    return listings.filter(
        F.col("run_date") == listings.select(F.max("run_date")).scalar()
    )


def top_pages_per_run(listings: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return `(run_date, position, page, rank)` for each run's top pages. Ranks are compared without rounding."""
    return top_rows(listings, ranking_sort_order("rank"), count, ["run_date"]).select(
        "run_date", "position", "page", "rank"
    )


def with_position_and_cumulative_share(listings: DataFrame) -> DataFrame:
    """Add each page's `position` in its run and the `cumulative_share` of the run's total rank at that position."""
    sliced = sort_into_slices(listings, ["run_date", *ranking_sort_order("rank")])
    ranked = number_sliced_rows(
        with_running_share(sliced, "rank", ["run_date"], "cumulative_share"),
        ["run_date"],
    )
    return ranked.select(*listings.columns, "position", "cumulative_share")


def top_list_changes(listings: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the pages that `entered`, `left` or `stayed` in the top `count` between consecutive runs."""
    ranked = with_position(listings, ranking_sort_order("rank"), ["run_date"])
    # There is at most one run per calendar day, so this unpartitioned window stays small.
    by_date = Window.orderBy("run_date")
    runs = ranked.select("run_date").distinct()
    runs = runs.withColumns(
        {
            "previous": F.lag("run_date").over(by_date),
            "next": F.lead("run_date").over(by_date),
        }
    )
    comparison_dates = F.array(
        F.when(F.col("previous").isNotNull(), F.col("run_date")), "next"
    )
    exploded_dates = F.posexplode(comparison_dates).alias("age", "run_date")
    comparison_rows = (
        lookup(ranked, runs, "run_date")
        .select("page", "position", exploded_dates)
        .dropna()
    )
    positions = comparison_rows.groupBy("run_date", "page").agg(
        F.max(F.when(F.col("age") == 1, F.col("position"))).alias("old_position"),
        F.max(F.when(F.col("age") == 0, F.col("position"))).alias("new_position"),
    )
    was_in_top = F.col("old_position") <= count
    is_in_top = F.col("new_position") <= count
    change = (
        F.when(was_in_top & is_in_top, "stayed")
        .when(is_in_top, "entered")
        .otherwise("left")
    )
    return positions.filter(was_in_top | is_in_top).withColumn("change", change)
