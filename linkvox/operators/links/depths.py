"""Single-source shortest click paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.propagation import least_labels
from linkvox.operators.skew import lookup


def click_paths(graph: IndexedGraph, start: str | None = None) -> DataFrame:
    """Return `(page, depth, via)` for shortest paths from `start`, which defaults to the page with the most inlinks.

    `depth` is the number of clicks and `via` is the predecessor on a shortest path, with ties broken by the largest
    page name. Both are null for unreachable pages.
    """
    if start is None:
        origin = graph.in_degrees().orderBy(*ranking_sort_order("in_degree")).limit(1)
    else:
        origin = graph.nodes.filter(F.col("page") == start)
    distances = least_labels(
        graph.links, graph.link_count, origin.withColumn("label", F.lit(0)), step=1
    )
    depths = graph.named(
        distances.select("id", F.col("label").cast("int").alias("depth"))
    )

    sources = depths.dropna().select(
        F.col("id").alias("src"), (-F.col("depth")).alias("nearness"), "page"
    )
    by_target = lookup(graph.links, sources, "src").groupBy(F.col("dst").alias("id"))
    predecessors = by_target.agg(
        F.max(F.struct("nearness", "page"))["page"].alias("via")
    )
    via = F.when(F.col("depth") > 0, F.col("via")).alias("via")
    return depths.join(predecessors, "id", "left").select("page", "depth", via)
