"""Triangle counts and local clustering coefficients for the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.skew import lookup, lookup_endpoints
from linkvox.storage.workspace import store


def count_triangles(graph: IndexedGraph) -> DataFrame:
    """Return `(page, neighbors, triangles, clustering)`, treating links as undirected edges.

    Each adjacency list holds only higher-degree neighbours (Chiba and Nishizeki, 1985). With m edges, no list
    exceeds sqrt(2m) entries, even for large hubs, and each triangle is found once by intersecting two lists.
    Lists are sorted by ascending degree. Each neighbour receives only the suffix after its own entry, because
    its adjacency list cannot contain an earlier one.
    """
    edges = store(
        graph.links.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    degrees = store(
        edges.selectExpr("explode(array(src, dst)) AS id")
        .groupBy("id")
        .count()
        .toDF("id", "neighbors")
    )
    src_is_lower = F.col("src_neighbors") <= F.col("dst_neighbors")
    src, dst = (
        F.expr(f"struct({end}_neighbors AS neighbors, {end} AS id)")
        for end in ("src", "dst")
    )
    lower = F.when(src_is_lower, F.col("src")).otherwise(F.col("dst"))
    upper = F.when(src_is_lower, dst).otherwise(src)
    oriented = (
        lookup_endpoints(edges, degrees)
        .select(lower.alias("id"), upper.alias("upper"))
        .repartition("id")
    )
    adjacency = store(
        oriented.groupBy("id").agg(
            F.sort_array(F.collect_list("upper"))["id"].alias("above")
        )
    )

    exploded = adjacency.selectExpr(
        "id", "above", "posexplode(slice(above, 1, size(above) - 1)) AS (place, middle)"
    )
    wedges = exploded.selectExpr(
        "id", "middle", "slice(above, place + 2, size(above)) AS above"
    )
    candidates = lookup(wedges, adjacency.toDF("middle", "further"), "middle")
    triples = candidates.select(
        "id", "middle", F.explode(F.array_intersect("above", "further")).alias("top")
    )
    counts = (
        triples.selectExpr("explode(array(id, middle, top)) AS id")
        .groupBy("id")
        .count()
        .toDF("id", "triangles")
    )

    neighbors = F.col("neighbors")
    triangles = F.col("triangles")
    clustering = F.coalesce(
        F.try_divide(2 * triangles, neighbors.cast("double") * (neighbors - 1)),
        F.lit(0.0),
    )
    pages = graph.named(degrees.join(counts, "id", "left")).fillna(0)
    return pages.select("page", neighbors, triangles, clustering.alias("clustering"))
