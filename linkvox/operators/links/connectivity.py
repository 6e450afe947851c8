"""Weakly connected components (islands) and strongly connected components of a link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.components import connected_components
from linkvox.operators.links.contraction import contract_bulk
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.propagation import least_labels
from linkvox.operators.skew import lookup, lookup_endpoints
from linkvox.storage.workspace import checkpoint, store, store_measuring


def islands(graph: IndexedGraph) -> DataFrame:
    """Return weakly connected components as `(page, island, island_size)`, each labelled by its smallest page name."""
    members = _assign_components(graph, connected_components(graph.links))
    summary = members.groupBy("component").agg(
        F.min("page").alias("island"), F.count("*").alias("island_size")
    )
    return lookup(members, summary, "component").select("page", "island", "island_size")


def find_strongly_connected_components(graph: IndexedGraph) -> DataFrame:
    """Return `(page, component, component_size, is_trap)`, where the pages of a component are mutually reachable.

    Each component is labelled by its smallest page name. A trap is a multi-page component with no outgoing links,
    so it acts as a rank sink.
    """
    pivot, bulk, cycle_links, outlinks = contract_bulk(graph)
    components = _label_strong_components(*_stored(cycle_links))
    pivot_row = components.filter(F.col("id") == pivot).first()
    bulk = bulk.withColumn(
        "component", F.lit(pivot_row["component"] if pivot_row else pivot).cast("long")
    )
    members = _assign_components(graph, components.union(bulk))
    outgoing_counts = (
        lookup_endpoints(outlinks, members.select("id", "component"))
        .filter(F.col("src_component") != F.col("dst_component"))
        .groupBy(F.col("src_component").alias("component"))
        .agg(F.count("*").alias("exits"))
    )
    sizes = members.groupBy("component").agg(
        F.min("page").alias("name"), F.count("*").alias("component_size")
    )
    is_trap = (F.col("component_size") > 1) & F.col("exits").isNull()
    summary = sizes.join(outgoing_counts, "component", "left").withColumn(
        "is_trap", is_trap
    )
    enriched = lookup(members, summary, "component")
    return enriched.select(
        "page", F.col("name").alias("component"), "component_size", "is_trap"
    )


def _assign_components(graph: IndexedGraph, components: DataFrame) -> DataFrame:
    """Return `(id, page, component)` for all nodes. Nodes missing from `components` become singleton components."""
    return checkpoint(
        graph.named(components).withColumn("component", F.coalesce("component", "id"))
    )


def _label_strong_components(links: DataFrame, count: int) -> DataFrame:
    """Return `(id, component)` for at least the nodes on a cycle, following Slota, Rajamanickam and Madduri (2014).

    Each pass labels every node with the minimum seed that reaches it (`ancestor`) and the minimum seed it reaches
    (`descendant`). If they match, the node belongs to that seed's component. All nodes of a component share both
    labels, so links between differently labelled nodes are dropped and the resulting acyclic chains are trimmed.
    The first pass uses a single seed, which resolves most of a wiki. Later passes use every node as a seed.
    """
    components = links.toDF("id", "component").limit(0)
    select_seeds = _select_pivot
    while count:
        seeds = select_seeds(links).selectExpr(
            "explode(array(label, ~label)) AS id", "label"
        )
        node_id, label = F.col("id"), F.col("label")
        node_labels = (
            least_labels(_with_reversed_copy(links), 2 * count, seeds)
            .groupBy(F.expr("greatest(id, ~id) AS id"))
            .agg(
                F.min(F.when(node_id >= 0, label)).alias("ancestor"),
                F.min(F.when(node_id < 0, label)).alias("descendant"),
            )
        )
        node_labels = store(node_labels)
        components = components.union(
            node_labels.filter("ancestor = descendant").select("id", "ancestor")
        )
        unresolved_links = (
            lookup_endpoints(links, node_labels, "left")
            .filter(
                "src_ancestor <=> dst_ancestor AND src_descendant <=> dst_descendant"
            )
            .filter("(src_ancestor = src_descendant) IS NOT TRUE")
        )
        links, count = _stored(unresolved_links)
        if count:
            links, count = _stored(_trim_acyclic_chains(links, count))
        select_seeds = _distinct_endpoints
    return components


def _stored(links: DataFrame) -> tuple[DataFrame, int]:
    links, metrics = store_measuring(links.select("src", "dst"), links=F.count("*"))
    return links, metrics["links"]


def _with_reversed_copy(links: DataFrame) -> DataFrame:
    """Append a reversed copy of the links on the negative ids `~id`, so one traversal covers both directions."""
    return links.union(links.select(F.bitwise_not("dst"), F.bitwise_not("src")))


def _select_pivot(links: DataFrame) -> DataFrame:
    """Return the node with the largest product of in-degree and out-degree, in the `label` column."""
    endpoints = links.select(F.posexplode(F.array("src", "dst")).alias("end", "label"))
    degree_product = F.count_if(F.col("end") == 0).cast("double") * F.count_if(
        F.col("end") == 1
    )
    return (
        endpoints.groupBy("label")
        .agg(degree_product.alias("paths"))
        .orderBy(F.desc("paths"), "label")
        .limit(1)
    )


def _distinct_endpoints(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("src", "dst")).alias("label")).distinct()


def _trim_acyclic_chains(links: DataFrame, count: int) -> DataFrame:
    """Drop nodes with no inlinks or whose only inlink comes from a dropped node, and do the same for outlinks."""
    inlinks = (
        _with_reversed_copy(links)
        .selectExpr("stack(2, dst, src, src, bigint(null)) AS (dst, src)")
        .groupBy("dst")
    )
    inlinks = store(
        inlinks.agg(F.count("src").alias("inlinks"), F.min("src").alias("src")).filter(
            "inlinks <= 1"
        )
    )
    seeds = inlinks.filter("inlinks = 0").selectExpr("dst AS id", "0 AS label")
    chain_nodes = least_labels(
        inlinks.filter("inlinks = 1"), 2 * count, seeds
    ).selectExpr("greatest(id, ~id) AS id", "label")
    return lookup_endpoints(links, chain_nodes.distinct(), "left").filter(
        "src_label IS NULL AND dst_label IS NULL"
    )
