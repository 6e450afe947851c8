"""Minimum label propagation, with a job count that is logarithmic in chain length.

A few hops cover nearly all of a wiki, but long chains and cycles would need one stage per additional link,
so they are shortcut. Sending a label back to the node it came from never improves it. If a link's source has
only one other inlink, that predecessor (`feeder`) therefore supplies every label the link will propagate, so the
link can start at the predecessor's source. Pointer doubling applies this to whole chains, one-way or bidirectional.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.links.fanout import Fanout, graph_session
from linkvox.operators.skew import lookup, lookup_endpoints
from linkvox.session import bind_to_session
from linkvox.storage.workspace import checkpoint_measuring, store_measuring

HOPS_PER_PASS = 6
# Shortcutting costs about this many passes. The pass count doubles after each round, in case shortcuts do not help.
PASSES_BEFORE_JUMP = 6


def least_labels(
    links: DataFrame, link_count: int, seeds: DataFrame, step: int = 0
) -> DataFrame:
    """Return `(id, label)` with the minimum label of each node reachable from `seeds(id, label)` over `links`.

    Labels increase by `step` per link. Seeds of 0 with a step of 1 give distances; a step of 0 gives the minimum seed.
    """
    spark = links.sparkSession
    passes = PASSES_BEFORE_JUMP
    links = links.select("src", "dst", F.lit(step).cast("long").alias("weight"))
    labels = seeds.select("id", F.col("label").cast("long"), F.lit(True).alias("fresh"))
    while True:
        fanout = Fanout(graph_session(spark, link_count), links, link_count)
        for _ in range(passes):
            labels, min_active_label = _propagate_fresh_labels(fanout, labels)
            if min_active_label is None:
                return bind_to_session(spark, labels.drop("fresh"))

        labeled_links = lookup_endpoints(links, labels.drop("fresh"), "left")
        paths = _shortcut_chains(
            labeled_links.filter(
                F.isnull("dst_label") | (F.col("dst_label") > min_active_label)
            )
        )
        candidates = paths.dropna().select(
            F.col("dst").alias("id"),
            F.col("offer").alias("label"),
            F.expr("true AS sent"),
        )
        labels = _keep_min_label(candidates.union(labels.toDF("id", "label", "sent")))
        shortcuts = paths.filter("start != dst").groupBy(
            F.col("start").alias("src"), "dst"
        )
        links, metrics = store_measuring(
            shortcuts.agg(F.min("weight").alias("weight")), links=F.count("*")
        )
        link_count, passes = metrics["links"], 2 * passes


def _keep_min_label(messages: DataFrame) -> DataFrame:
    """Keep the minimum `label` per node, marking it `fresh` if it was `sent` and improves on the current label."""
    sent = F.col("sent")
    label = F.col("label")
    incoming = F.col("offered")
    current = F.col("held")
    min_labels = [
        F.min(F.when(sent, label)).alias("offered"),
        F.min(F.when(~sent, label)).alias("held"),
    ]
    columns = [
        F.least(incoming, current).alias("label"),
        F.coalesce(incoming < current, current.isNull()).alias("fresh"),
    ]
    return messages.groupBy("id").agg(*min_labels).select("id", *columns)


def _propagate_fresh_labels(
    fanout: Fanout, labels: DataFrame
) -> tuple[DataFrame, int | None]:
    """Propagate active (`fresh`) labels HOPS_PER_PASS hops in one job. Also return the minimum label still active."""
    for _ in range(HOPS_PER_PASS):
        labels = _keep_min_label(
            fanout.relay(labels, "fresh").withColumn(
                "label", F.col("label") + F.col("weight")
            )
        )
    labels, metrics = checkpoint_measuring(
        labels, least_fresh=F.min(F.when(F.col("fresh"), F.col("label")))
    )
    return labels, metrics["least_fresh"]


def _shortcut_chains(links: DataFrame) -> DataFrame:
    """Return `(start, dst, weight, offer)`: each link extended to its chain's start, with its minimum candidate label.

    A chain is identified by its first link `(start, ...)`, whose predecessor is the link `(feeder, start)`. A cycle
    has no start, so pointer doubling stops once no more chains reach their start and no candidate label improves.
    """
    inlinks = links.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("inlinks"),
        F.array_distinct(F.array(F.min("src"), F.max("src"))).alias("sources"),
    )
    low_degree_nodes = inlinks.filter("inlinks <= 2").select(
        F.col("node").alias("src"), "sources"
    )
    other_sources = F.array_remove("sources", F.col("dst"))
    chains = lookup(links, low_degree_nodes, "src", "left").select(
        "src",
        "dst",
        F.when(F.size(other_sources) == 1, F.get(other_sources, 0)).alias("feeder"),
        F.col("src").alias("start"),
        "weight",
        (F.col("src_label") + F.col("weight")).alias("offer"),
    )
    chains, metrics = store_measuring(chains, changed=F.max(F.isnotnull("feeder")))
    while metrics["changed"]:
        predecessors = chains.selectExpr(
            "src AS feeder",
            "dst AS start",
            "struct(feeder, start, weight, offer) AS earlier",
        )
        candidate_label = F.least("offer", F.col("earlier.offer") + F.col("weight"))
        extended = lookup(
            chains.filter(F.isnotnull("feeder")), predecessors, ["feeder", "start"]
        ).select(
            "src",
            "dst",
            "earlier.feeder",
            "earlier.start",
            (F.col("earlier.weight") + F.col("weight")).alias("weight"),
            candidate_label.alias("offer"),
            (
                F.isnull("earlier.feeder") | ~candidate_label.eqNullSafe(F.col("offer"))
            ).alias("changed"),
        )
        resolved = chains.filter(F.isnull("feeder")).withColumn("changed", F.lit(False))
        chains, metrics = store_measuring(
            extended.union(resolved), changed=F.max("changed")
        )
    return chains.select("start", "dst", "weight", "offer")
