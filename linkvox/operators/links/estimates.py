"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of the row count per key."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.storage.workspace import store

MERGE_GROUPS = 256
# Approximate size limit for one batch (wave) of shuffled sketches. Each batch scans all sketches, so the number of
# batches is capped and very large graphs use larger ones.
WAVE_BYTES = 1 << 30
MAX_WAVES = 8


def estimate_inlinks(link_list: DataFrame, precision: int = 12) -> DataFrame:
    """Return the exact inlink count (`sightings`) and approximate distinct count of `sources` per target `page`.

    The standard error is about 2 ** (-precision / 2), and small counts are exact.
    """
    source_count = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("src"), precision))
    by_target = link_list.filter(F.col("src") != F.col("dst")).groupBy(
        F.col("dst").alias("page")
    )
    return by_target.agg(F.count("*").alias("sightings"), source_count.alias("sources"))


def find_frequent_targets(link_list: DataFrame, share: float = 0.001) -> DataFrame:
    """Return `(page, total_rows, estimate)` for every target in at least `share` of the rows, and none below half that.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages, so no input rows are
    shuffled. Estimates never undercount, and overcount by at most `share` / 3 of the total rows.
    """
    max_items_tracked = math.ceil(8 / share)
    partial_sketches = (
        link_list.filter(F.col("dst").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(dst, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    items = merged.select(
        "total_rows",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")),
    )
    frequent = items.filter(F.col("count") >= 0.9 * share * F.col("total_rows"))
    return frequent.select(
        F.col("item").alias("page"), "total_rows", F.col("count").alias("estimate")
    )


def estimate_reach(
    graph: IndexedGraph, max_hops: int = 3, precision: int = 10
) -> DataFrame:
    """Return `(page, out_degree, reach)`, estimating how many pages are reachable within `max_hops`, including itself.

    Each page's HyperLogLog sketch is the union of its own and its targets' sketches from the previous hop
    (Boldi, Rosa and Vigna, 2011). One sketch per link is far larger than the graph itself, so sketches are sent in
    batches, and each batch's shuffle files are released before the next one starts.
    """
    if max_hops < 1:
        raise ValueError("reach needs at least one click")
    one_hop = graph.nodes.select("id", F.col("id").alias("ahead")).union(
        graph.links.select("src", "dst")
    )
    batches = [
        one_hop.groupBy("id").agg(F.hll_sketch_agg("ahead", precision).alias("sketch"))
    ]
    backward = graph.backward()
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    num_batches = min((graph.link_count << precision) // WAVE_BYTES + 1, MAX_WAVES)
    for _ in range(max_hops - 1):
        sketches = (
            reduce(DataFrame.union, map(store, batches))
            if len(batches) > 1
            else batches[0]
        )
        batches = [
            messages.groupBy("id").agg(merged_sketch)
            for messages in backward.relay_in_waves(sketches, num_batches)
        ]
    estimate = F.hll_sketch_estimate("sketch").alias("reach")
    reach = reduce(
        DataFrame.union, (store(batch.select("id", estimate)) for batch in batches)
    )
    return graph.nodes.join(reach, "id").drop("id")


def estimate_rank_quantiles(
    rankings: DataFrame, per_milles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate rank quantiles for each run as `(run_date, per_mille, pages, rank)`.

    Each `rank` is an input value within about `pages` / `accuracy` positions of the exact quantile.
    """
    ranks = F.percentile_approx(
        "rank", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    run_stats = rankings.groupBy("run_date").agg(
        F.count("*").alias("pages"), ranks.alias("ranks")
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(per_milles)), "ranks")).alias(
        "per_mille", "rank"
    )
    return run_stats.select("run_date", "pages", quantiles).select(
        "run_date", "per_mille", "pages", "rank"
    )
