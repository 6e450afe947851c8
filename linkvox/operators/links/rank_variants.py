"""PageRank variants with custom initial ranks, teleport distributions, damping factors and stopping criteria."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order
from linkvox.operators.links.blocks import Arrays
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.matrix import LinkMatrix, Step, block_metric
from linkvox.operators.links.pagerank import (
    DAMPING,
    ITERATIONS,
    RankingSpec,
    compute_ranks,
    store_ranking,
    uniform_share,
)
from linkvox.operators.ordering import top_rows, with_position
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import checkpoint, checkpoint_measuring

PERIOD = 6
TOPICS_PER_PASS = 16
# Fraction of an estimate's error budget reserved for pruning visit counts too small to be worth propagating.
NEGLECTED_SHARE = 0.2
# Above this link count, the bytes saved by single precision justify its rounding error.
SINGLE_PRECISION_LINKS = 1_000_000


def converged_pagerank(
    graph: IndexedGraph,
    tolerance: float = 0.001,
    damping: float = DAMPING,
    neglected_share: float = 0.0,
) -> DataFrame:
    """Return `(page, rank, iterations)`, with every rank guaranteed within the relative `tolerance` of its limit.

    The limit is proportional to the expected visit counts of random walks that start once from every page and
    terminate instead of teleporting. These need no dangling mass, so a whole period of iterations runs as one job.
    Each period's visits are linear in those of the previous period. So once a period adds at most a fraction e of
    every page's first-period visits, all later periods combined add at most a fraction e of its total. This bound
    also holds in closed cycles and at the end of chains, where a test on the total change stops too early.

    Likewise, if at most w visits are pruned per page overall, no page loses more than a fraction w of its total.
    Pruning uses `neglected_share` of the error budget, which lets most pages stop propagating in later periods.
    Large graphs send visits in single precision if the tolerance leaves ample room; the bound covers the rounding.
    """
    if not (tolerance > 0 and 0 <= damping < 1 and 0 <= neglected_share < 1):
        raise ValueError(
            "convergence needs a positive tolerance, and a damping and a neglected share below 1"
        )
    max_error = tolerance / (1 + tolerance)
    epsilon = float(np.finfo(np.float32).eps)
    stop_threshold = (1 - neglected_share) * max_error
    # Visits decay to zero long before 1000 / (1 - damping) steps, so rounding cannot exhaust the error budget.
    use_float32 = (
        graph.link_count > SINGLE_PRECISION_LINKS
        and 1000 / (1 - damping) * epsilon < stop_threshold
    )
    matrix = LinkMatrix(graph, precision=np.float32 if use_float32 else np.float64)
    checkpointed = None
    num_steps = 0
    max_residual = 1.0
    while max_residual + use_float32 * num_steps * epsilon > stop_threshold:
        state = checkpointed
        num_steps = num_steps + PERIOD
        for step in range(num_steps - PERIOD, num_steps):
            # Visit counts from earlier periods are only needed in a period's last step.
            prior = checkpointed if step == num_steps - 2 else None
            state = matrix.step(
                state,
                partial(_advance_walk, step, damping, neglected_share * max_error),
                recalled=prior,
            )
        checkpointed, metrics = checkpoint_measuring(
            state, share=F.max(block_metric(0)), total=F.sum(block_metric(1))
        )
        max_residual = metrics["share"] or 0.0

    visits = checkpoint(matrix.rows(checkpointed, ["id", "visits"]))
    rank = F.col("visits") / (metrics["total"] or 1.0)
    return graph.named(visits).select(
        "page", rank.alias("rank"), F.lit(num_steps - 1).alias("iterations")
    )


def _advance_walk(
    step: int, damping: float, allowance: float, nodes: Arrays, sums: Arrays
) -> Step:
    """Advance the random walks by one link. New walks start in each step of the first period.

    The last step of a period stores the cumulative `visits` and those of the `first` period. Its metrics are the
    maximum ratio of this period's visits to the first period's, and the sum of the cumulative visits.
    """
    arrivals, (next_period, next_step) = (step < PERIOD) + damping * sums[
        "arrivals"
    ], divmod(step + 1, PERIOD)
    # Halving the threshold every period keeps a page's pruned visits within `allowance` for any number of periods.
    prune_threshold = allowance / PERIOD * 0.5**next_period if next_period else 0.0
    messages = {
        "arrivals": np.where(
            arrivals > prune_threshold,
            arrivals / np.maximum(nodes["out_degree"], 1),
            0.0,
        )
    }
    if next_step:
        return Step({}, messages)
    first_visits = nodes.get("first", arrivals)
    visits = nodes.get("visits", 0.0) + arrivals
    return Step(
        {"first": first_visits, "visits": visits},
        messages,
        [(arrivals / first_visits).max(), visits.sum()],
    )


def estimate_top_pages(
    graph: IndexedGraph, count: int, tolerance: float = 0.1, damping: float = DAMPING
) -> DataFrame:
    """Return `(page, position, estimate)` for the top pages, each guaranteed within the relative `tolerance`.

    Visits can only be underestimated, by at most a factor of 1 + `tolerance`. A page is therefore included if its
    true rank exceeds the true top-`count` cutoff by this factor, and excluded if it is below it by the same factor.
    """
    ranks = converged_pagerank(graph, tolerance, damping, NEGLECTED_SHARE)
    top = top_rows(
        ranks.select("page", F.col("rank").alias("estimate")),
        ranking_sort_order("estimate"),
        count,
    )
    return top.select("page", "position", "estimate")


def warm_pagerank(
    graph: IndexedGraph, prior_ranks: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `(page, start_rank, rank)`, warm-started from `prior_ranks(page, rank)` with one row per page.

    Missing nodes start at the minimum prior rank. Initial ranks are normalized to sum to 1, or uniform if all are 0.
    """
    prior_ranks, prior_metrics = checkpoint_measuring(
        prior_ranks.select("page", "rank"), lowest=F.min("rank")
    )
    seed_rank = F.coalesce("rank", F.lit(prior_metrics["lowest"] or 0.0)).alias("rank")
    seeds = graph.nodes.join(prior_ranks, "page", "left").select(
        "id", "out_degree", seed_rank
    )
    seeds, seed_metrics = checkpoint_measuring(seeds, total=F.sum("rank"))
    normalized = (
        F.col("rank") / seed_metrics["total"]
        if seed_metrics["total"]
        else F.lit(uniform_share(graph))
    )
    initial = store_ranking(
        graph,
        seeds.withColumns({"start_rank": normalized, "rank": normalized}).repartition(
            "id"
        ),
    )
    return graph.named(compute_ranks(graph, initial, iterations)).select(
        "page", "start_rank", "rank"
    )


def pagerank_per_damping(
    graph: IndexedGraph, percents: Sequence[int], iterations: int = ITERATIONS
) -> DataFrame:
    """Return `(damping_percent, page, rank)` for several damping factors, computed from a single PageRank run.

    After n iterations with damping d, the last teleport was k < n steps ago with probability (1 - d) * d ** k. The
    ranks are therefore a weighted sum of the undamped (d = 1) ranks after 0 to n iterations.
    """
    specs = {
        percent: RankingSpec(f"rank_{percent}", percent / 100) for percent in percents
    }
    uniform_rank = uniform_share(graph)
    step_weights = {}
    columns = {"rank": F.lit(uniform_rank)}
    for spec in specs.values():
        weights = [
            (1 - spec.damping) * spec.damping**k for k in range(iterations)
        ] + [spec.damping**iterations]
        columns[spec.rank], step_weights[spec.rank] = (
            F.lit(weights[0] * uniform_rank),
            weights[1:],
        )
    initial = store_ranking(
        graph,
        graph.nodes.drop("page").withColumns(columns),
        [RankingSpec(damping=1.0, tallies=step_weights)],
    )
    return _unpivot_ranks(
        graph.named(compute_ranks(graph, initial, iterations)), specs, "damping_percent"
    )


def topic_pagerank(
    graph: IndexedGraph, topic_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `(topic, page, rank)` for all nodes, using each topic's pages as its start and teleport set.

    Topics with no page in the graph produce no rows. Up to TOPICS_PER_PASS topics are batched per pass over the links.
    """
    seeds = checkpoint(
        graph.nodes.join(
            topic_pages.select("topic", "page").dropna().distinct(), "page"
        )
    )
    shares = seeds.groupBy("topic").agg((1 / F.count("*")).alias("share"))
    topics, metrics = checkpoint_measuring(
        with_position(shares, ["topic"], name="number"), topics=F.count("*")
    )
    if not metrics["topics"]:
        return seeds.select("topic", "page", F.lit(0.0).alias("rank"))

    seeds = lookup(seeds, topics, "topic")
    topic_numbers = range(1, metrics["topics"] + 1)
    batch_ranks = [
        _rank_topics(
            graph, seeds, topic_numbers[offset : offset + TOPICS_PER_PASS], iterations
        )
        for offset in range(0, len(topic_numbers), TOPICS_PER_PASS)
    ]
    return lookup(reduce(DataFrame.union, batch_ranks), topics, "number").select(
        "topic", "page", "rank"
    )


def _rank_topics(
    graph: IndexedGraph, seeds: DataFrame, numbers: Sequence[int], iterations: int
) -> DataFrame:
    specs = {
        number: RankingSpec(f"rank_{number}", teleport=f"teleport_{number}")
        for number in numbers
    }
    teleport_cols = [
        F.max(F.when(F.col("number") == number, F.col("share"))).alias(spec.teleport)
        for number, spec in specs.items()
    ]
    teleports = (
        graph.nodes.drop("page")
        .join(seeds.groupBy("id").agg(*teleport_cols), "id", "left")
        .fillna(0.0)
    )
    ranks = teleports.withColumns(
        {spec.rank: F.col(spec.teleport) for spec in specs.values()}
    )
    initial = store_ranking(graph, ranks, list(specs.values()))
    return _unpivot_ranks(
        graph.named(compute_ranks(graph, initial, iterations)), specs, "number"
    )


def _unpivot_ranks(
    ranks: DataFrame, specs: dict[int, RankingSpec], key: str
) -> DataFrame:
    rows = [
        F.struct(F.lit(value).alias(key), "page", F.col(spec.rank).alias("rank"))
        for value, spec in specs.items()
    ]
    return ranks.select(F.inline(F.array(*rows)))
