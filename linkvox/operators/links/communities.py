"""Topic community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.ranks import round_rank
from linkvox.operators import skew
from linkvox.operators.links.blocks import Arrays
from linkvox.operators.links.fanout import graph_session, reverse_links
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.inlinks import Inlinks
from linkvox.operators.skew import lookup, lookup_endpoints
from linkvox.session import bind_to_session, default_task_count
from linkvox.storage.workspace import (
    checkpoint,
    checkpoint_measuring,
    store,
    store_measuring,
)

# Move only some nodes per sweep so neighbours do not oscillate. Moves of whole communities conflict more often.
PAGE_MOVE_FRACTION = 0.8
COMMUNITY_MOVE_FRACTION = 0.5
# A sweep realizes roughly this fraction of the gain predicted for moving each node in isolation.
MIN_REALIZED_GAIN_RATIO = 1 / 3
# A community counts as small for a node if its size penalty is below this fraction of its score.
SMALL_COST = 0.02
GAIN_DECIMALS = 12
# Modularity changes below this tolerance may be rounding errors.
EPSILON = 1e-11
# Every sweep squares the optimizer's size estimate for a checkpoint, and only writing a table resets it.
SWEEPS_PER_TABLE = 8
VOLUME_BYTES = 24

_CANDIDATE_SCHEMA = "id long, community long, volume long, share double, own double"


@dataclass(frozen=True)
class CommunityLevel:
    """One Louvain level: `membership(id, community)` for linked pages, its `modularity`, and the number of `sweeps`."""

    membership: DataFrame
    modularity: float
    sweeps: int


def find_communities(graph: IndexedGraph, min_rise: float = 0.001) -> DataFrame:
    """Return `(id, community)` for every page with a link, from the final level of `iter_community_levels`."""
    return deque(iter_community_levels(graph, min_rise), maxlen=1)[0].membership


def iter_community_levels(
    graph: IndexedGraph, min_rise: float = 0.001
) -> Iterator[CommunityLevel]:
    """Yield progressively coarser communities that increase modularity, treating links as undirected.

    At each level, nodes move to their best neighbouring community over repeated sweeps. The communities then
    become the nodes of the next level. Modularity is measured after every sweep, and a sweep that does not improve
    it is rolled back. There is no iteration limit: sweeps continue while the expected gain of the next one exceeds
    `min_rise`, and levels continue while the gain of the previous one exceeds it.
    """
    ties = store(
        graph.links.union(reverse_links(graph.links))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    membership = None
    while True:
        level, gain = _run_local_moves(
            ties,
            PAGE_MOVE_FRACTION if membership is None else COMMUNITY_MOVE_FRACTION,
            min_rise,
        )
        assignments = level.membership
        if membership is None:
            membership = assignments
        else:
            merged = lookup(
                membership.toDF("id", "node"),
                assignments.toDF("node", "community"),
                "node",
            )
            membership = store(merged.drop("node"))
        yield replace(level, membership=membership)
        if gain <= min_rise:
            return
        community_edges = (
            lookup_endpoints(ties, assignments)
            .groupBy("src_community", "dst_community")
            .agg(F.sum("weight"))
        )
        ties = store(community_edges.toDF("src", "dst", "weight"))


def name_communities(ranks: DataFrame, membership: DataFrame) -> DataFrame:
    """Return `(page, community, community_size, community_rank, rank)`, naming communities by their top-ranked page."""
    members = checkpoint(
        ranks.join(membership, "id", "left").withColumn(
            "community", F.coalesce("community", "id")
        )
    )
    summary = members.groupBy("community").agg(
        F.max(F.struct(round_rank(F.col("rank")), "page"))["page"].alias("name"),
        F.count("*").alias("community_size"),
        F.sum("rank").alias("community_rank"),
    )
    enriched = lookup(members, summary, "community")
    return enriched.select(
        "page",
        F.col("name").alias("community"),
        "community_size",
        "community_rank",
        "rank",
    )


def _run_local_moves(
    ties: DataFrame, max_move_fraction: float, min_rise: float
) -> tuple[CommunityLevel, float]:
    """Run local moves on the symmetric edges `ties(src, dst, weight)` and return the level and its modularity gain.

    Among equally connected communities, modularity favours the smallest, so fragments would take many sweeps to grow.
    Nodes therefore prefer the largest of the small communities (`gathering`) as long as that improves modularity.

    After a rejected sweep, the move fraction is halved and each moving node picks its best community. The node with
    the highest gain is then always included, and modularity is guaranteed to increase if it is the only one to move.
    """
    is_self_loop = F.col("src") == F.col("dst")
    degrees = ties.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("degree"),
        F.sum(F.when(is_self_loop, F.col("weight"))).alias("loop"),
        F.count("*").alias("ties"),
    )
    degrees, totals = store_measuring(
        degrees,
        nodes=F.count("*"),
        weight=F.sum("degree"),
        loops=F.sum("loop"),
        ties=F.sum("ties"),
    )
    if not totals["ties"]:
        return CommunityLevel(degrees.selectExpr("id", "id AS community"), 0.0, 0), 0.0

    session = graph_session(ties.sparkSession, totals["ties"])
    nodes = degrees.selectExpr("id", "degree", "ties AS inlinks")
    neighbors = Inlinks(
        nodes, ties.filter(~is_self_loop), totals["nodes"] + totals["ties"]
    )
    singletons = bind_to_session(session, degrees).selectExpr(
        "id", "degree", "id AS community"
    )
    initial = current = _evaluate_moves(
        neighbors, singletons, totals["weight"], totals["nodes"]
    )
    move_fraction = max_move_fraction
    sweep = 0
    accepted_sweeps = 0
    target_column = "gathering"
    while max(current.top_gain, move_fraction * current.total_gain) > 2 * EPSILON:
        sweep += 1
        # Codegen inlines numeric literals but not strings, so quoting `sweep` avoids recompiling on ordinary sweeps.
        should_move = f"pmod(xxhash64(id, '{sweep}'), {1 << 40}) < {int(move_fraction * (1 << 40))}"
        should_move += (
            f" OR id = {current.keenest}" if move_fraction < max_move_fraction else ""
        )
        moved = current.nodes.selectExpr(
            "id",
            "degree",
            f"if({should_move}, {target_column}, community) AS community",
        )
        moved = moved if (accepted_sweeps + 1) % SWEEPS_PER_TABLE else store(moved)
        proposed = _evaluate_moves(neighbors, moved, totals["weight"], totals["nodes"])
        if proposed.modularity <= current.modularity + EPSILON:
            move_fraction = move_fraction / 2
            target_column = "best"
            continue
        current = proposed
        move_fraction = min(2 * move_fraction, max_move_fraction)
        accepted_sweeps = accepted_sweeps + 1
        if MIN_REALIZED_GAIN_RATIO * current.total_gain <= min_rise:
            break
    self_loop_fraction = (totals["loops"] or 0) / totals["weight"]
    membership = bind_to_session(
        ties.sparkSession, current.nodes.select("id", "community")
    )
    return (
        CommunityLevel(membership, self_loop_fraction + current.modularity, sweep),
        current.modularity - initial.modularity,
    )


@dataclass(frozen=True)
class _MoveEvaluation:
    """`nodes` with their current `community`, `best` and `gathering` targets, and the gains of moving in isolation."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    top_gain: float
    keenest: int


def _evaluate_moves(
    neighbors: Inlinks, nodes: DataFrame, total_weight: int, node_count: int
) -> _MoveEvaluation:
    """Compute modularity and score candidate moves for `nodes(id, degree, community)`.

    A community's score (`worth`) for a node is the fraction of the node's edge weight going into it, minus the
    community's fraction of the total weight, excluding the node. `own` applies that exclusion: it is negative for the
    node's current community and 0 otherwise, and also encodes the node's degree. Only shortlisted candidates are
    shuffled. Selection uses two hash aggregations, so a hub's neighbours are never collected in a single task.
    """
    members = _with_volumes(nodes, node_count).select("id", "community", "volume")
    shortlist = neighbors.visit(
        members, partial(_select_candidates, total_weight), _CANDIDATE_SCHEMA
    )
    candidates = shortlist.groupBy("id", "community").agg(
        F.expr(
            f"bigint(rint((sum(share) - max(volume) / {total_weight}) * 1e{GAIN_DECIMALS})) AS worth"
        ),
        F.expr(
            f"bigint(rint((max(volume) / {total_weight} + min(own)) * 1e{GAIN_DECIMALS})) AS cost"
        ),
        F.expr("min(own) AS own"),
    )
    moves = candidates.groupBy("id").agg(
        F.expr(f"bigint(rint(-min(own) * {total_weight})) AS degree"),
        F.expr("min_by(community, own) AS community"),
        _best_community("worth").alias("best"),
        _best_community(f"worth + if(cost < {SMALL_COST}D * worth, 2 * cost, 0)").alias(
            "gathering"
        ),
        F.expr(
            f"-2 * min(own) * (max(worth) - min_by(worth, own)) / 1e{GAIN_DECIMALS} AS gain"
        ),
        # Each node contributes its current community's score to modularity, minus its self-interaction term.
        F.expr(
            f"-min(own) * (min_by(worth, own) / 1e{GAIN_DECIMALS} + min(own)) AS part"
        ),
    )
    gain_aggs = {
        "total_gain": F.sum("gain"),
        "top_gain": F.max("gain"),
        "keenest": F.expr("max(struct(gain, id)).id"),
    }
    checkpointed, metrics = checkpoint_measuring(
        moves, modularity=F.sum("part"), **gain_aggs
    )
    return _MoveEvaluation(checkpointed, **metrics)


def _select_candidates(total_weight: int, nodes: Arrays, ties: Arrays) -> Arrays:
    """Shortlist a block's candidates: each node's current, best and `gathering` communities, or all for a hub."""
    home_idx = np.flatnonzero(nodes["is_home"])
    self_edges = {
        "node": home_idx,
        "weight": 0 * home_idx,
        "community": nodes["community"][home_idx],
        "volume": nodes["volume"][home_idx],
    }
    edges = pa.table(
        {
            name: np.concatenate([ties[name], column])
            for name, column in self_edges.items()
        }
    )
    candidates = edges.group_by(["node", "community"], use_threads=False).aggregate(
        [("weight", "sum"), ("volume", "max")]
    )
    node, community, volume = (
        candidates[name].to_numpy() for name in ("node", "community", "volume_max")
    )

    is_current = (community == nodes["community"][node]) & nodes["is_home"][node]
    degree = nodes["degree"][node]
    correction = np.where(is_current, -degree / total_weight, 0.0)
    share = candidates["weight_sum"].to_numpy() / degree - correction
    score = np.rint((share - volume / total_weight) * 10.0**GAIN_DECIMALS)
    penalty = np.rint((volume / total_weight + correction) * 10.0**GAIN_DECIMALS)
    is_selected = is_current | nodes["is_hub"][node]
    for objective in (
        score,
        score + np.where(penalty < SMALL_COST * score, 2 * penalty, 0),
    ):
        np.maximum.at(
            max_per_node := np.full(len(nodes["id"]), -np.inf), node, objective
        )
        is_selected |= objective == max_per_node[node]
    columns = {
        "id": nodes["id"][node],
        "community": community,
        "volume": volume,
        "share": share,
        "own": correction,
    }
    return {name: column[is_selected] for name, column in columns.items()}


def _best_community(score_sql: str) -> Column:
    """Select the community that maximizes `score_sql`, breaking ties by the node's current community, then by hash."""
    tiebreak = f"if(own < 0, {1 << 21}, pmod(xxhash64(community), {1 << 21}))"
    return F.expr(f"max_by(community, ({score_sql}) * {1 << 22} + {tiebreak})")


def _with_volumes(nodes: DataFrame, node_count: int) -> DataFrame:
    """Add the `volume` of each node's community, using a broadcast or salted join to avoid skew."""
    if node_count * VOLUME_BYTES <= skew.BROADCAST_BYTES:
        return nodes.join(
            F.broadcast(
                nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
            ),
            "community",
        )
    salted = nodes.withColumn(
        "salt", F.pmod("id", F.lit(default_task_count(nodes.sparkSession)))
    )
    volumes = salted.groupBy("community", "salt").agg(
        F.sum(F.sum("degree")).over(Window.partitionBy("community"))
    )
    return salted.join(
        volumes.toDF("community", "salt", "volume").hint("shuffle_hash"),
        ["community", "salt"],
    )
