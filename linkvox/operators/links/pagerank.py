"""PageRank by power iteration.

Each iteration is one shuffle. Links stay in their sparse matrix blocks; only serialized ranks and partial sums of
contributions are shuffled. The dangling mass is sent with them, so several iterations can run as one Spark job.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order, round_rank, compute_next_rank
from linkvox.operators.links.blocks import Arrays
from linkvox.operators.links.fanout import Fanout
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.matrix import LinkMatrix, Step, block_metric
from linkvox.operators.ordering import top_rows
from linkvox.session import bind_to_session
from linkvox.storage.workspace import checkpoint, checkpoint_measuring

DAMPING = 0.85
ITERATIONS = 10
ITERATIONS_PER_JOB = 5
TOP_COUNT = 100


@dataclass(frozen=True)
class RankingSpec:
    """Configuration for one PageRank variant. Multiple specs share each pass over the links.

    `rank` names the output column, and `damping` is the probability of following a link. `teleport`
    names a column with each node's teleport probability; the default is a uniform distribution.
    `tallies` maps accumulator columns to per-iteration weights; every iteration adds its weighted ranks to them.
    """

    rank: str = "rank"
    damping: float = DAMPING
    teleport: str | None = None
    tallies: Mapping[str, Sequence[float]] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must be a probability, not {self.damping}")


@dataclass(frozen=True)
class Ranking:
    """PageRank state: `rows` holds `id`, `out_degree` and each spec's columns; `dangling` holds its dangling mass.

    After an iteration, `movement` holds each spec's L1 delta, maximum rank and rank sum, and `rows` is
    deserialized on every read.
    """

    surfers: Sequence[RankingSpec]
    rows: DataFrame
    dangling: dict[str, float]
    movement: dict[str, Sequence[float]] | None = None

    @cached_property
    def ranks(self) -> DataFrame:
        """The `rows`, checkpointed and co-partitioned with the nodes."""
        return (
            self.rows
            if self.movement is None
            else checkpoint(self.rows.repartition("id"))
        )


def dangling_mass(rank: Column) -> Column:
    """Sum `rank` over the nodes without outlinks, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(F.col("out_degree") == 0, rank)), F.lit(0.0))


def uniform_share(graph: IndexedGraph) -> float:
    """Return 1/N for a graph of N nodes."""
    return 1 / max(graph.node_count, 1)


def uniform_ranking(
    graph: IndexedGraph, surfers: Sequence[RankingSpec] = (RankingSpec(),)
) -> Ranking:
    """Build the standard initial ranking, in which all nodes have the same rank."""
    initial_ranks = {spec.rank: F.lit(uniform_share(graph)) for spec in surfers}
    return store_ranking(
        graph, graph.nodes.drop("page").withColumns(initial_ranks), surfers
    )


def store_ranking(
    graph: IndexedGraph,
    ranks: DataFrame,
    surfers: Sequence[RankingSpec] = (RankingSpec(),),
) -> Ranking:
    """Checkpoint the ranks of all nodes and compute their dangling mass in the same pass."""
    masses = {spec.rank: dangling_mass(F.col(spec.rank)) for spec in surfers}
    return Ranking(
        surfers, *checkpoint_measuring(bind_to_session(graph.session, ranks), **masses)
    )


def shares_per_link(
    ranks: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("rank",)
) -> DataFrame:
    """Return each node's `keys` and its per-link contribution for each rank in `columns`."""
    return ranks.selectExpr(
        *keys, *(f"try_divide({name}, out_degree) AS {name}" for name in columns)
    )


def sum_contributions(
    fanout: Fanout, ranks: DataFrame, columns: Sequence[str] = ("rank",)
) -> DataFrame:
    """Sum the incoming contributions to each rank in `columns` for every node with inlinks."""
    weight_factor = " * weight" if fanout.weighted else ""
    messages = fanout.send(shares_per_link(ranks, ["id"], columns))
    return messages.groupBy("id").agg(
        *(F.expr(f"sum({name}{weight_factor}) AS {name}") for name in columns)
    )


def complete_contributions(
    nodes: DataFrame, sums: DataFrame, columns: Sequence[str] = ("rank",)
) -> DataFrame:
    """Left join the output of `sum_contributions` onto `nodes`, filling in 0 for nodes without inlinks."""
    return nodes.join(sums.hint("shuffle_hash"), "id", "left").fillna(
        0.0, list(columns)
    )


def power_iterations(
    graph: IndexedGraph, initial: Ranking, iterations: int, each: bool = True
) -> Iterator[Ranking]:
    """Run `iterations` synchronous updates, yielding every ranking if `each` is true and otherwise only the last.

    The latter moves less data: it checkpoints only the ranks, periodically and before the last, measured iteration.
    """
    if iterations < 0:
        raise ValueError(
            f"the number of iterations must not be negative, not {iterations}"
        )
    if iterations == 0:
        return
    specs = initial.surfers
    columns = [spec.rank for spec in initial.surfers]
    accumulators = [name for spec in specs for name in spec.tallies]
    aggregates = (F.sum, F.sum, F.max, F.sum)
    metric_exprs = {
        name: F.array(
            *(
                agg(block_metric(i))
                for i, agg in enumerate(aggregates, start=spec_index * len(aggregates))
            )
        )
        for spec_index, name in enumerate(columns)
    }
    matrix = LinkMatrix(graph, initial.ranks)
    state = None
    is_sent = False
    for iteration, remaining in enumerate(reversed(range(iterations))):
        if not is_sent:
            state = matrix.step(
                state,
                partial(
                    _resume_ranks,
                    columns,
                    accumulators if remaining else accumulators + columns,
                ),
            )
        is_checkpoint = (
            each or not remaining or (remaining - 1) % ITERATIONS_PER_JOB == 0
        )
        is_sent = remaining > 0 and (each or not is_checkpoint)
        state = matrix.step(
            state,
            partial(
                _update_ranks,
                specs,
                uniform_share(graph),
                iteration,
                is_checkpoint,
                is_sent,
            ),
        )
        if is_checkpoint:
            state, metrics = checkpoint_measuring(state, **metric_exprs)
        if each or not remaining:
            rows = bind_to_session(
                graph.session, matrix.rows(state, initial.ranks.columns)
            )
            dangling = {name: metrics[name][0] or 0.0 for name in columns}
            yield Ranking(
                specs, rows, dangling, {name: metrics[name][1:] for name in columns}
            )


def _distribute_ranks(
    nodes: Arrays, columns: Sequence[str], kept: Arrays, metrics: Sequence[float] = ()
) -> Step:
    contributions = {
        name: nodes[name] / np.maximum(nodes["out_degree"], 1) for name in columns
    }
    masses = {
        f"dangling {name}": nodes[name][nodes["out_degree"] == 0].sum()
        for name in columns
    }
    return Step(kept, contributions, metrics, masses)


def _resume_ranks(
    columns: Sequence[str], kept: Sequence[str], nodes: Arrays, _: Arrays
) -> Step:
    return _distribute_ranks(nodes, columns, {name: nodes[name] for name in kept})


def _update_ranks(
    surfers: Sequence[RankingSpec],
    share: float,
    done: int,
    keeps: bool,
    sends: bool,
    nodes: Arrays,
    sums: Arrays,
) -> Step:
    """Compute a block's new ranks and each spec's metrics: dangling mass, L1 delta, maximum rank and rank sum."""
    ranks, accumulators, metrics = {}, {}, []
    for spec in surfers:
        name = spec.rank
        teleport = nodes[spec.teleport] if spec.teleport else share
        rank = ranks[name] = compute_next_rank(
            sums[name], teleport, sums[f"dangling {name}"], spec.damping
        )
        accumulators |= {
            column: nodes[column] + weights[done] * rank
            for column, weights in spec.tallies.items()
        }
        metrics += [
            rank[nodes["out_degree"] == 0].sum(),
            np.abs(rank - nodes[name]).sum(),
            rank.max(),
            rank.sum(),
        ]
    return _distribute_ranks(
        nodes | ranks,
        list(ranks) if sends else [],
        accumulators | ranks if keeps else accumulators,
        metrics,
    )


def compute_ranks(
    graph: IndexedGraph, initial: Ranking, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the final ranks after `iterations` updates."""
    return next(power_iterations(graph, initial, iterations, each=False), initial).ranks


def pagerank(
    graph: IndexedGraph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank and return `(id, page, out_degree, rank)` for every node. The ranks sum to 1."""
    return graph.named(
        compute_ranks(
            graph, uniform_ranking(graph, [RankingSpec(damping=damping)]), iterations
        )
    )


def top_pages(
    ranks: DataFrame, count: int = TOP_COUNT, within: Sequence[str] = ()
) -> DataFrame:
    """Return `(position, page, rank)` for the `count` highest-ranked pages, overall or per `within` group."""
    top_ranked = top_rows(
        ranks, ranking_sort_order(round_rank(F.col("rank"))), count, within
    )
    return top_ranked.select(*within, "position", "page", "rank")
