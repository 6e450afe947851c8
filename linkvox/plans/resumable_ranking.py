"""A PageRank job that can be interrupted at any point and resumed by another process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.links.indexed_graph import (
    IndexedGraph,
    index_graph,
    load_graph,
    save_graph,
)
from linkvox.operators.links.pagerank import (
    DAMPING,
    ITERATIONS,
    RankingSpec,
    power_iterations,
    store_ranking,
    uniform_ranking,
)
from linkvox.storage.commits import CommitLog

_RANKS_SCHEMA = "id long, out_degree long, rank double"


def run_ranking(
    spark: SparkSession,
    folder: str,
    link_list: DataFrame | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run or resume PageRank up to `iterations`, committing the graph and each iteration to `folder`.

    `link_list` is read only if the folder has no graph yet. Committed iterations are never recomputed,
    partial writes are ignored, and each damping factor has its own commit log. Returns `page`, `rank`,
    `resumed_after` (the iteration this call resumed from) and `saved_rank` (the rank at that iteration).
    """
    graph = _load_or_build_graph(CommitLog(spark, f"{folder}/graph"), link_list)
    log = CommitLog(spark, f"{folder}/iterations-damping-{damping}")
    specs = [RankingSpec(damping=damping)]
    completed = min(log.last_number(), iterations)
    if completed:
        initial = store_ranking(
            graph, log.read(_RANKS_SCHEMA, numbers=[completed]).repartition("id"), specs
        )
    else:
        initial = uniform_ranking(graph, specs)

    latest = initial
    for iteration, latest in enumerate(
        power_iterations(graph, initial, iterations - completed), start=completed + 1
    ):
        log.write(iteration, latest.rows)

    ranks = graph.named(latest.ranks).join(
        initial.ranks.select("id", F.col("rank").alias("saved_rank")), "id"
    )
    return ranks.select(
        "page", "saved_rank", "rank", F.lit(completed).alias("resumed_after")
    )


def _load_or_build_graph(log: CommitLog, link_list: DataFrame | None) -> IndexedGraph:
    if commits := log.commits():
        return load_graph(log.spark, log.path(commits[1]))
    if link_list is None:
        raise ValueError(f"{log.folder} holds no graph yet, so the links are needed")
    graph = index_graph(link_list)
    with log.attempt(1) as attempt_name:
        save_graph(graph, log.path(attempt_name))
    return graph
