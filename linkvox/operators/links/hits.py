"""HITS hub and authority scores (Kleinberg, 1999)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.links.blocks import Arrays
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.matrix import LinkMatrix, Step, block_metric
from linkvox.storage.workspace import checkpoint, checkpoint_measuring


def compute_hits_scores(graph: IndexedGraph, iterations: int = 10) -> DataFrame:
    """Return HITS scores as `(page, hub, authority)`. Each score column sums to 1 if the graph has links.

    Normalizing authorities would only rescale the next hub scores, so they are stored and normalized only at the end.
    """
    if iterations < 1:
        raise ValueError("hub and authority scores need at least one iteration")
    matrix, totals = LinkMatrix(graph), {"hub": 1.0}
    state = matrix.step(
        None, lambda nodes, _: Step({}, {"hub": np.ones(len(nodes["id"]))})
    )
    for remaining in reversed(range(iterations)):
        state = matrix.step(
            state,
            partial(_update_authorities, totals["hub"] or 1.0, remaining == 0),
            backward=True,
        )
        state = matrix.step(state, partial(_update_hubs, remaining == 0))
        state, totals = checkpoint_measuring(
            state, hub=F.sum(block_metric(0)), authority=F.sum(block_metric(1))
        )
    scores = graph.named(checkpoint(matrix.rows(state, ["id", "hub", "authority"])))
    return scores.select(
        "page",
        *(
            (F.col(name) / (totals[name] or 1.0)).alias(name)
            for name in ("hub", "authority")
        )
    )


def _update_authorities(
    hub_total: float, is_last: bool, _: Arrays, sums: Arrays
) -> Step:
    scores = {"authority": sums["hub"] / hub_total}
    return Step(scores if is_last else {}, scores)


def _update_hubs(is_last: bool, nodes: Arrays, sums: Arrays) -> Step:
    hub = sums["authority"]
    if is_last:
        return Step(
            {"hub": hub, "authority": nodes["authority"]},
            {},
            [hub.sum(), nodes["authority"].sum()],
        )
    return Step({}, {"hub": hub}, [hub.sum()])
