"""Graph contraction as a preprocessing step for finding strongly connected components.

A few forward and backward hops from a well-connected *pivot* find most of its component, the *bulk*. The same hops
trim pages that are not on a cycle. They run on the blocks of the link matrix, where each hop sends two bits per slot
and direction. Stopping early is safe because unresolved pages remain in the graph.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.links.blocks import (
    KEPT,
    GraphBlock,
    BlockLinks,
    unpack_messages,
    build_message_table,
)
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.matrix import block_metric, build_pooled_blocks
from linkvox.operators.skew import lookup
from linkvox.session import bind_to_session
from linkvox.storage.workspace import checkpoint_measuring, store

HOPS_PER_JOB = 6
MAX_JOBS = 4
# Each hop scans all links, so stop once a hop updates no more than this fraction of the pages.
WORTHWHILE_SHARE = 0.002

_MARKS = ("reached", "reaches", "is_open", "in_bulk")


class Contraction(NamedTuple):
    """A contracted graph in which `pivot` represents the pages in `bulk(id)`, all of which belong to its component.

    `cycle_links` preserves the components of the remaining pages. A multi-page component has an outgoing link in
    `outlinks` if and only if it has one in the original graph.
    """

    pivot: int
    bulk: DataFrame
    cycle_links: DataFrame
    outlinks: DataFrame


def contract_bulk(graph: IndexedGraph) -> Contraction:
    """Contract the bulk of a graph into its pivot and drop links that are known not to be on a cycle."""
    pivot, marks = _mark_reachability(graph)
    node_id = F.col("id")
    pivot_id = F.lit(pivot).cast("long")
    bulk = marks.filter("in_bulk").filter(node_id != pivot_id)
    remaining = marks.filter("NOT in_bulk")
    unresolved = remaining.filter("is_open")
    outlinks = store(
        lookup(graph.links, unresolved.select(node_id.alias("src")), "src").select(
            "src", "dst"
        )
    )
    cycle_links = (
        lookup(outlinks, unresolved.select(node_id.alias("dst")), "dst")
        .select("src", "dst")
        .union(unresolved.filter("reached").select(pivot_id, node_id))
        .union(unresolved.filter("reaches").select(node_id, pivot_id))
    )
    outlinks = outlinks.union(remaining.filter("reached").select(pivot_id, node_id))
    return Contraction(pivot, bulk.select("id"), cycle_links, outlinks)


def _mark_reachability(graph: IndexedGraph) -> tuple[int, DataFrame]:
    """Return the pivot and a DataFrame with the `id` and reachability marks of every page."""
    blocks = build_pooled_blocks(graph, graph.nodes.select("id"))
    pivot_row = (
        blocks.apply(None, _select_block_pivot, "id long, paths long")
        .agg(F.max(F.struct("paths", "id")))
        .first()[0]
    )
    pivot = pivot_row["id"] if pivot_row else 0
    state = None
    for _ in range(MAX_JOBS):
        for _ in range(HOPS_PER_JOB):
            state = blocks.routed(
                blocks.apply(
                    state,
                    lambda block, messages: _propagate_marks(pivot, block, messages),
                )
            )
        state, metrics = checkpoint_measuring(state, changed=F.sum(block_metric(0)))
        if (metrics["changed"] or 0) <= WORTHWHILE_SHARE * graph.node_count:
            break

    def unpack_marks(block: GraphBlock, messages: pa.Table) -> pa.Table:
        return pa.table(block.nodes | unpack_messages(messages)[0])

    schema = ", ".join(["id long", *(f"{name} boolean" for name in _MARKS)])
    marks = blocks.apply(state.filter(F.col("origin") == KEPT), unpack_marks, schema)
    return pivot, bind_to_session(graph.links.sparkSession, store(marks))


def _select_block_pivot(block: GraphBlock, _: pa.Table) -> pa.Table:
    """Return the page in a block with the largest approximate product of in-degree and out-degree."""
    ids = block.nodes["id"]
    degree_product = np.bincount(block.inward.node, minlength=len(ids)) * np.bincount(
        block.outward.node, minlength=len(ids)
    )
    return pa.table(
        {"id": [ids[degree_product.argmax()]], "paths": [degree_product.max()]}
    )


def _propagate_marks(pivot: int, block: GraphBlock, messages: pa.Table) -> pa.Table:
    """Propagate marks one hop: `reached` from the pivot, `reaches` the pivot, and `is_open` (may be on a cycle).

    `in_bulk` lags by one hop so every neighbour of the bulk is already marked. The block metric counts changed pages.
    """
    (state, payloads), size = unpack_messages(messages), len(block.nodes["id"])
    if state:
        reached, has_source = _merge_received_marks(
            block.inward, [bits for is_forward, bits in payloads if is_forward], size
        )
        reaches, has_target = _merge_received_marks(
            block.outward,
            [bits for is_forward, bits in payloads if not is_forward],
            size,
        )
        reached = reached | state["reached"]
        reaches = reaches | state["reaches"]
        is_open = has_source & has_target
        in_bulk = state["reached"] & state["reaches"]
        changed = (
            (reached != state["reached"])
            | (reaches != state["reaches"])
            | (is_open != state["is_open"])
        )
    else:
        reached = reaches = in_bulk = changed = block.nodes["id"] == pivot
        is_open = np.ones(size, bool)
    outgoing = [
        (block.number, KEPT, dict(zip(_MARKS, (reached, reaches, is_open, in_bulk))))
    ]
    for is_forward, side, visited in (
        (True, block.outward, reached),
        (False, block.inward, reaches),
    ):
        bits = zip(
            _pack_marks_by_peer(side, visited), _pack_marks_by_peer(side, is_open)
        )
        outgoing += [
            (peer, block.number, (is_forward, bitmaps))
            for peer, bitmaps in zip(side.peers, bits)
        ]
    return build_message_table(outgoing, [changed.sum()])


def _pack_marks_by_peer(side: BlockLinks, is_marked: np.ndarray) -> list[np.ndarray]:
    """Return one bitmap per peer, with a slot's bit set if any of its pages is marked."""
    slot_marks = np.zeros(np.count_nonzero(side.opens), bool)
    slot_marks[side.slots()[is_marked[side.node]]] = True
    return [np.packbits(chunk) for chunk in np.split(slot_marks, side.ends)]


def _merge_received_marks(
    side: BlockLinks, payloads: list[tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Merge all peers' `payloads` into two per-page masks, setting each mark if any of the page's slots has it."""
    marks = np.zeros((2, size), bool)
    slots = side.slots()
    lengths = np.diff(side.ends, prepend=0)
    for is_marked, bitmaps in zip(marks, zip(*payloads)):
        slot_marks = np.concatenate(
            [
                np.unpackbits(bits, count=length)
                for bits, length in zip(bitmaps, lengths)
            ]
        )
        is_marked[side.node[slot_marks.view(bool)[slots]]] = True
    return marks
