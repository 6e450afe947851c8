"""Sum node values along links using block matrix-vector products. Vectors stay serialized between steps."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.packing import compress_array, decompress_array
from linkvox.operators.links import fanout
from linkvox.operators.links.blocks import (
    KEPT,
    Arrays,
    GraphBlock,
    BlockPartitioner,
    unpack_messages,
    build_message_table,
)
from linkvox.operators.links.indexed_graph import IndexedGraph


class Step(NamedTuple):
    """A block's update: the doubles retained for the next step (`kept`) or sent over each link (`sent`).

    `figures` holds per-block metrics. `totals` holds scalars sent to every block and aggregated into its `sums`.
    """

    kept: Arrays
    sent: Arrays
    figures: Sequence[float] = ()
    totals: dict[str, float] | None = None


def block_metric(index: int) -> Column:
    """Return the per-block metric at `index` in `figures`, for aggregation over a step's output state."""
    return F.get("figures", index)


def build_pooled_blocks(graph: IndexedGraph, nodes: DataFrame) -> BlockPartitioner:
    """Partition a graph's links into pooled blocks. `nodes` provides numeric columns for every node."""
    by_source = graph.max_out_degree <= fanout.LINKS_PER_LIST
    return BlockPartitioner(
        nodes,
        graph.links,
        graph.node_count + graph.link_count,
        pooled=True,
        by_source=by_source,
    )


class LinkMatrix:
    """A graph's block adjacency matrix, with numeric columns for all `nodes` (by default `id` and `out_degree`).

    Each link is stored with the endpoint that has fewer links in its tile, spreading a hub's links across all tasks.
    Values are shuffled between blocks in the given `precision`, but are always summed as doubles.
    """

    def __init__(
        self,
        graph: IndexedGraph,
        nodes: DataFrame | None = None,
        precision: type = np.float64,
    ):
        nodes = graph.nodes.drop("page") if nodes is None else nodes
        self._blocks = build_pooled_blocks(graph, nodes)
        self._types = dict(nodes.dtypes)
        self._precision = precision

    def step(
        self,
        state: DataFrame | None,
        update: Callable[[Arrays, Arrays], Step],
        backward: bool = False,
        recalled: DataFrame | None = None,
    ) -> DataFrame:
        """Run `update(nodes, sums)` per block and return the new state. Send to targets, or to sources if `backward`.

        `nodes` holds the node columns and the values retained in `state`. `sums` maps each name to the weighted sums
        of incoming messages, or zeros. Values retained in an earlier state, `recalled`, are added to the new state.
        """
        precision = self._precision
        block_count = self._blocks.count

        def update_block(block: GraphBlock, messages: pa.Table) -> pa.Table:
            retained, payloads = unpack_messages(messages)
            step = update(block.nodes | retained, _sum_messages(block, payloads))
            tiles = _build_messages(block, step.sent, backward, precision)
            peers = range(block_count) if step.totals else tiles
            outgoing = [
                (peer, block.number, (backward, tiles.get(peer), step.totals))
                for peer in peers
            ]
            return build_message_table(
                [(block.number, KEPT, step.kept), *outgoing], step.figures
            )

        messages = self._blocks.apply(state, update_block)
        return self._blocks.routed(
            messages
            if recalled is None
            else messages.union(_filter_retained_state(recalled))
        )

    def rows(self, state: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return one row per node, selecting `columns` from the node columns and the values retained in `state`."""

        def unpack_block(block: GraphBlock, messages: pa.Table) -> pa.Table:
            return pa.table(block.nodes | unpack_messages(messages)[0]).select(columns)

        schema = ", ".join(
            f"{name} {self._types.get(name, 'double')}" for name in columns
        )
        return self._blocks.apply(_filter_retained_state(state), unpack_block, schema)


def _filter_retained_state(state: DataFrame) -> DataFrame:
    return state.filter(F.col("origin") == KEPT)


def _build_messages(
    block: GraphBlock, values: Arrays, backward: bool, precision: type
) -> dict[int, dict]:
    if not values:
        return {}
    links = block.inward if backward else block.outward
    slots = links.slots()
    payloads = [{} for _ in links.peers]
    for name, array in values.items():
        for payload, chunk in zip(
            payloads,
            np.split(np.bincount(slots, array[links.node] * links.weight), links.ends),
        ):
            payload[name] = compress_array(chunk.astype(precision, copy=False))
    return dict(zip(links.peers, payloads))


def _sum_messages(block: GraphBlock, payloads: list[tuple]) -> Arrays:
    node_count = len(block.nodes["id"])
    sums = defaultdict(lambda: np.zeros(node_count))
    if block_totals := [totals for _, _, totals in payloads if totals]:
        sums.update(
            {
                name: sum(totals[name] for totals in block_totals)
                for name in block_totals[0]
            }
        )
    if tiles := [(backward, values) for backward, values, _ in payloads if values]:
        backward, names = tiles[0]
        links = block.outward if backward else block.inward
        slots = links.slots()
        for name in names:
            incoming = np.concatenate(
                [decompress_array(values[name]) for _, values in tiles]
            )
            sums[name] = np.bincount(
                links.node, incoming[slots] * links.weight, node_count
            )
    return sums
