"""Block-partitioned sparse adjacency matrix for iterative message passing over all links.

Nodes are partitioned into blocks by id. The links from one block to another form a *tile*, in which links with
a common endpoint share a *slot*. The source and target blocks each store their half of the tile once. After that
they exchange only *messages* with one value per slot, so links and ids are never shuffled again.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.session import bind_to_session, build_iteration_session
from linkvox.storage.workspace import checkpoint

MIN_BLOCK_ROWS = 100_000
MAX_BLOCK_ROWS = 2_000_000
LINKS_AT_ONCE = 500_000
PARCELS = "_block int, origin int, data binary, figures array<double>"
# Sentinel origin for a message that carries a block's own state.
KEPT = -1

Arrays = dict[str, np.ndarray]


class BlockLinks(NamedTuple):
    """A block's tile halves for one link direction, stored as `(node, weight)` entries sorted by slot.

    `opens` marks the first entry of each slot. `ends[i]` is the exclusive end offset of the slots for `peers[i]`.
    """

    node: np.ndarray
    weight: np.ndarray
    opens: np.ndarray
    peers: list[int]
    ends: np.ndarray

    def slots(self) -> np.ndarray:
        return np.cumsum(self.opens) - 1


class GraphBlock(NamedTuple):
    """One graph partition: its node columns, sorted by id, and its halves of the outgoing and incoming tiles."""

    number: int
    nodes: Arrays
    outward: BlockLinks
    inward: BlockLinks


class BlockPartitioner:
    """Partitions numeric `nodes(id, ...)` and distinct `links(src, dst[, weight])` into blocks.

    `rows` is the approximate total row count, and weights must be positive integers. Slots are keyed by source or,
    if `pooled` is set, by the endpoint with the higher degree in the tile. `hubs` are replicated to every block,
    so a link to a hub stays in its source's block. If there are no hubs and no sources with a very high out-degree,
    set `by_source` to group links by source block and shuffle less data.
    """

    def __init__(
        self,
        nodes: DataFrame,
        links: DataFrame,
        rows: int,
        pooled: bool = False,
        hubs: Sequence[int] = (),
        by_source: bool = False,
    ):
        parallelism = min(
            nodes.sparkSession.sparkContext.defaultParallelism,
            math.ceil(rows / MIN_BLOCK_ROWS),
        )
        self.count = max(2, parallelism, math.ceil(rows / MAX_BLOCK_ROWS))
        self.hubs = list(hubs)
        self.session = build_iteration_session(nodes.sparkSession, self.count)
        halves = self.routed(
            self._halved(bind_to_session(self.session, links), pooled, by_source)
        ).groupBy("_block")
        blocks = (
            self.dealt(nodes)
            .groupBy("_block")
            .cogroup(halves)
            .applyInArrow(_assemble_block, PARCELS)
        )
        self._stored = checkpoint(self.routed(blocks).sortWithinPartitions("_block"))

    def routed(self, rows: DataFrame) -> DataFrame:
        """Repartition rows using `_block` as the partition id."""
        return rows.repartitionById(self.count, F.col("_block"))

    def dealt(self, values: DataFrame) -> DataFrame:
        """Route `values(id, ...)` to each node's block, replicating hub rows to all blocks."""
        all_blocks = F.sequence(F.lit(0), F.lit(self.count - 1))
        blocks = F.when(F.col("id").isin(self.hubs), all_blocks).otherwise(
            F.array(self._home("id"))
        )
        return self.routed(
            bind_to_session(self.session, values).withColumn(
                "_block", F.explode(blocks)
            )
        )

    def apply(
        self,
        routed_df: DataFrame | None,
        func: Callable[[GraphBlock, pa.Table], pa.Table],
        schema: str = PARCELS,
    ) -> DataFrame:
        """Apply `func` to each block and its rows in `routed_df`, skipping blocks that have no nodes."""

        def apply_to_block(stored: pa.Table, rows: pa.Table) -> pa.Table:
            if not stored.num_rows:
                return pa.table({})
            block_id, nodes, *directions = pickle.loads(stored["data"][0].as_buffer())
            return func(
                GraphBlock(
                    block_id,
                    nodes,
                    *(BlockLinks(*direction) for direction in directions),
                ),
                rows,
            )

        def apply_without_input(stored: pa.Table) -> pa.Table:
            return apply_to_block(stored, stored[:0])

        # Re-alias the columns to disambiguate this step's blocks from those of earlier steps in the same plan.
        blocks = self._stored.toDF(*self._stored.columns).groupBy("_block")
        if routed_df is None:
            return blocks.applyInArrow(apply_without_input, schema)
        return blocks.cogroup(routed_df.groupBy("_block")).applyInArrow(
            apply_to_block, schema
        )

    def _halved(self, links: DataFrame, pooled: bool, by_source: bool) -> DataFrame:
        """Build the source and target halves of every tile, packing links into messages before the shuffle.

        By default, each task receives one outgoing and one incoming tile per block. With `by_source`, it receives
        all outgoing tiles of a single block, so each source's links stay contiguous.
        """
        num_blocks = self.count

        def pack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                # Sorting makes equal targets adjacent, which improves compression.
                ordered = (
                    table
                    if by_source
                    else table.take(np.argsort(table["dst"].to_numpy()))
                )
                chunks = _grouped(to_arrays(ordered), "task")
                yield from build_message_table(
                    (task_id, 0, chunk) for task_id, chunk in chunks
                ).to_batches()

        def split_tiles(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            task_id = key[0].as_py()
            chunks = unpack_messages(messages)[1]
            halves = []
            tiles = {
                name: np.concatenate([chunk.pop(name) for chunk in chunks])
                for name in list(chunks[0])
            }
            for block, tile in _grouped(
                {**tiles, "block": tiles["dst" if by_source else "src"] % num_blocks},
                "block",
            ):
                block_pair = (
                    (task_id, block)
                    if by_source
                    else (block, (task_id - block) % num_blocks)
                )
                halves += zip(
                    block_pair, block_pair[::-1], _split_tile_entries(tile, pooled)
                )
            return build_message_table(halves)

        dst_block = F.when(F.col("dst").isin(self.hubs), self._home("src")).otherwise(
            self._home("dst")
        )
        task_col = (
            self._home("src")
            if by_source
            else (self._home("src") + dst_block) % num_blocks
        )
        packed = links.withColumn("task", task_col).mapInArrow(pack_links, PARCELS)
        return self.routed(packed).groupBy("_block").applyInArrow(split_tiles, PARCELS)

    def _home(self, name: str) -> Column:
        return F.pmod(name, F.lit(self.count)).cast("int")


def to_arrays(rows: pa.Table) -> Arrays:
    """Convert every column except `_block` to a NumPy array."""
    return {
        name: rows[name].to_numpy() for name in rows.column_names if name != "_block"
    }


def build_message_table(
    messages: Iterable[tuple[int, int, Any]], figures: Sequence[float] = ()
) -> pa.Table:
    """Serialize `(block, origin, payload)` messages to a `PARCELS` table, attaching `figures` to the first row."""
    blocks, origins, payloads = zip(*messages)
    columns = {
        "_block": pa.array(blocks, pa.int32()),
        "origin": pa.array(origins, pa.int32()),
        "data": pa.array(map(pickle.dumps, payloads), pa.binary()),
        "figures": pa.array(
            [list(map(float, figures))] + [None] * (len(blocks) - 1),
            pa.list_(pa.float64()),
        ),
    }
    return pa.table(columns)


def unpack_messages(messages: pa.Table) -> tuple[Arrays, list]:
    """Return a block's own state arrays and the payloads of its other messages in slot order."""
    payloads = _deserialize_payloads(messages)
    state = {
        name: array
        for origin, arrays in payloads
        if origin == KEPT
        for name, array in arrays.items()
    }
    return state, [payload for origin, payload in payloads if origin != KEPT]


def _deserialize_payloads(messages: pa.Table) -> list[tuple[int, Any]]:
    payloads = (pickle.loads(data.as_buffer()) for data in messages["data"])
    return sorted(
        zip(messages["origin"].to_pylist(), payloads), key=lambda message: message[0]
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + batch.num_rows
        if num_rows >= LINKS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _grouped(columns: Arrays, key: str) -> Iterator[tuple[int, Arrays]]:
    """Pop the `key` column of small non-negative integers and yield each value with its rows of the other columns."""
    sizes = np.bincount(columns[key])
    order = np.argsort(
        columns.pop(key).astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    for group_id, indices in enumerate(np.split(order, np.cumsum(sizes))):
        if len(indices):
            yield group_id, {name: column[indices] for name, column in columns.items()}


def _split_tile_entries(tile: Arrays, pooled: bool) -> Iterator[dict]:
    """Yield a tile's entries for the source block, then for the target block.

    For each slot, one side stores an entry per link and the other a single entry for the shared endpoint.
    """
    _, src_index, out_degree = np.unique(
        tile["src"], return_inverse=True, return_counts=True
    )
    _, dst_index, in_degree = np.unique(
        tile["dst"], return_inverse=True, return_counts=True
    )
    slot = np.where(
        pooled & (in_degree[dst_index] > out_degree[src_index]), ~dst_index, src_index
    )
    order = np.argsort(slot * len(slot) + np.where(slot < 0, src_index, dst_index))
    slot = slot[order]
    weight = (
        tile["weight"][order] if "weight" in tile else np.ones(len(order), np.uint8)
    )
    is_slot_start = np.diff(slot, prepend=len(slot)) != 0
    weight = weight.astype(np.min_scalar_type(weight.max()))
    for side, has_links in (("src", slot < 0), ("dst", slot >= 0)):
        mask = has_links | is_slot_start
        weights = np.where(has_links, weight, 1)
        yield {
            "end": side,
            "id": tile[side][order[mask]],
            "weight": weights[mask],
            "opens": is_slot_start[mask],
        }


def _assemble_block(
    key: tuple[pa.Scalar, ...], rows: pa.Table, halves: pa.Table
) -> pa.Table:
    block_id = key[0].as_py()
    nodes = to_arrays(rows.sort_by("id"))
    payloads = _deserialize_payloads(halves)
    directions = []
    for side in ("src", "dst"):
        tiles = {peer: half for peer, half in payloads if half["end"] == side}
        entries = [(np.empty(0, np.int32), np.empty(0, np.uint8), np.empty(0, bool))]
        for half in tiles.values():
            entries.append(
                (
                    np.searchsorted(nodes["id"], half["id"]).astype(np.int32),
                    half["weight"],
                    half["opens"],
                )
            )
        end_offsets = np.cumsum(
            [half["opens"].sum() for half in tiles.values()], dtype=np.int64
        )
        directions.append(
            (*map(np.concatenate, zip(*entries)), list(tiles), end_offsets)
        )
    return build_message_table([(block_id, KEPT, (block_id, nodes, *directions))])
