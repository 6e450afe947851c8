"""Connected components of an undirected graph, computed by iterative contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.operators.skew import lookup
from linkvox.session import default_task_count
from linkvox.storage.workspace import checkpoint_measuring

EDGES_PER_TASK = 2_000_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the smallest node in their component, given edges `(left[i], right[i])`."""
    root = np.arange(
        num_nodes, dtype=np.int32 if left.dtype == right.dtype == np.int32 else np.int64
    )
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return root


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(id, component)`, labelling each node in `edges(src, dst)` with the smallest id in its component.

    Each task computes the components of its local edges. When tasks assign different roots to the same node,
    those roots are connected in a smaller graph, which is contracted in turn. A hub's edges may span any
    number of tasks, and long chains are contracted whole segments at a time rather than edge by edge.
    """
    levels = []
    while True:
        local_roots = edges.select("src", "dst").mapInArrow(
            _make_contraction_fn(edges_per_task), "id long, root long"
        )
        level, metrics = checkpoint_measuring(
            local_roots.groupBy("id").agg(
                F.min("root").alias("component"), F.collect_set("root").alias("roots")
            ),
            edges=F.sum(F.size("roots") - 1),
            size=F.sum(F.size("roots")),
        )
        # Levels shrink quickly. Once a level fits in one partition, the next contraction needs no shuffle.
        level = level.coalesce(
            num_partitions := (metrics["size"] or 0) // edges_per_task + 1
        )
        levels.append(level.drop("roots"))
        if not metrics["edges"]:
            break
        num_tasks = min(
            metrics["edges"] // edges_per_task + 1,
            default_task_count(edges.sparkSession),
        )
        edges = level.select(
            F.explode("roots").alias("src"), F.col("component").alias("dst")
        ).filter("src != dst")
        edges = (
            edges.repartitionByRange(num_tasks, "src", "dst")
            if num_partitions > 1
            else edges
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = components.select(
            F.col("id").alias("component"), F.col("component").alias("merged")
        )
        components = lookup(level, merged, "component", "left").select(
            "id", F.coalesce("merged", "component").alias("component")
        )
    return components


def _index_endpoints(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct node ids and each endpoint's index into them, sources first and then targets.

    Clears `batches` in place, so this uses less than half the memory that `np.unique` would.
    """
    ids = np.concatenate(
        [batch[column] for column in ("src", "dst") for batch in batches]
    )
    batches.clear()
    order = np.argsort(ids).astype(np.int32)
    ids.sort()
    is_first = np.append(True, ids[1:] != ids[:-1])
    ids = ids[is_first]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ids, inverse


def _make_contraction_fn(edges_per_task: int):
    def compute_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, endpoints = _index_endpoints(batches)
        return pa.record_batch(
            {
                "id": ids,
                "root": ids[find_component_roots(len(ids), *np.split(endpoints, 2))],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= 2 * edges_per_task:
                yield compute_roots(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield compute_roots(buffer)

    return contract_partition
