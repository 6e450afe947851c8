"""Count co-occurrences of ids in lists without materializing a row per pair.

Each pair is encoded as one integer. Map tasks generate pairs in batches, sort them and send each reduce task its
partition delta-encoded. Pairs are partitioned on both ids, so the pairs of a hot key are spread across all tasks.
"""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.packing import compress_array, decompress_array

PAIRS_AT_ONCE = 4_000_000
PAIRS_PER_TASK = 8_000_000
MIN_TASK_PAIRS = 200_000
MAX_BOUND = 3_000_000_000


def find_frequent_pairs(
    lists: DataFrame, id_bound: int, pair_count: int, min_count: int
) -> DataFrame:
    """Return `(low, high, shared)` for id pairs that co-occur in at least `min_count` lists, unless both are flagged.

    `lists(members)` yields about `pair_count` pairs. Members are `2 * id + flag`, ascending, with `id < id_bound`.
    """
    if id_bound > MAX_BOUND:
        raise ValueError(f"a pair of numbers above {MAX_BOUND} does not fit in 64 bits")
    usable_cores = min(
        lists.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_count / MIN_TASK_PAIRS),
    )
    tasks = max(1, usable_cores, math.ceil(pair_count / PAIRS_PER_TASK))

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _generate_encoded_pairs(batch["members"], id_bound):
                yield _partition_pairs(pairs, id_bound, tasks)

    def count_pairs(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        local_keys, counts = _merge_pair_counts(messages)
        low, high = np.divmod(
            local_keys[counts >= min_count] * tasks + key[0].as_py(), id_bound
        )
        return pa.table(
            {"low": low, "high": high, "shared": counts[counts >= min_count]}
        )

    partial_counts = lists.mapInArrow(
        emit_pairs, "task int, data binary"
    ).repartitionById(tasks, F.col("task"))
    return partial_counts.groupBy("task").applyInArrow(
        count_pairs, "low long, high long, shared long"
    )


def _generate_encoded_pairs(lists: pa.ListArray, id_bound: int) -> Iterator[np.ndarray]:
    """Yield `low * id_bound + high` for each member and every later one in its list, about PAIRS_AT_ONCE per batch."""
    members = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    ids = members >> 1
    is_flagged = (members & 1).astype(bool)
    indices = np.arange(len(members))
    successor_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    for low_indices in np.split(
        indices,
        np.flatnonzero(np.diff(np.cumsum(successor_counts) // PAIRS_AT_ONCE)) + 1,
    ):
        counts = successor_counts[low_indices]
        high_indices = np.repeat(
            low_indices + 1 + counts - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        pairs = np.repeat(ids[low_indices] * id_bound, counts) + ids[high_indices]
        if len(
            pairs := pairs[
                ~(np.repeat(is_flagged[low_indices], counts) & is_flagged[high_indices])
            ]
        ):
            yield pairs


def _partition_pairs(pairs: np.ndarray, id_bound: int, tasks: int) -> pa.RecordBatch:
    """Pre-aggregate and partition pairs: `pair % tasks` is the task and `pair // tasks` the local key within it."""
    keys_per_task = id_bound**2 // tasks + 1
    local_keys = pairs // tasks
    keys, counts = np.unique(
        (pairs - local_keys * tasks) * keys_per_task + local_keys, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(tasks + 1) * keys_per_task)
    target_tasks = np.flatnonzero(np.diff(offsets))
    data = []
    for task in target_tasks:
        task_slice = slice(offsets[task], offsets[task + 1])
        deltas, duplicate_counts = (
            np.diff(keys[task_slice], prepend=task * keys_per_task),
            counts[task_slice] - 1,
        )
        data.append(
            pickle.dumps(
                [
                    compress_array(arr.astype(np.min_scalar_type(arr.max())))
                    for arr in (deltas, duplicate_counts)
                ]
            )
        )
    return pa.record_batch(
        {"task": target_tasks.astype(np.int32), "data": pa.array(data, pa.binary())}
    )


def _merge_pair_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a task's partial counts and return the distinct local keys with their total counts."""
    chunks = []
    for data in messages["data"]:
        deltas, duplicate_counts = (
            decompress_array(part).astype(np.int64)
            for part in pickle.loads(data.as_buffer())
        )
        local_keys = np.cumsum(deltas)
        chunks.append(
            (
                local_keys,
                local_keys[duplicate_counts > 0],
                duplicate_counts[duplicate_counts > 0],
            )
        )
    local_keys, duplicate_keys, duplicate_counts = map(np.concatenate, zip(*chunks))
    chunks.clear()
    local_keys, counts = np.unique(local_keys, return_counts=True)
    np.add.at(counts, np.searchsorted(local_keys, duplicate_keys), duplicate_counts)
    return local_keys, counts
