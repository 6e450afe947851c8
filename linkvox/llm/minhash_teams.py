"""Blocked pairwise comparison within candidate groups of any size, first by signature and then by full shingle set.

Members are rows `(team, set_id, component, party)`, where `team` identifies a candidate group and `party` a subgroup
of it. Members of the same component or subgroup need no comparison, so the blocks of a group's largest subgroup, its
`core`, are never paired with each other. Each group is split into blocks, and a task compares one block pair at a time.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.llm.arrays import lengths_to_offsets, get_bytes_and_offsets, concat_ranges
from linkvox.llm.minhash import MinHasher
from linkvox.llm.shingles import ShingleSets
from linkvox.operators.skew import lookup
from linkvox.session import default_task_count

# Approximate limits per block: the number of sets and, when comparing full sets, the number of shingles.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 19

_MEETING = ["team", "left", "right"]


def find_candidate_members(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return `(hub, set_id, n_shingles, component)` for stored members with a similar `signature` in another component."""
    schema = members.select("hub", "set_id", "n_shingles", "component").schema

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(batch.num_rows, bool)
        for row, candidates, _ in _iter_candidate_matches(
            batch, hasher, batch["component"].to_numpy()
        ):
            is_candidate[row] = is_candidate[candidates] = True
        return batch.select(schema.names).filter(is_candidate)

    return _per_meeting(
        _replicate_to_block_pairs(members, F.lit(1 / BLOCK_SETS)),
        filter_candidates,
        schema.toDDL(),
    )


def verify_candidate_links(
    members: DataFrame, shingles: DataFrame, hasher: MinHasher, threshold: Fraction
) -> DataFrame:
    """Return enough `(src, dst)` links between stored members to connect the same components as all their links would.

    A pair is verified against its full `shingles(set_id, signature, shingles)` only if its signatures are similar enough.
    """

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.unpack(batch["shingles"])
        component = batch["component"].to_numpy().copy()
        links = [np.empty((2, 0), np.int64)]
        for row, candidates, stop in _iter_candidate_matches(batch, hasher, component):
            matches = candidates[
                _meets_jaccard_threshold(sets, row, candidates, threshold)
            ]
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[row:stop][np.isin(component[row:stop], matched_components)] = (
                component[row]
            )
            links.append(
                np.stack([np.full(len(first_indices), row), matches[first_indices]])
            )
        return pa.record_batch(
            list(batch["set_id"].to_numpy()[np.hstack(links)]), ["src", "dst"]
        )

    block_fraction = F.greatest(
        F.least(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1)), F.lit(1 / BLOCK_SETS)
    )
    with_shingles = _replicate_to_block_pairs(members, block_fraction).join(
        shingles.hint("merge"), "set_id"
    )
    return _per_meeting(with_shingles, verify_batch, "src long, dst long")


def _replicate_to_block_pairs(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Assign each member to a `block` and replicate it once per block pair that includes that block.

    `block_fraction` is the share of a block's capacity that a member uses. Non-core blocks are numbered first and
    are paired with all blocks; core blocks are paired only with non-core blocks.
    """
    subgroup_sizes = members.groupBy("team", "party").agg(
        F.sum(block_fraction).alias("room")
    )
    block_counts = subgroup_sizes.groupBy("team").agg(
        F.max_by("party", "room").alias("core"),
        F.ceil(F.max("room")).alias("inner"),
        F.ceil(F.sum("room") - F.max("room")).alias("outer"),
    )
    is_core = F.col("party") == F.col("core")
    n_non_core = F.col("outer")
    n_core = F.col("inner")
    member_hash = F.xxhash64("team", "set_id")
    block = F.when(is_core, n_non_core + F.pmod(member_hash, n_core)).otherwise(
        F.pmod(member_hash, n_non_core)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0), F.when(is_core, n_non_core).otherwise(n_non_core + n_core) - 1
        )
    )
    replicated = (
        lookup(members, block_counts.filter(n_non_core > 0), "team")
        .withColumn("block", block)
        .withColumn("met", paired_block)
    )
    pair_columns = {
        "left": F.least("block", "met"),
        "right": F.greatest("block", "met"),
    }
    return replicated.withColumns(pair_columns).drop(
        "party", "core", "outer", "inner", "met"
    )


def _per_meeting(
    seated: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `step` to batches of complete block pairs. Most block pairs are too small to justify a call each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_pair_start = _find_group_offsets(combined, _MEETING)[-2]
            pending = [combined.slice(last_pair_start)]
            if last_pair_start:
                yield step(combined.slice(0, last_pair_start))
        yield from map(step, pending)

    partitioned = seated.repartition(default_task_count(seated.sparkSession), *_MEETING)
    return partitioned.sortWithinPartitions(*_MEETING, "block", "set_id").mapInArrow(
        process_partition, schema
    )


def _find_group_offsets(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal `keys`, followed by the end offset of the last run."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], 1 + np.flatnonzero(key_changed), [batch.num_rows]])


def _iter_candidate_matches(
    batch: pa.RecordBatch, hasher: MinHasher, component: np.ndarray
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield `(row, later candidate rows, block pair end offset)` where the estimated similarity is high enough.

    The caller may update `component` during iteration.
    """
    signatures = (
        get_bytes_and_offsets(batch["signature"])[0]
        .view(np.uint64)
        .reshape(batch.num_rows, -1)
    )
    left, right, block = (batch[name].to_numpy() for name in ("left", "right", "block"))
    rows = np.flatnonzero(block == left)
    pair_offsets = _find_group_offsets(batch, _MEETING)
    block_offsets = _find_group_offsets(batch, [*_MEETING, "block"])
    starts = np.where(
        left[rows] == right[rows],
        rows + 1,
        block_offsets[np.searchsorted(block_offsets, rows, "right")],
    )
    stops = pair_offsets[np.searchsorted(pair_offsets, rows, "right")]
    for row, start, stop in np.stack([rows, starts, stops], axis=1)[
        starts < stops
    ].tolist():
        candidates = start + np.flatnonzero(component[start:stop] != component[row])
        candidates = candidates[
            hasher.similarities(signatures[row], signatures[candidates])
            >= hasher.least_estimate
        ]
        if len(candidates):
            yield row, candidates, stop


def _meets_jaccard_threshold(
    sets: ShingleSets, row: int, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the `candidates` whose exact Jaccard similarity to the set at `row` is at least `threshold`."""
    row_shingles = sets.values[sets.bounds[row] : sets.bounds[row + 1]]
    sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
    candidate_shingles = sets.values[concat_ranges(sets.bounds[candidates], sizes)]
    is_shared = (
        row_shingles.take(
            np.searchsorted(row_shingles, candidate_shingles), mode="clip"
        )
        == candidate_shingles
    )
    n_shared = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return threshold.denominator * n_shared >= threshold.numerator * (
        len(row_shingles) + sizes - n_shared
    )
