"""Connected-component labelling and shortest paths. Voxels are adjacent if no coordinate differs by more than 1.

Connectivity is resolved within each tile first, so Spark only has to handle the paths that
cross tile boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.box import SMALL_BOX
from linkvox.functions.voxels import AXES, STANDARD_LABELS, VOXEL_KEY, LabelRule
from linkvox.operators.components import find_component_roots, connected_components
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.runs import INTEGER_RUNS, MISSING
from linkvox.operators.voxels.tiles import (
    TILE_SHAPE,
    Columns,
    Tile,
    Triple,
    tile_voxels,
)
from linkvox.operators.voxels.volumes import align_voxels
from linkvox.storage.workspace import store, store_measuring

UNREACHED = INTEGER_RUNS.max_value

_VOXELS = "array<struct<x int, y int, z int, value smallint, owned boolean, hops int>>"
_SETTLED = f"voxels {_VOXELS}, offers {_VOXELS}"


def label_regions(
    voxels: DataFrame, split_by_value: bool = False, shape: Triple = TILE_SHAPE
) -> DataFrame:
    """Label each present voxel with the `region` id of its connected component.

    With `split_by_value`, adjacent voxels are connected only if their values match. Ids are opaque.
    """

    def find_local_components(tile: Tile) -> Iterator[Columns]:
        index = np.nonzero(tile.values != MISSING)
        values = tile.values[index]
        neighbors = _find_neighbor_indices(np.transpose(index))
        src, offset_index = np.nonzero(neighbors > np.arange(len(values))[:, None])
        dst = neighbors[src, offset_index]
        is_connected = (values[src] == values[dst]) | (not split_by_value)
        roots = find_component_roots(len(values), src[is_connected], dst[is_connected])
        order = np.argsort(roots, kind="stable")
        list_offsets = np.flatnonzero(np.diff(roots[order], prepend=-1, append=-1))
        members = pa.record_batch(
            {**tile.locate(index), "value": values, "owned": tile.owns[index]}
        )
        yield {
            "members": pa.ListArray.from_arrays(
                list_offsets, members.take(order).to_struct_array()
            )
        }

    schema = "members array<struct<x int, y int, z int, value int, owned boolean>>"
    components = tile_voxels(
        voxels, SMALL_BOX.radius, shape=shape, packing=INTEGER_RUNS
    ).map(find_local_components, schema)
    with_ids = components.withColumn("id", F.monotonically_increasing_id()).select(
        "volume_id", "id", F.inline("members")
    )
    members, metrics = store_measuring(with_ids, crossing=F.max(~F.col("owned")))
    owned = members.filter("owned")
    if not metrics["crossing"]:
        return owned.select(*VOXEL_KEY, "value", F.col("id").alias("region"))

    # Each margin voxel adds an edge between its local component and its component in the tile that owns it.
    on_boundary = F.greatest(
        *((F.col(axis) % side).isin(0, side - 1) for axis, side in zip(AXES, shape))
    )
    margin_voxels = members.filter(~F.col("owned")).select(
        *VOXEL_KEY, F.col("id").alias("src")
    )
    edges = margin_voxels.join(
        owned.filter(on_boundary).select(*VOXEL_KEY, F.col("id").alias("dst")),
        VOXEL_KEY,
    )
    merged = lookup(owned, connected_components(edges), "id", "left")
    return merged.select(
        *VOXEL_KEY, "value", F.coalesce("component", "id").alias("region")
    )


def count_hops(
    voxels: DataFrame, is_seed: Column, shape: Triple = TILE_SHAPE
) -> DataFrame:
    """Return the voxels reachable from a seed, with the shortest path length as `hops`.

    Each tile is solved locally and stored once. When a tile finds a shorter path to a voxel in its margin, it
    sends a message (`offers`) to the tile that owns the voxel. Later iterations shuffle and store only
    messages, and recompute only the tiles that received an improved hop count.
    """
    initial_hops = voxels.withColumn(
        "value", F.when(is_seed, 0).when(F.col("value").isNotNull(), UNREACHED)
    )
    tiles = tile_voxels(
        initial_hops,
        SMALL_BOX.radius,
        overlay=voxels,
        shape=shape,
        packing=INTEGER_RUNS,
    )
    tile_key = F.struct(
        "volume_id",
        *(F.expr(f"{axis} div {side} AS {axis}") for axis, side in zip(AXES, shape)),
    )
    tile_states = tiles.map(_init_tile_hops, f"x int, y int, z int, {_SETTLED}")
    tile_states = store(
        tile_states.select("volume_id", tile_key.alias("tile"), "voxels", "offers")
    )

    def extract_messages(states: DataFrame) -> DataFrame:
        return states.select("volume_id", F.inline("offers")).select(
            *VOXEL_KEY, "hops", F.lit(True).alias("fresh")
        )

    messages = extract_messages(tile_states)
    while True:
        best_messages = messages.groupBy(VOXEL_KEY).agg(
            F.min(F.struct("hops", "fresh")).alias("best")
        )
        messages, metrics = store_measuring(
            best_messages.select(*VOXEL_KEY, "best.*"), fresh=F.max("fresh")
        )
        messages_by_tile = messages.groupBy(tile_key.alias("tile")).agg(
            F.collect_list(F.struct(*AXES, "hops")).alias("received"),
            F.max("fresh").alias("fresh"),
        )
        if not metrics["fresh"]:
            break
        updated_states = _resettled(
            lookup(tile_states, messages_by_tile.filter("fresh"), "tile")
        )
        messages = messages.withColumn("fresh", F.lit(False)).union(
            extract_messages(updated_states)
        )

    if metrics["fresh"] is not None:
        joined = lookup(tile_states, messages_by_tile, "tile", "left")
        unchanged = joined.filter(F.isnull("received")).select(
            "volume_id", "voxels", "offers"
        )
        tile_states = unchanged.union(
            _resettled(joined.filter(F.isnotnull("received")))
        )
    reachable = tile_states.select("volume_id", F.inline("voxels")).filter(
        F.col("owned") & (F.col("hops") < UNREACHED)
    )
    return reachable.drop("owned")


def apply_hysteresis_threshold(
    image: DataFrame, high_threshold: int = 120, low_threshold: int = 60
) -> DataFrame:
    """Run `count_hops` over voxels at or above `low_threshold`, seeded by those at or above `high_threshold`."""
    return count_hops(
        image.filter(F.col("value") >= low_threshold), F.col("value") >= high_threshold
    )


def measure_axons(distances: DataFrame, rule: LabelRule = STANDARD_LABELS) -> DataFrame:
    """Return the first voxel, size in `voxels` and per-axis span of each connected foreground region."""
    spans = [(F.max(axis) - F.min(axis) + 1).alias(f"span_{axis}") for axis in AXES]
    return _summarize_regions(
        label_regions(distances.filter(F.col("value") <= rule.foreground_max)), *spans
    )


def classify_bright_regions(
    image: DataFrame,
    distances: DataFrame,
    min_brightness: int = 100,
    rule: LabelRule = STANDARD_LABELS,
) -> DataFrame:
    """Return the first voxel, size in `voxels`, `peak` brightness and `verdict` of each connected bright region.

    The verdict is `axon` if any voxel is foreground, `blot` if all are background, and `unsure` otherwise.
    """
    bright = image.filter(F.col("value") >= min_brightness)
    aligned = align_voxels(bright, distances).filter(F.col("brightness").isNotNull())
    voxel_class = rule.voxel_class(F.col("distance"))
    region_class = (
        F.when(F.bool_or(voxel_class == "foreground"), "axon")
        .when(F.bool_and(voxel_class == "background"), "blot")
        .otherwise("unsure")
    )
    peak = F.max("brightness")
    return _summarize_regions(
        label_regions(bright).join(aligned, VOXEL_KEY),
        peak.alias("peak"),
        region_class.alias("verdict"),
    )


def _summarize_regions(regions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per region, keyed by its first voxel in storage order."""
    first_voxel = F.min(F.struct("z", "y", "x"))
    coords = [first_voxel[axis].alias(axis) for axis in AXES]
    return (
        regions.groupBy("volume_id", "region")
        .agg(*coords, F.count("*").alias("voxels"), *aggregates)
        .drop("region")
    )


def _build_index_grid(coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense grid of voxel indices and its origin. Gaps and a one-cell border are filled with MISSING."""
    origin = coords.min(axis=0) - 1
    grid = np.full(coords.max(axis=0) + 2 - origin, MISSING, np.int32)
    grid[tuple((coords - origin).T)] = np.arange(len(coords))
    return grid, origin


def _find_neighbor_indices(coords: np.ndarray) -> np.ndarray:
    """Return the adjacent voxel indices for each row of coordinates in a tile, with MISSING for absent voxels."""
    grid, origin = _build_index_grid(coords)
    strides = np.array(grid.strides) // grid.itemsize
    return grid.ravel()[
        ((coords - origin) @ strides)[:, None] + SMALL_BOX.offsets() @ strides
    ]


def _voxel_coordinates(voxels: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [voxels.field(axis).to_numpy().astype(np.int64) for axis in AXES]
    )


def _relax_hops(voxels: pa.StructArray, messages: pa.StructArray) -> Columns:
    """Apply `messages` and relax a tile's hops to convergence. Return one row of `voxels` and outgoing `offers`."""
    coords = _voxel_coordinates(voxels)
    initial_hops = voxels.field("hops").to_numpy()
    neighbors, (grid, origin), hops = (
        _find_neighbor_indices(coords),
        _build_index_grid(coords),
        initial_hops.copy(),
    )
    np.minimum.at(
        hops,
        grid[tuple((_voxel_coordinates(messages) - origin).T)],
        messages.field("hops").to_numpy(),
    )
    frontier = np.flatnonzero(hops < UNREACHED)
    while len(frontier):
        targets = neighbors[frontier]
        candidate_hops = np.broadcast_to(hops[frontier, None] + 1, targets.shape)
        is_shorter = (targets != MISSING) & (candidate_hops < hops[targets])
        np.minimum.at(hops, targets[is_shorter], candidate_hops[is_shorter])
        frontier = np.unique(targets[is_shorter])
    updated = (
        pa.RecordBatch.from_struct_array(voxels)
        .drop_columns("hops")
        .append_column("hops", pa.array(hops))
    )
    outputs = {
        "voxels": updated,
        "offers": updated.filter((hops < initial_hops) & ~np.asarray(updated["owned"])),
    }
    return {
        name: pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
        for name, batch in outputs.items()
    }


def _init_tile_hops(tile: Tile) -> Iterator[Columns]:
    """Yield the tile's initial state as one row keyed by an owned voxel, or nothing if it owns none."""
    index = np.nonzero(tile.values != MISSING)
    owned = tile.owns[index]
    coords = {
        axis: coord.astype(np.int32) for axis, coord in tile.locate(index).items()
    }
    if owned.any():
        attributes = {
            "value": tile.overlay[index].astype(np.int16),
            "owned": owned,
            "hops": tile.values[index],
        }
        voxels = pa.record_batch({**coords, **attributes}).to_struct_array()
        yield {
            **{axis: coord[owned][:1] for axis, coord in coords.items()},
            **_relax_hops(voxels, voxels[:0]),
        }


def _resettled(tiles: DataFrame) -> DataFrame:
    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume_id, voxels, messages in zip(*batch.columns):
                yield pa.record_batch(
                    {
                        "volume_id": [volume_id],
                        **_relax_hops(voxels.values, messages.values),
                    }
                )

    return tiles.select("volume_id", "voxels", "received").mapInArrow(
        relax_partition, f"volume_id long, {_SETTLED}"
    )
