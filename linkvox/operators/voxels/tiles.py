"""Split volumes into tiles, the unit of work for all voxel neighborhood operations.

A tile consists of a fixed-size core block and an overlapping margin (halo). This keeps task memory
independent of volume size, spreads a large volume across many tasks, and shuffles each voxel a
few times instead of once per neighbor.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkvox.functions.voxels import AXES
from linkvox.operators.voxels.runs import BYTE_RUNS, MISSING, Packing
from linkvox.session import default_task_count
from linkvox.storage.workspace import checkpoint

TILE_SHAPE = (64, 64, 16)

Triple = tuple[int, int, int]
Columns = dict[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class Tile:
    """Dense arrays indexed by `[x, y, z]` relative to `origin`, with MISSING for absent voxels.

    The arrays include the margin; `owns` is the mask of the core block. `overlay` is an optional second
    layer aligned with `values`.
    """

    volume_id: int
    origin: np.ndarray
    values: np.ndarray
    overlay: np.ndarray | None
    owns: np.ndarray

    def locate(self, indices: Sequence[np.ndarray]) -> Columns:
        """Convert tile-local array indices to volume coordinates."""
        return {
            axis: positions + start
            for axis, positions, start in zip(AXES, indices, self.origin)
        }


Kernel = Callable[[Tile], Iterable[Columns]]


class Tiles(Protocol):
    """A distributed collection of tiles, each extending `margin` voxels beyond its core block."""

    margin: Triple

    def map(self, kernel: Kernel, output_ddl: str) -> DataFrame:
        """Apply `kernel` to every tile and return `volume_id` plus the columns declared in `output_ddl`."""


def owned_mask(
    array_shape: Sequence[int], start: Sequence[int], tile_shape: Triple
) -> np.ndarray:
    """Return a mask of the `tile_shape` block at array index `start`, which may be out of bounds."""
    mask = np.zeros(array_shape, bool)
    mask[
        tuple(
            slice(max(offset, 0), max(offset + size, 0))
            for offset, size in zip(start, tile_shape)
        )
    ] = True
    return mask


def make_kernel_runner(
    kernel: Kernel, output_ddl: str
) -> tuple[Callable[[Tile], Iterator[pa.RecordBatch]], StructType]:
    """Wrap `kernel` to yield Arrow batches for a tile, and return the wrapper and its output schema."""
    schema = StructType.fromDDL(f"volume_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(tile: Tile) -> Iterator[pa.RecordBatch]:
        for result in kernel(tile):
            if num_rows := len(next(iter(result.values()))):
                yield pa.record_batch(
                    {"volume_id": np.full(num_rows, tile.volume_id), **result},
                    schema=arrow_schema,
                )

    return run_kernel, schema


@dataclass(frozen=True)
class VoxelTiles:
    """Tiles backed by a voxel table; see `tile_voxels`."""

    runs: DataFrame
    margin: Triple
    shape: Triple
    packing: Packing

    def checkpointed(self) -> "VoxelTiles":
        """Return a checkpointed copy so that repeated passes do not rescan the source."""
        return replace(self, runs=checkpoint(self.runs))

    def map(self, kernel: Kernel, output_ddl: str) -> DataFrame:
        run_kernel, schema = make_kernel_runner(kernel, output_ddl)
        layout = self.margin, self.shape, self.packing

        def process_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            volume_id, *tile_index = (scalar.as_py() for scalar in key)
            if tile := _unpack_tile(
                volume_id, tile_index, pa.Table.from_batches(list(batches)), *layout
            ):
                yield from run_kernel(tile)

        tiled = self.runs
        for axis, margin, tile_size, run_length in zip(
            AXES, self.margin, self.shape, (self.packing.length, 1, 1)
        ):
            first_tile = f"greatest({axis} - {margin}, 0) div {tile_size}"
            last_tile = f"(bigint({axis}) + {run_length - 1 + margin}) div {tile_size}"
            tiled = tiled.selectExpr(
                "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
            )
        keys = ["volume_id", *(f"tile_{axis}" for axis in AXES)]
        return (
            tiled.repartition(default_task_count(tiled.sparkSession), *keys)
            .groupBy(keys)
            .applyInArrow(process_tile, schema)
        )


def tile_voxels(
    voxels: DataFrame,
    margin: Triple,
    overlay: DataFrame | None = None,
    shape: Triple = TILE_SHAPE,
    packing: Packing = BYTE_RUNS,
) -> VoxelTiles:
    """Split a voxel table into tiles, optionally with a second voxel table as an overlay."""
    layers = (
        {"base": voxels} if overlay is None else {"base": voxels, "overlay": overlay}
    )
    return VoxelTiles(packing.pack(**layers), margin, shape, packing)


def _unpack_tile(
    volume_id: int,
    tile_index: list[int],
    runs: pa.Table,
    margin: Triple,
    shape: Triple,
    packing: Packing,
) -> Tile | None:
    """Unpack runs into a tile cropped to the bounding box of its voxels, or return None if it is empty."""
    run_idx, x_offsets = np.nonzero(packing.values(runs["base"].to_numpy()) != MISSING)
    coords = np.stack(
        [
            runs["x"].to_numpy()[run_idx] + x_offsets,
            runs["y"].to_numpy()[run_idx],
            runs["z"].to_numpy()[run_idx],
        ]
    )
    corner = np.multiply(tile_index, shape)
    in_bounds = (
        (coords >= (corner - margin)[:, None])
        & (coords < (corner + shape + margin)[:, None])
    ).all(axis=0)
    if not in_bounds.any():
        return None
    run_idx, x_offsets, coords = (
        run_idx[in_bounds],
        x_offsets[in_bounds],
        coords.compress(in_bounds, axis=1),
    )
    origin = coords.min(axis=1)
    extent = coords.max(axis=1) + 1 - origin

    def to_dense(layer: str) -> np.ndarray:
        array = np.full(extent, MISSING, np.int32)
        array[tuple(coords - origin[:, None])] = packing.values(runs[layer].to_numpy())[
            run_idx, x_offsets
        ]
        return array

    overlay = to_dense("overlay") if "overlay" in runs.column_names else None
    return Tile(
        volume_id,
        origin,
        to_dense("base"),
        overlay,
        owned_mask(extent, corner - origin, shape),
    )
