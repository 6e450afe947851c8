"""Exact Euclidean distance transform for volumes of any size.

Squared distance is separable, so it can be minimised one axis at a time (Saito and Toriwaki, 1994). For each
axis, dense blocks of squared distances are repartitioned into strips that are long on that axis and one tile
wide on the others. Distances are 8-bit, so each strip needs a margin of 254 voxels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.voxels import AXES, EXTENTS, VOXEL_KEY
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.tiles import (
    TILE_SHAPE,
    Columns,
    Tile,
    Triple,
    tile_voxels,
)
from linkvox.operators.voxels.volumes import present_voxels, volume_extents
from linkvox.session import default_task_count

SATURATED_DISTANCE = 255
MAX_DISTANCE = SATURATED_DISTANCE - 1
STRETCH_VOXELS = 1024

# A block lies within one tile. `squares` holds the uint16 squared distances of a box of `shape` starting at `corner`.
_BLOCK_SCHEMA = "corner array<long>, shape array<long>, squares binary"


def compute_distance_transform(
    distances: DataFrame, shape: Triple = TILE_SHAPE
) -> DataFrame:
    """Return each present voxel's `stored` distance and, as `value`, its rounded distance to the nearest zero voxel.

    The value saturates at 255, and is also 255 if the volume has no zero voxel. Distances extend across missing voxels.
    """

    def init_block(tile: Tile) -> Iterator[Columns]:
        yield _encode_block(
            tile.origin, np.where(tile.values == 0, 0, SATURATED_DISTANCE**2)
        )

    blocks = tile_voxels(
        distances.filter(F.col("value") == 0), (0, 0, 0), shape=shape
    ).map(init_block, _BLOCK_SCHEMA)
    extents = volume_extents(distances).select(
        "volume_id", F.array(*EXTENTS).cast("array<long>").alias("extents")
    )
    blocks = lookup(blocks, extents, "volume_id")
    for axis in range(len(AXES)):
        blocks = _transform_blocks_along_axis(blocks, axis, shape)

    runs = blocks.mapInArrow(
        _blocks_to_runs,
        "volume_id long, start long, y long, z long, values array<smallint>",
    )
    voxels = present_voxels(distances).withColumn("column", F.expr(f"x div {shape[0]}"))
    runs = runs.withColumn("column", F.expr(f"start div {shape[0]}")).hint("merge")
    value = F.coalesce(
        F.get("values", (F.col("x") - F.col("start")).cast("int")),
        F.lit(SATURATED_DISTANCE).cast("smallint"),
    )
    joined = voxels.join(runs, ["volume_id", "column", "y", "z"], "left")
    return joined.select(
        *VOXEL_KEY, F.col("value").alias("stored"), value.alias("value")
    )


def _transform_blocks_along_axis(
    blocks: DataFrame, axis: int, shape: Triple
) -> DataFrame:
    """Apply the 1D transform: for each voxel, minimise squared distance plus squared offset along `axis`."""
    tile_size = shape[axis]
    strip_length = tile_size * max(STRETCH_VOXELS // tile_size, 1)

    def transform_strip(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        input_blocks = [block for batch in batches for block in batch.to_pylist()]
        corners, shapes = (
            np.array([block[name] for block in input_blocks])
            for name in ("corner", "shape")
        )
        low = corners.min(axis=0)
        high = (corners + shapes).max(axis=0)
        start = max(key[-1].as_py() * strip_length, low[axis] - MAX_DISTANCE)
        stop = min(
            (key[-1].as_py() + 1) * strip_length,
            high[axis] + MAX_DISTANCE,
            input_blocks[0]["extents"][axis],
        )
        low[axis], high[axis] = min(low[axis], start), max(high[axis], stop)
        squared_distances = np.full(high - low, SATURATED_DISTANCE**2, np.int32)
        for block, corner in zip(input_blocks, corners - low):
            squared_distances[tuple(map(slice, corner, corner + block["shape"]))] = (
                _decode_block(block)
            )

        minima = _min_squared_distances(squared_distances, axis)
        for tile_index in range(start // tile_size, (stop - 1) // tile_size + 1):
            coords = np.arange(
                max(tile_index * tile_size, start),
                min((tile_index + 1) * tile_size, stop),
            )
            block = _encode_block(
                np.where(np.arange(3) == axis, coords[0], low),
                minima.take(coords - low[axis], axis),
            )
            yield pa.record_batch(
                {
                    "volume_id": [key[0]],
                    **block,
                    "extents": [input_blocks[0]["extents"]],
                }
            )

    first = f"greatest(corner[{axis}] - {MAX_DISTANCE}, 0) div {strip_length}"
    last = f"(least(corner[{axis}] + shape[{axis}] + {MAX_DISTANCE}, extents[{axis}]) - 1) div {strip_length}"
    tile_keys = {
        f"tile_{other}": F.expr(f"corner[{other}] div {shape[other]}")
        for other in range(3)
        if other != axis
    }
    replicated = blocks.withColumns(tile_keys).withColumn(
        "stretch", F.expr(f"explode(sequence({first}, {last}))")
    )
    partition_key = ["volume_id", *tile_keys, "stretch"]
    strips = replicated.repartition(
        default_task_count(blocks.sparkSession), *partition_key
    ).groupBy(partition_key)
    return strips.applyInArrow(
        transform_strip, f"volume_id long, {_BLOCK_SCHEMA}, extents array<long>"
    )


def _min_squared_distances(squared_distances: np.ndarray, axis: int) -> np.ndarray:
    source = np.moveaxis(squared_distances, axis, 0).copy()
    minima = source.copy()
    for offset in range(1, min(len(source), SATURATED_DISTANCE)):
        np.minimum(minima[offset:], source[:-offset] + offset**2, out=minima[offset:])
        np.minimum(minima[:-offset], source[offset:] + offset**2, out=minima[:-offset])
    return np.moveaxis(minima, 0, axis)


def _encode_block(corner: np.ndarray, squares: np.ndarray) -> Columns:
    return {
        "corner": [corner.tolist()],
        "shape": [squares.shape],
        "squares": [squares.astype("<u2").tobytes()],
    }


def _decode_block(block: dict) -> np.ndarray:
    return np.frombuffer(block["squares"], "<u2").reshape(block["shape"])


def _blocks_to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert blocks to runs of rounded distances along x, each beginning at `start`."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        (x, y, z), (nx, ny, nz) = block["corner"], block["shape"]
        values = (
            np.rint(np.sqrt(_decode_block(block), dtype=float))
            .astype(np.int16)
            .transpose(1, 2, 0)
            .ravel()
        )
        dy, dz = np.divmod(np.arange(ny * nz), nz)
        key = {
            "volume_id": np.full_like(dy, block["volume_id"]),
            "start": np.full_like(dy, x),
        }
        key |= {"y": y + dy, "z": z + dz}
        yield pa.record_batch(
            {
                **key,
                "values": pa.ListArray.from_arrays(nx * np.arange(len(dy) + 1), values),
            }
        )
