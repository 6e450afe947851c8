"""Conversion of voxel rows to dense planes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.vectors import to_arrow
from linkvox.functions.voxels import coordinates_to_offset
from linkvox.operators.skew import lookup
from linkvox.operators.voxels.runs import MISSING
from linkvox.operators.voxels.tiles import Columns, Tile, tile_voxels
from linkvox.storage.workspace import checkpoint

PATCH_SHAPE = (128, 128, 8)


def build_dense_planes(voxels: DataFrame) -> DataFrame:
    """Return `(volume_id, z, nx, ny, first_offset, pixels, missing)` for every non-empty plane.

    `pixels` holds one byte per voxel in row-major order. Missing voxels are zero-filled and counted in `missing`.
    Tiles are densified first, so the data collected for a plane is no larger than the plane itself.
    """
    schema = "x int, y int, z int, width int, height int, present long, pixels binary"
    patches = checkpoint(
        tile_voxels(voxels, (0, 0, 0), shape=PATCH_SHAPE).map(_extract_patches, schema)
    )
    extents = patches.groupBy("volume_id").agg(
        F.max(F.col("x") + F.col("width")).alias("nx"),
        F.max(F.col("y") + F.col("height")).alias("ny"),
    )
    planes = (
        lookup(patches, extents, "volume_id")
        .groupBy("volume_id", "z", "nx", "ny")
        .agg(
            F.collect_list(F.struct("x", "y", "width", "pixels")).alias("patches"),
            F.sum("present").alias("present"),
        )
    )
    nx, ny = F.col("nx"), F.col("ny")
    return planes.select(
        "volume_id",
        "z",
        nx,
        ny,
        coordinates_to_offset(F.lit(0), F.lit(0), F.col("z"), nx, ny).alias(
            "first_offset"
        ),
        F.arrow_udf(_stitch_patches, "binary")(nx, ny, "patches").alias("pixels"),
        (nx.cast("long") * ny - F.col("present")).alias("missing"),
    )


def _extract_patches(tile: Tile) -> Iterator[Columns]:
    width, height, _ = tile.values.shape
    present_counts = np.count_nonzero(tile.values != MISSING, axis=(0, 1))
    plane_indices = np.flatnonzero(present_counts)
    zeros = np.zeros_like(plane_indices)
    pixels = to_arrow(
        np.maximum(tile.values.T[plane_indices], 0).reshape(len(plane_indices), -1),
        packed=True,
    )
    sizes = {
        "width": zeros + width,
        "height": zeros + height,
        "present": present_counts[plane_indices],
    }
    yield {**tile.locate((zeros, zeros, plane_indices)), **sizes, "pixels": pixels}


def _stitch_patches(
    widths: pa.Array, heights: pa.Array, patch_lists: pa.Array
) -> pa.Array:
    planes = []
    for nx, ny, patches in zip(
        widths.to_pylist(), heights.to_pylist(), patch_lists.to_pylist()
    ):
        plane = np.zeros((ny, nx), np.uint8)
        for patch in patches:
            pixels = np.frombuffer(patch["pixels"], np.uint8).reshape(
                -1, patch["width"]
            )
            plane[patch["y"] :, patch["x"] :][: len(pixels), : patch["width"]] = pixels
        planes.append(plane.tobytes())
    return pa.array(planes, pa.binary())
