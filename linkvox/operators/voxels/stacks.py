"""Validation, pairing and decoding of stack files."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.voxels import EXTENTS, VOLUME_KINDS
from linkvox.operators.voxels.tiles import (
    TILE_SHAPE,
    Columns,
    Kernel,
    Tile,
    Triple,
    make_kernel_runner,
    owned_mask,
)
from linkvox.session import default_task_count
from linkvox.sources.stacks import FileAccess, inspect_files, stack_files
from linkvox.sources.tiff import Page, read_pages


def validate_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return `(file_name, status, nx, ny, nz, compressed)` for every delivered or expected file, with actual extents.

    `manifest(file_name, nx, ny, nz)` may list a file several times, and every row must match the
    file. A null extent matches any size. A stack compressed with Deflate, LZW or PackBits passes
    validation, but must be decompressed before downstream jobs can use it.
    """
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in EXTENTS
        for agg_fn in (F.min, F.max)
    ]
    expected = manifest.groupBy("file_name").agg(F.lit(True).alias("listed"), *bounds)
    mismatch = {
        name: (F.col(f"min_{name}") != F.col(name))
        | (F.col(f"max_{name}") != F.col(name))
        for name in EXTENTS
    }
    status = (
        F.when(F.col("size").isNull(), "missing")
        .when(F.col("size") == 0, "empty")
        .when(F.col("problem").isNotNull(), "unsupported")
        .when(F.col("listed").isNull(), "unlisted")
        .when(mismatch["nz"], "depth_mismatch")
        .when(mismatch["nx"] | mismatch["ny"], "shape_mismatch")
        .otherwise("ok")
    )
    joined = inspect_files(files, allow_compressed=True).join(
        expected, "file_name", "full"
    )
    return joined.select("file_name", status.alias("status"), *EXTENTS, "compressed")


def pair_by_name(files: DataFrame) -> DataFrame:
    """Return `(volume_id, image_file, dist_file)` for volumes that have both files, without opening them."""
    names = [
        F.max(F.when(F.col("kind") == kind, F.col("file_name"))).alias(f"{kind}_file")
        for kind in VOLUME_KINDS
    ]
    return stack_files(files).groupBy("volume_id").agg(*names).dropna()


def catalog_volumes(
    files: DataFrame,
    include: Collection[int] | None = None,
    exclude: Collection[int] = (),
) -> DataFrame:
    """Pair the stacks of each volume and validate them for training. Also supports streaming DataFrames.

    Returns `volume_id`, `image_file`, `dist_file`, the image extents, `status` and the `problem` with any
    unreadable file, plus `image_path` and `dist_path` if `files` has a `path` column. Files of volumes
    filtered out by `include` or `exclude` are never opened.
    """
    stacks = stack_files(files).filter(~F.col("volume_id").isin(list(exclude)))
    if include is not None:
        stacks = stacks.filter(F.col("volume_id").isin(list(include)))
    stacks = inspect_files(stacks)
    metadata = F.struct(*stacks.drop("volume_id", "kind").columns)
    metadata_by_kind = [
        F.max(F.when(F.col("kind") == kind, metadata)).alias(kind)
        for kind in VOLUME_KINDS
    ]
    pairs = stacks.groupBy("volume_id").agg(*metadata_by_kind)

    image, dist = F.col("image"), F.col("dist")
    read_error = F.coalesce(image["problem"], dist["problem"])
    status = (
        F.when(image.isNull(), "no_image")
        .when(dist.isNull(), "no_dist")
        .when(read_error.isNotNull(), "unreadable")
        .when(
            F.greatest(*(image[name] != dist[name] for name in EXTENTS)),
            "extent_mismatch",
        )
        .otherwise("ok")
    )
    return pairs.select(
        "volume_id",
        *(F.col(kind)["file_name"].alias(f"{kind}_file") for kind in VOLUME_KINDS),
        *(image[name].alias(name) for name in EXTENTS),
        status.alias("status"),
        read_error.alias("problem"),
        *(
            F.col(kind)["path"].alias(f"{kind}_path")
            for kind in VOLUME_KINDS
            if "path" in files.columns
        ),
    )


@dataclass(frozen=True)
class StackTiles:
    """Tiles backed by readable `stacks(volume_id, ny, nz, path, overlay_path)`. `overlay_path` is nullable.

    Spark shuffles only the location of each band (a row of tiles along x), and each task reads its own bands,
    so no pixel data is shuffled and no task loads a whole stack. Tiles cover the voxels at least `margin`
    from every border, so stacks too small for a single box are never read.
    """

    stacks: DataFrame
    margin: Triple
    shape: Triple = TILE_SHAPE

    def map(self, kernel: Kernel, columns: str) -> DataFrame:
        run_kernel, schema = make_kernel_runner(kernel, columns)
        margin, shape = self.margin, self.shape

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bands = (band for batch in batches for band in batch.to_pylist())
            for tile in _read_tiles(bands, margin, shape):
                yield from run_kernel(tile)

        bands = self.stacks.select("volume_id", "ny", "nz", "path", "overlay_path")
        for axis, first, side in zip("yz", margin[1:], shape[1:]):
            last = F.col(f"n{axis}") - 1 - first
            bands = bands.filter(last >= first).withColumn(
                axis, F.explode(F.sequence(F.lit(first), last, F.lit(side)))
            )
        repartitioned = bands.repartition(
            default_task_count(bands.sparkSession), "volume_id", "y", "z"
        )
        return repartitioned.sortWithinPartitions("volume_id", "z", "y").mapInArrow(
            process_partition, schema
        )


def build_pair_tiles(
    catalog: DataFrame, margin: Triple, shape: Triple = TILE_SHAPE
) -> StackTiles:
    """Build image tiles with a distance overlay for the valid pairs from `catalog_volumes`."""
    valid_pairs = catalog.filter(F.col("status") == "ok")
    return StackTiles(
        valid_pairs.withColumnsRenamed(
            {"image_path": "path", "dist_path": "overlay_path"}
        ),
        margin,
        shape,
    )


def decode_stacks(stacks: DataFrame) -> DataFrame:
    """Decode inspected stack files into `(volume_id, kind, x, y, z, value)` rows, skipping unreadable files."""

    def extract_voxels(tile: Tile) -> Iterator[Columns]:
        yield {**tile.locate(np.nonzero(tile.owns)), "value": tile.values[tile.owns]}

    readable = stacks.filter(F.col("problem").isNull()).withColumn(
        "overlay_path", F.lit(None).cast("string")
    )
    image, dist = (
        StackTiles(readable.filter(F.col("kind") == kind), margin=(0, 0, 0))
        .map(extract_voxels, "x int, y int, z int, value smallint")
        .select("volume_id", F.lit(kind).alias("kind"), "x", "y", "z", "value")
        for kind in VOLUME_KINDS
    )
    return image.union(dist)


def _read_tiles(bands: Iterator[dict], margin: Triple, shape: Triple) -> Iterator[Tile]:
    fs_client = FileAccess()

    @lru_cache(maxsize=2)
    def open_stack(path: str) -> tuple[pa.NativeFile, list[Page]]:
        file = fs_client.open(path)
        return file, read_pages(file)

    def read_band(path: str, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        file, pages = open_stack(path)
        return np.stack(
            [
                page.read_rows(file, start[1], stop[1])
                for page in pages[start[2] : stop[2]]
            ]
        ).T

    for band in bands:
        corner = np.array([margin[0], band["y"], band["z"]])
        paths = filter(None, (band["path"], band["overlay_path"]))
        layers = [
            read_band(path, corner - margin, corner + shape + margin) for path in paths
        ]
        for x in range(0, len(layers[0]) - 2 * margin[0], shape[0]):
            x_slice = slice(x, x + shape[0] + 2 * margin[0])
            values, *overlay = (
                np.ascontiguousarray(layer[x_slice], np.int32) for layer in layers
            )
            origin = corner - margin + (x, 0, 0)
            is_owned = owned_mask(values.shape, margin, shape)
            yield Tile(
                band["volume_id"],
                origin,
                values,
                overlay[0] if overlay else None,
                is_owned,
            )
