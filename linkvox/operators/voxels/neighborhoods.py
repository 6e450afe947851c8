"""Extraction of neighbourhood feature vectors and training records."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.box import ROTATION_ANGLES, Box
from linkvox.functions.vectors import to_arrow
from linkvox.functions.voxels import STANDARD_LABELS, VOXEL_KEY, LabelRule
from linkvox.operators.voxels.runs import MISSING
from linkvox.operators.voxels.stacks import build_pair_tiles
from linkvox.operators.voxels.tiles import (
    TILE_SHAPE,
    Columns,
    Tile,
    Tiles,
    Triple,
    VoxelTiles,
    tile_voxels,
)
from linkvox.operators.voxels.windows import centres

VALUES_PER_BATCH = 4 << 20
LARGE_BOX_SIZE = 1_000
LARGE_BOX_TILE_SHAPE = (32, 32, 8)


def build_tiles_for_box(
    box: Box, image: DataFrame, distances: DataFrame | None = None
) -> VoxelTiles:
    """Tile the image for extracting `box` feature vectors, with `distances` as an optional overlay."""
    return tile_voxels(image, box.radius, distances, _tile_shape(box))


def build_neighborhoods(
    tiles: Tiles, box: Box, packed: bool = False, labels: LabelRule | None = None
) -> DataFrame:
    """Return the voxel key and `features` vector of every voxel with a complete box. No padding is applied.

    If `labels` is given, a `label` column is derived from the distances in the tile overlay. It is null
    where the class is unknown or the distance is missing.
    """
    records = _extract_records(
        tiles, box, packed, labels, labelled_only=False, turns=(0,)
    ).drop("rotation")
    return records if labels else records.drop("label")


def build_training_records(
    tiles: Tiles,
    box: Box,
    packed: bool = False,
    labels: LabelRule = STANDARD_LABELS,
    turns: Sequence[int] | None = None,
) -> DataFrame:
    """Return the neighbourhoods that have a `label`, from image tiles with a distance overlay.

    Labels are attached within each tile, so the wide rows are never shuffled. Unlabelled voxels produce no
    vector but still count as neighbours. If `turns` is given, each record is emitted once per `rotation`.
    """
    records = _extract_records(
        tiles, box, packed, labels, labelled_only=True, turns=turns or (0,)
    )
    return records if turns else records.drop("rotation")


def build_records_from_voxels(
    image: DataFrame,
    distances: DataFrame,
    box: Box,
    packed: bool = False,
    labels: LabelRule = STANDARD_LABELS,
    turns: Sequence[int] | None = None,
) -> DataFrame:
    """Build training records from image and distance voxel tables."""
    return build_training_records(
        build_tiles_for_box(box, image, distances), box, packed, labels, turns
    )


def stack_records(
    catalog: DataFrame,
    box: Box,
    packed: bool = False,
    labels: LabelRule = STANDARD_LABELS,
    turns: Sequence[int] | None = None,
) -> DataFrame:
    """Build training records from the valid pairs in a catalog of stack files."""
    return build_training_records(
        build_pair_tiles(catalog, box.radius, _tile_shape(box)),
        box,
        packed,
        labels,
        turns,
    )


def attach_labels(vectors: DataFrame, labelled_voxels: DataFrame) -> DataFrame:
    """Build training records by joining stored neighbourhood vectors with late-arriving labels.

    A sort-merge join is forced to prevent a broadcast: voxels compress so well that Spark badly underestimates their size.
    """
    return labelled_voxels.join(vectors.hint("merge"), VOXEL_KEY)


def rotate_records(
    records: DataFrame, box: Box, turns: Sequence[int] = ROTATION_ANGLES
) -> DataFrame:
    """Emit each stored record once per `rotation` in the x-y plane. `features` must be in array form."""
    rotations = [
        F.struct(
            F.lit(angle).alias("rotation"),
            F.transform(
                F.lit(box.turned(angle)), lambda index: F.col("features")[index]
            ).alias("features"),
        )
        for angle in turns
    ]
    return records.select(
        *records.drop("features").columns, F.inline(F.array(*rotations))
    )


def class_means(
    tiles: Tiles, box: Box, labels: LabelRule = STANDARD_LABELS
) -> DataFrame:
    """Return the mean training vector of each label as `(label, dx, dy, dz, records, mean_value)` rows.

    Vectors are pre-aggregated within each tile, so Spark receives only one sum per tile and label.
    """
    _require_margin(tiles, box)

    def sum_by_label(tile: Tile) -> Iterator[Columns]:
        tile_labels, has_label = _compute_labels(tile, labels)
        labelled_centres = centres(tile, box) & has_label
        for label in (labels.foreground_label, labels.background_label):
            mask = labelled_centres & (tile_labels == label)
            if record_count := np.count_nonzero(mask):
                total = sum(
                    vectors.sum(axis=0, dtype=np.int64)
                    for _, vectors in _iter_vector_batches(tile, box, mask)
                )
                yield {
                    "label": [label],
                    "records": [record_count],
                    "sums": pa.array([total]),
                }

    means = (
        tiles.map(sum_by_label, "label int, records long, sums array<long>")
        .select("label", "records", F.posexplode("sums").alias("index", "sum"))
        .groupBy("label", "index")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("sum") / F.sum("records")).alias("mean_value"),
        )
    )
    offsets = [
        (F.floor(F.col("index") / stride) % side - side // 2).cast("int").alias(name)
        for name, stride, side in zip(
            ("dx", "dy", "dz"), (box.y * box.z, box.z, 1), box.sides
        )
    ]
    return means.select("label", *offsets, "records", "mean_value")


def _extract_records(
    tiles: Tiles,
    box: Box,
    packed: bool,
    labels: LabelRule | None,
    labelled_only: bool,
    turns: Sequence[int],
) -> DataFrame:
    _require_margin(tiles, box)
    permutations = {angle: box.turned(angle) for angle in turns}

    def extract_tile_records(tile: Tile) -> Iterator[Columns]:
        tile_labels, has_label = _compute_labels(tile, labels)
        mask = centres(tile, box) & has_label if labelled_only else centres(tile, box)
        for index, vectors in _iter_vector_batches(tile, box, mask):
            base_columns = {
                **tile.locate(index),
                "label": pa.array(
                    tile_labels[index], pa.int32(), mask=~has_label[index]
                ),
            }
            for angle, permutation in permutations.items():
                features = to_arrow(
                    vectors.take(permutation, axis=1) if angle else vectors, packed
                )
                yield {
                    **base_columns,
                    "rotation": np.full(len(vectors), angle),
                    "features": features,
                }

    vector_type = "binary" if packed else "array<smallint>"
    return tiles.map(
        extract_tile_records,
        f"x int, y int, z int, rotation int, label int, features {vector_type}",
    )


def _tile_shape(box: Box) -> Triple:
    """Choose small tiles for large boxes to balance tasks. Margin overhead is negligible next to long vectors."""
    return LARGE_BOX_TILE_SHAPE if box.size > LARGE_BOX_SIZE else TILE_SHAPE


def _require_margin(tiles: Tiles, box: Box) -> None:
    if any(margin < radius for margin, radius in zip(tiles.margin, box.radius)):
        raise ValueError(
            f"a {box} box needs tiles with a margin of {box.radius}, not {tiles.margin}"
        )


def _compute_labels(
    tile: Tile, rule: LabelRule | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label at each position and a mask of the positions where it is valid."""
    if rule is None:
        return np.zeros_like(tile.values), np.zeros_like(tile.owns)
    is_foreground = (tile.overlay != MISSING) & (tile.overlay <= rule.foreground_max)
    has_label = is_foreground | (tile.overlay >= rule.background_min)
    return (
        np.where(
            is_foreground,
            np.int32(rule.foreground_label),
            np.int32(rule.background_label),
        ),
        has_label,
    )


def _iter_vector_batches(
    tile: Tile, box: Box, mask: np.ndarray
) -> Iterator[tuple[tuple[np.ndarray, ...], np.ndarray]]:
    """Yield the array indices and vectors of the centres selected by `mask`, in batches of bounded size."""
    pixels = tile.values.astype(np.uint8)
    radius_x, radius_y, radius_z = box.radius
    positions = np.array(np.nonzero(mask.transpose(2, 0, 1)))
    batch_size = max(VALUES_PER_BATCH // box.size, 1)
    for start in range(0, positions.shape[1], batch_size):
        z, x, y = positions[:, start : start + batch_size]
        plane_vectors = []
        for plane in np.unique(z):
            # Copying only these planes makes each y-z face of a box contiguous in memory.
            slab = np.ascontiguousarray(
                pixels[:, :, plane - radius_z : plane + radius_z + 1]
            )
            boxes = sliding_window_view(slab, box.sides)[
                x[z == plane] - radius_x, y[z == plane] - radius_y, 0
            ]
            plane_vectors.append(boxes.reshape(-1, box.size))
        yield (x, y, z), np.concatenate(plane_vectors)
