"""Streaming jobs over scan files and voxel text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, Box
from linkvox.functions.times import SECONDS_PER_DAY
from linkvox.functions.voxels import VOLUME_KINDS, STANDARD_LABELS, VOXEL_KEY, LabelRule
from linkvox.operators.voxels.stacks import catalog_volumes
from linkvox.plans.training_store import TrainingStore
from linkvox.sources.stacks import write_files_lazily, stack_files
from linkvox.sources.voxel_text import pivot_by_kind, current_pairs, parse_readings
from linkvox.storage.commits import CommitLog
from linkvox.storage.merged_table import MergedTable
from linkvox.streaming.jobs import StreamJob, upsert_aggregates


def pair_arrivals(
    files: DataFrame, folder: str, patience_seconds: int = 2 * SECONDS_PER_DAY
) -> StreamJob:
    """Track each volume's pairing `status` and the `lag_seconds` from its image file to its distance file."""
    image_ts, dist_ts = (
        F.max(F.when(F.col("kind") == kind, F.unix_seconds("modified_at")))
        for kind in VOLUME_KINDS
    )
    status = (
        F.when(dist_ts.isNull(), "image_only")
        .when(image_ts.isNull(), "dist_only")
        .when(F.abs(dist_ts - image_ts) <= patience_seconds, "paired")
        .otherwise("slow")
    )
    volumes_df = (
        stack_files(files)
        .groupBy("volume_id")
        .agg((dist_ts - image_ts).alias("lag_seconds"), status.alias("status"))
    )
    return upsert_aggregates(volumes_df, ["volume_id"], folder)


def extend_training_set(
    files: DataFrame, folder: str, box: Box = FULL_BOX
) -> StreamJob:
    """Add a volume's records to the `TrainingStore` under `training_set` once both its stacks have arrived.

    Incoming files are staged under `stacks`, so the streaming state holds their headers but no pixel data.
    """
    store = TrainingStore(files.sparkSession, f"{folder}/training_set", box)
    catalog_df = catalog_volumes(
        write_files_lazily(stack_files(files), f"{folder}/stacks")
    )
    return StreamJob(
        catalog_df,
        folder,
        lambda batch_df, _: store.add_volumes(batch_df),
        store.records,
    )


def label_arriving_voxels(
    lines: DataFrame, folder: str, rule: LabelRule = STANDARD_LABELS
) -> StreamJob:
    """Maintain the latest `brightness` and `label` of each voxel. A correction can update, insert or delete a row.

    The stream is stateless: each micro-batch's latest readings are merged into a table with one row per voxel.
    """
    readings_df = pivot_by_kind(parse_readings(lines))
    table = MergedTable(
        CommitLog(lines.sparkSession, f"{folder}/table"),
        readings_df.schema.toDDL(),
        current_pairs,
    )

    def read_labelled_voxels() -> DataFrame:
        label = rule.label(F.col("dist.value")).alias("label")
        return (
            table.read()
            .select(*VOXEL_KEY, F.col("image.value").alias("brightness"), label)
            .dropna()
        )

    return StreamJob(readings_df, folder, table.merge, read_labelled_voxels)
