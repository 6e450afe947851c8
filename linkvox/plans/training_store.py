"""A training set built incrementally, volume by volume, across multiple runs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.box import FULL_BOX, Box
from linkvox.operators.voxels.neighborhoods import stack_records
from linkvox.operators.voxels.stacks import catalog_volumes
from linkvox.operators.voxels.vectors import checksum_features
from linkvox.sources.stacks import list_files
from linkvox.sources.vector_tables import WRITE_OPTIONS
from linkvox.storage.commits import CommitLog
from linkvox.storage.files import glob_names
from linkvox.storage.workspace import checkpoint_measuring

VOXELS_PER_BATCH = 10**9
BATCHES_PER_RUN = 10_000

_RECORDS_SCHEMA = "volume_id long, x int, y int, z int, label int, features binary"
_VOLUMES_SCHEMA = "volume_id long, built_in int"


class TrainingStore:
    """Stores packed training records and a manifest of completed volumes.

    Volumes are processed in batches, each of which commits its records and manifest rows atomically. An
    interruption loses at most one batch, whose uncommitted files are never visible to readers. Each box size
    has a separate dataset.

    Each task writes one file, in the order it processes its volumes. Partitioning by volume would require
    sorting all vectors, as well as creating, committing and reopening files for every volume.
    """

    def __init__(self, spark: SparkSession, folder: str, box: Box = FULL_BOX):
        self._log = CommitLog(spark, f"{folder}/box-{box}")
        self._box = box

    def add_folder(self, input_folder: str) -> None:
        """Build records for the valid, unprocessed stack pairs in a folder."""
        self.add_volumes(catalog_volumes(list_files(self._log.spark, input_folder)))

    def add_volumes(
        self, catalog: DataFrame, voxels_per_wave: int = VOXELS_PER_BATCH
    ) -> None:
        """Build records for the valid, unprocessed stack pairs in a catalog.

        A run with no pending pairs commits nothing, unless it is the first run.
        """
        pending = catalog.filter(F.col("status") == "ok").join(
            self.volumes(), "volume_id", "left_anti"
        )
        pending, metrics = checkpoint_measuring(
            pending, voxels=F.expr("coalesce(sum(bigint(nx) * ny * nz), 0)")
        )
        run_number = self._log.last_number() // BATCHES_PER_RUN + 1
        num_batches = min(
            math.ceil(metrics["voxels"] / voxels_per_wave), BATCHES_PER_RUN
        ) or int(run_number == 1)
        for batch_index in range(num_batches):
            volumes = pending.filter(
                F.pmod(F.xxhash64("volume_id"), F.lit(num_batches)) == batch_index
            )
            records = stack_records(volumes, self._box, packed=True)
            writer = records.write.options(**WRITE_OPTIONS)
            manifest = volumes.select("volume_id", F.lit(run_number).alias("built_in"))
            with self._log.attempt(
                run_number * BATCHES_PER_RUN + batch_index
            ) as attempt_name:
                writer.parquet(self._log.path(attempt_name, "records"))
                manifest.write.parquet(self._log.path(attempt_name, "volumes"))

    def records(self) -> DataFrame:
        """Return the voxel key, `label` and packed `features` for the records of all completed volumes.

        Also reads batches that were partitioned by volume.
        """
        log, commits = self._log, self._log.commits()
        unpartitioned = [
            batch
            for batch in commits
            if glob_names(log.spark, log.path(commits[batch], "records"), "part-*")
        ]
        partitioned = sorted(commits.keys() - unpartitioned)
        return log.read(_RECORDS_SCHEMA, "records", unpartitioned).union(
            log.read(_RECORDS_SCHEMA, "records", partitioned, divided=True)
        )

    def volumes(self) -> DataFrame:
        """Return each completed volume's `volume_id` and `built_in`, the number of the run that built it."""
        return self._log.read(_VOLUMES_SCHEMA, "volumes")


def summarize_volumes(records: DataFrame) -> DataFrame:
    """Return total and per-class record counts and the sum of feature checksums for each volume with records."""
    return (
        checksum_features(records.select("volume_id", "label", "features"))
        .groupBy("volume_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("label") == 1).alias("foreground"),
            F.count_if(F.col("label") == 0).alias("background"),
            F.sum("checksum").alias("checksum_total"),
        )
    )
