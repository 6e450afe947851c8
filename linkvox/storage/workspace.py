"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from linkvox.session import bind_to_session, clone_session, default_task_count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="linkvox-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to reliable storage, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _observe_metrics(
    frame: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def checkpoint_measuring(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and compute aggregate metrics in the same pass.

    Metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observed_df, observation = _observe_metrics(frame, aggregates)
    return checkpoint(observed_df), observation.get


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a Parquet table in the shared directory, truncating its lineage.

    Unlike `checkpoint`, this loses the partitioning, but scans faster and has accurate size statistics. A
    checkpoint inherits the optimizer's size estimate, which grows without bound in iterative self-joins.
    """
    return write_table(frame, new_work_folder(frame.sparkSession, "table"))


def materialize_and_clean_shuffle(frame: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and have Spark delete the shuffle files immediately."""
    spark = frame.sparkSession
    path = new_work_folder(frame.sparkSession, "table")
    cleanup_session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    bind_to_session(cleanup_session, frame).write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def store_measuring(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` as Parquet and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(frame, aggregates)
    return store(observed_df), observation.get


def write_table(
    frame: DataFrame,
    path: str,
    divided_by: str | None = None,
    options: dict[str, Any] | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    frame.write.options(**(options or {})).parquet(path, partitionBy=divided_by)
    if divided_by:
        return read_partitioned(frame.sparkSession, frame.schema, path, [path])
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_partitioned(
    spark: SparkSession, schema: StructType, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read `paths` of a partitioned Parquet table without launching one listing task per directory."""
    parallelism = str(default_task_count(spark))
    session = clone_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
    return bind_to_session(
        spark, session.read.schema(schema).option("basePath", root).parquet(*paths)
    ).select(schema.names)
