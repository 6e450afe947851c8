"""Streaming sources backed by directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from linkvox.storage.workspace import new_work_folder


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, batches: int = 3
) -> DataFrame:
    """Replay the `schema` columns of a table as a stream of roughly `batches` micro-batches, for backfills.

    A micro-batch consists of whole files, so a table with too few files is first split into a staging directory.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < batches:
        path = new_work_folder(spark, "feed")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(math.ceil(len(df.inputFiles()) / batches), 1)
    )
