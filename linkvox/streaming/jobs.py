"""Shared building blocks for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkvox.operators.ordering import latest_per_key
from linkvox.session import bind_to_session, clone_session
from linkvox.storage.commits import CommitLog
from linkvox.storage.merged_table import MergedTable

# State never expires because late rows must not be dropped, so it is kept on disk in RocksDB, with
# one bounded cache per executor. Values set explicitly in the caller's session take precedence.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that passes the micro-batches of `stream`, numbered from 1, to `store`; `result` reads the current output.

    Spark checkpoints its progress and state under `folder`, and every `store` is idempotent for replayed
    batches, so a job recreated with the same `folder` resumes where it stopped.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with the given Spark trigger, e.g. `processingTime="5 minutes"`."""
        spark = self.stream.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in ROCKSDB_STATE_SETTINGS.items()
        }
        stream_df = bind_to_session(clone_session(spark, settings), self.stream)
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.store(batch_df, batch_id + 1)
        )
        return writer.trigger(**trigger).start(
            outputMode="update", checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def reporting(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of this job with `transform` applied to its result."""
        return replace(self, result=lambda: transform(self.result()))


def write_distinct_stream(df: DataFrame, folder: str) -> StreamJob:
    """Deduplicate a stream, appending each row to a table in the micro-batch where it first appears."""
    table = _build_sink_table(df, folder, combine=lambda stored_df: stored_df)
    return StreamJob(_deduplicate_stream(df), folder, table.merge, table.read)


def write_distinct_counts(
    df: DataFrame, keys: Sequence[str], conditions: dict[str, Column], folder: str
) -> StreamJob:
    """Maintain a table counting the distinct rows per key that match each of `conditions`."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )

    flags_df = _deduplicate_stream(df).select(
        *keys, *(cond.cast("long").alias(name) for name, cond in conditions.items())
    )
    table = _build_sink_table(flags_df, folder, sum_counts)
    return StreamJob(flags_df, folder, table.merge, table.read)


def upsert_aggregates(agg_df: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Upsert a streaming aggregation into a table. Each micro-batch writes only the groups it updated."""

    def add_version(df: DataFrame, batch_number: int) -> DataFrame:
        return df.withColumn("batch", F.lit(batch_number).cast("long"))

    table = _build_sink_table(
        add_version(agg_df, 0),
        folder,
        partial(latest_per_key, keys=keys, precedence=["batch"]),
    )
    return StreamJob(
        agg_df,
        folder,
        store=lambda batch_df, batch_number: table.merge(
            add_version(batch_df, batch_number), batch_number
        ),
        result=lambda: table.read().drop("batch"),
    )


def _build_sink_table(
    df: DataFrame, folder: str, combine: Callable[[DataFrame], DataFrame]
) -> MergedTable:
    return MergedTable(
        CommitLog(df.sparkSession, f"{folder}/table"), df.schema.toDDL(), combine
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream. Unlike streaming `dropDuplicates`, this aggregates duplicates before the shuffle.

    In a stream, `current_timestamp` is the micro-batch timestamp and is stable across replays, so a
    row is new if all its occurrences have the same timestamp.
    """
    grouped = df.withColumn("_batch_time", F.current_timestamp()).groupBy(df.columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
