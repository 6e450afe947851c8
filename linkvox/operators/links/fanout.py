"""Message passing along links, the core step of every iterative graph job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.skew import lookup
from linkvox.session import bind_to_session, build_iteration_session, default_task_count
from linkvox.storage.workspace import checkpoint, checkpoint_measuring, store

LINKS_PER_LIST = 100_000
MIN_PARTITION_ROWS = 25_000
TARGET_PARTITION_ROWS = 250_000
MAX_PARTITION_ROWS = 20_000_000


def graph_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Build an iteration session sized for a graph of `row_count` rows.

    The partition count is the larger of `spark.sql.shuffle.partitions` and the number of cores. It is reduced
    for small graphs, and increased if a partition would otherwise not fit in a task's memory.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_PARTITION_ROWS)
    )
    configured = min(
        default_task_count(spark), math.ceil(row_count / TARGET_PARTITION_ROWS)
    )
    return build_iteration_session(
        spark,
        max(2, usable_cores, configured, math.ceil(row_count / MAX_PARTITION_ROWS)),
    )


class Fanout:
    """Distinct links `(src, dst[, weight])`, shuffled once and checkpointed as adjacency lists by source.

    Node values partitioned by `id` join to their lists without a shuffle. High-degree sources are sharded
    across tasks. High-degree targets need no skew handling, because messages are aggregated before the
    shuffle. `max_degree` is any upper bound on the out-degree; a low value skips the scan for
    high-degree sources.
    """

    def __init__(self, session: SparkSession, links: DataFrame, max_degree: int):
        self.weighted = "weight" in links.columns
        links = bind_to_session(session, links).withColumnRenamed("src", "id")
        self._wide = (
            _find_high_degree_sources(links) if max_degree > LINKS_PER_LIST else None
        )
        self._keys = ["id"]
        if self._wide is not None:
            shard = F.pmod(F.xxhash64("dst"), F.coalesce("shards", F.lit(1)))
            links = lookup(links, self._wide, "id", "left").withColumn("shard", shard)
            self._keys.append("shard")
        entry = (
            F.struct(F.col("dst").alias("id"), "weight")
            if self.weighted
            else F.col("dst")
        )
        by_source = links.repartition(*self._keys).groupBy(*self._keys)
        self._lists = checkpoint(by_source.agg(F.collect_list(entry).alias("targets")))

    def send(self, values: DataFrame) -> DataFrame:
        """Emit one message per link: the source's row of `values`, with the target as `id` and any link `weight`."""
        payload = [name for name in values.columns if name != "id"]
        target_expr = "inline(targets)" if self.weighted else "explode(targets) AS id"
        return self._lists.join(self._per_shard(values), self._keys).selectExpr(
            target_expr, *payload
        )

    def relay(self, values: DataFrame, condition: str = "true") -> DataFrame:
        """Like `send` for rows matching the SQL `condition`, plus a self-message for every row (weight 0 if weighted).

        `sent` is false for self-messages. `values` is read only once, so several steps can be chained in one plan.
        """
        return self._relayed(self._with_targets(values), values.columns, condition)

    def relay_in_waves(self, values: DataFrame, num_batches: int) -> list[DataFrame]:
        """Split the output of `relay` by receiver into `num_batches` DataFrames. `values` is computed only once."""
        if num_batches == 1:
            return [self.relay(values)]
        messages = self._relayed(store(self._with_targets(values)), values.columns)
        return [
            messages.filter(F.pmod(F.xxhash64("id"), F.lit(num_batches)) == batch)
            for batch in range(num_batches)
        ]

    def _with_targets(self, values: DataFrame) -> DataFrame:
        return self._lists.join(self._per_shard(values), self._keys, "right")

    def _relayed(
        self, joined: DataFrame, columns: list[str], condition: str = "true"
    ) -> DataFrame:
        payload = [name for name in columns if name != "id"]
        self_entry, fields = (
            ("struct(id, 0 AS weight)", "receiver.*")
            if self.weighted
            else ("id", "receiver AS id")
        )
        receivers = f"concat(array({self_entry}), if({condition} AND targets IS NOT NULL, targets, array()))"
        messages = joined.selectExpr(
            f"posexplode({receivers}) AS (index, receiver)", *payload
        )
        return messages.selectExpr(fields, *payload, "index > 0 AS sent")

    def _per_shard(self, values: DataFrame) -> DataFrame:
        if self._wide is not None:
            shard = F.explode(
                F.sequence(F.lit(0).cast("long"), F.coalesce("shards", F.lit(1)) - 1)
            )
            values = values.join(
                self._wide.hint("shuffle_hash"), "id", "left"
            ).withColumn("shard", shard)
        return values.hint("shuffle_hash")


def _find_high_degree_sources(links: DataFrame) -> DataFrame | None:
    """Return `(id, shards)` for sources whose links exceed one adjacency list, or None if there are none."""
    shard_counts = links.groupBy("id").agg(
        F.ceil(F.count("*") / LINKS_PER_LIST).alias("shards")
    )
    skewed_sources, metrics = checkpoint_measuring(
        shard_counts.filter(F.col("shards") > 1), sources=F.count("*")
    )
    return skewed_sources if metrics["sources"] else None


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the `src` and `dst` of every link."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})
