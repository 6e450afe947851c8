"""Skew-tolerant many-to-one joins and deduplication."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from linkvox.functions.names import make_unique_column_name
from linkvox.session import default_task_count
from linkvox.storage.workspace import checkpoint_measuring

BROADCAST_BYTES = 32 << 20
# A small table may be stored in thousands of partitions. Coalescing avoids running a task for each one.
BROADCAST_TASKS = 4
HOT_KEY_ROWS = 100_000
HOT_KEY_LIMIT = 1_000
# Expected number of sampled rows for a key at the hot-key threshold, enough not to miss any heavily skewed key.
HOT_KEY_SAMPLE = 100
DISTINCT_ROWS_PER_TASK = 2_000_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one or a few rows per key.

    The table is broadcast if its estimated size is small. Otherwise both sides are shuffled, and
    hot keys are salted across all tasks. Detecting hot keys takes a pass over `rows`, or over
    `skewed_like` if given, which should be a cheaper DataFrame with the same hot keys.
    """
    table, can_broadcast = _store_and_check_broadcastable(table)
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast:
        return rows.join(F.broadcast(table), keys, how)
    return _salted_join(
        rows, table, keys, how, rows if skewed_like is None else skewed_like
    )


def lookup_endpoints(
    links: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints of `links(src, dst)` to `nodes` on `id`. Each node column `c` becomes `src_c` and `dst_c`."""
    nodes, can_broadcast = _store_and_check_broadcastable(nodes)
    joined = links
    for endpoint in ("src", "dst"):
        table = nodes.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        if can_broadcast:
            joined = joined.join(F.broadcast(table), endpoint, how)
        else:
            joined = _salted_join(joined, table, [endpoint], how, skewed_like=links)
    return joined


def distinct_by(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate `rows` on all columns and cluster them by `key`, so that they compress and aggregate well.

    Rows with hot keys are distributed across all tasks instead. A sample is used to detect those keys and to
    choose a partition count that keeps each task within its memory. Sampling does not affect the result.
    """
    fraction = min(HOT_KEY_SAMPLE / HOT_KEY_ROWS, 1.0)
    key_hash = F.xxhash64(key)
    counts = (
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    hot_keys = dict(
        counts.filter(F.col("count") > fraction * HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(HOT_KEY_LIMIT)
    )
    num_tasks = math.ceil(hot_keys.pop(None, 0) / fraction / DISTINCT_ROWS_PER_TASK)
    is_hot = key_hash.isin(list(hot_keys))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    non_hot_rows = rows.filter(~is_hot)
    partitioned = (
        non_hot_rows.repartition(num_tasks, key)
        if num_tasks > parallelism
        else non_hot_rows.repartition(key)
    )
    deduplicated = partitioned.distinct().sortWithinPartitions(key)
    return (
        deduplicated.union(rows.filter(is_hot).distinct()) if hot_keys else deduplicated
    )


def _store_and_check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed table and whether it is small enough to broadcast."""
    checkpointed, metrics = checkpoint_measuring(
        table, size=F.sum(_estimate_bytes(F.struct("*"), table.schema))
    )
    can_broadcast = (metrics["size"] or 0) <= BROADCAST_BYTES
    return (
        checkpointed.coalesce(BROADCAST_TASKS) if can_broadcast else checkpointed
    ), can_broadcast


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a row, in bytes."""
    data_bytes = F.lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            data_bytes,
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            data_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    return 8 + F.coalesce(data_bytes, F.lit(0))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, skewed_like: DataFrame
) -> DataFrame:
    # Equal numbers of different types hash differently, so cast the join keys for both sides to agree on hot keys.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    hot_keys = _heaviest(skewed_like, key_hash)
    if not hot_keys:
        return rows.join(table.hint("merge"), keys, how)

    num_salts = default_task_count(rows.sparkSession)
    is_hot = key_hash.isin(hot_keys)
    # Hashing the partition id distributes even identical rows. Unlike a random salt, it is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *_hashable_columns(rows))
    row_salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salt_col = make_unique_column_name(rows, "_salt")
    salted_table = table.withColumn(salt_col, F.explode(all_salts)).hint("merge")
    return (
        rows.withColumn(salt_col, row_salt)
        .join(salted_table, [*keys, salt_col], how)
        .drop(salt_col)
    )


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        col
        for col, dtype in rows.dtypes
        if col.isidentifier() and "map<" not in dtype and "variant" not in dtype
    ]


def _heaviest(rows: DataFrame, key: Column) -> list[int]:
    """Return the hot keys. Any other key has at most HOT_KEY_ROWS rows, or less than 0.1% of all rows."""
    counts = (
        rows.groupBy(key.alias("key")).count().filter(F.col("count") > HOT_KEY_ROWS)
    )
    return [row["key"] for row in counts.orderBy(F.desc("count")).take(HOT_KEY_LIMIT)]
