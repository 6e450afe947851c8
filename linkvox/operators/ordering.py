"""Latest-per-key, top-N, row numbering and running totals that never shuffle a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkvox.operators.skew import lookup
from linkvox.session import bind_to_session, clone_session
from linkvox.storage.workspace import checkpoint, store

Order = Sequence[Column | str]

# Up to this limit, Spark automatically applies a window group limit before the shuffle.
SHORT_LIST_ROWS = 1_000
# Spark pads output file numbers to five digits, so only this many files sort correctly by name.
MAX_SLICES = 100_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `precedence` values. Nulls sort lowest."""
    other_cols = [name for name in rows.columns if name not in (*keys, *precedence)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(rows.columns)


def top_rows(
    rows: DataFrame, order: Order, count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows in `order`, overall or per group, with a 1-based `position`.

    Each partition is limited to `count` rows per group before the shuffle. The remaining rows are merged in
    one task for a small `count`, and by a range sort for a large one.
    """
    if count > SHORT_LIST_ROWS:
        ranked = with_position(
            _top_rows_per_partition(rows, order, count, within), order, within
        )
        ranked = ranked.filter(F.col("position") <= count)
        return ranked.select(
            *rows.drop("position").columns, F.col("position").cast("int")
        )
    if not within:
        rows = rows.orderBy(*order).limit(count)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def _top_rows_per_partition(
    rows: DataFrame, order: Order, count: int, within: Sequence[str]
) -> DataFrame:
    limit = min(count, 2**31 - 1)
    session = clone_session(
        rows.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(limit)}
    )
    row_number = F.row_number().over(
        Window.partitionBy("_task", *within).orderBy(*order)
    )
    ranked = (
        bind_to_session(session, rows)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_place", row_number)
    )
    return bind_to_session(
        rows.sparkSession,
        store(ranked.filter(F.col("_place") <= limit).drop("_task", "_place")),
    )


def sort_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally and checkpoint the result so that its range partitions (slices) stay fixed.

    Adds `_slice`, the partition id, and `_slot`, a consecutive id within the partition. The input is also
    materialized, because a sort reads it twice: once to sample the range boundaries and once to shuffle the rows.
    """
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_SLICES:
        ordered = (
            store(rows)
            .repartitionByRange(MAX_SLICES, *order)
            .sortWithinPartitions(*order)
        )
    else:
        ordered = store(rows).orderBy(*order)
    slice_cols = {
        "_slice": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return checkpoint(ordered.withColumns(slice_cols))


def _preceding_slices_window(within: Sequence[str]):
    """Return a window over the aggregates of preceding slices. Each group has at most one row per slice."""
    return (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_sliced_rows(
    sliced: DataFrame, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Convert `_slice` and `_slot` from `sort_into_slices` to 1-based positions.

    `within` must be a prefix of the sort order.
    """
    slice_stats = sliced.groupBy("_slice", *within).agg(
        F.count("*").alias("rows"), F.min("_slot").alias("first")
    )
    preceding_count = F.coalesce(
        F.sum("rows").over(_preceding_slices_window(within)), F.lit(0)
    )
    offsets = slice_stats.select(
        "_slice", *within, (preceding_count + 1 - F.col("first")).alias("_shift")
    )
    joined = lookup(sliced, offsets, ["_slice", *within])
    return joined.withColumn(name, F.col("_slot") + F.col("_shift")).drop(
        "_slice", "_slot", "_shift"
    )


def with_position(
    rows: DataFrame, order: Order, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number in `order`, overall or per group. Scales to groups of any size."""
    return number_sliced_rows(sort_into_slices(rows, [*within, *order]), within, name)


def with_running_share(
    sliced: DataFrame, value: str, within: Sequence[str], name: str
) -> DataFrame:
    """Add the running sum of `value`, as a fraction of its group total, to the output of `sort_into_slices`.

    Values must be non-negative. Slice totals are taken from the final running sums, so the fraction never
    decreases and ends at exactly 1 despite rounding. A total of 0 yields null.
    """
    keys = ["_slice", *within]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = checkpoint(
        sliced.withColumn("_running", F.sum(value).over(running_window))
    )
    offsets = (
        running_sums.groupBy(*keys)
        .agg(F.max("_running").alias("own"))
        .withColumn(
            "_before",
            F.coalesce(F.sum("own").over(_preceding_slices_window(within)), F.lit(0.0)),
        )
        .withColumn(
            "_total",
            F.max(F.col("_before") + F.col("own")).over(Window.partitionBy(*within)),
        )
        .drop("own")
    )
    share = F.try_divide(F.col("_before") + F.col("_running"), F.col("_total"))
    return (
        lookup(running_sums, offsets, keys)
        .withColumn(name, share)
        .drop("_running", "_before", "_total")
    )
