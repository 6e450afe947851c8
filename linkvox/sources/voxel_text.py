"""Voxel text format: one `x,y,z:value` line per voxel, sent with its volume ID, kind and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.voxels import AXES, VOLUME_KINDS, VOXEL_KEY
from linkvox.operators.ordering import latest_per_key

READING_SCHEMA = "volume_id long, kind string, x int, y int, z int, sent_at timestamp, value smallint"
_PRECEDENCE = ("sent_at", "value")

MAX_VALUE = 255
_VOXEL_LINE_PATTERN = r"\A[0-9]{1,9},[0-9]{1,9},[0-9]{1,9}:[0-9]{1,9}\z"


def _with_invalid_reason(lines: DataFrame) -> DataFrame:
    """Add a `reason` column with the validation error, or null for valid rows."""
    line = F.col("line")
    reason = (
        F.when(
            F.col("kind").isNull() | ~F.col("kind").isin(*VOLUME_KINDS), "unknown_kind"
        )
        .when(line.isNull() | (line == ""), "no_line")
        .when(~line.rlike(_VOXEL_LINE_PATTERN), "malformed")
        .when(
            F.substring_index(line, ":", -1).try_cast("int") > MAX_VALUE,
            "value_out_of_range",
        )
    )
    return lines.withColumn("reason", reason)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows rejected by `parse_readings`, with the rejection `reason`."""
    return _with_invalid_reason(lines).filter(F.col("reason").isNotNull())


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse the valid rows of `lines(volume_id, kind, sent_at, line)` into typed readings."""
    fields = F.split(F.replace("line", F.lit(":"), F.lit(",")), ",")
    valid_lines = (
        _with_invalid_reason(lines)
        .filter(F.col("reason").isNull())
        .withColumn("fields", fields)
    )
    coordinates = [
        F.get("fields", index).try_cast("int").alias(axis)
        for index, axis in enumerate(AXES)
    ]
    value = F.get("fields", len(AXES)).try_cast("smallint").alias("value")
    return valid_lines.select("volume_id", "kind", *coordinates, "sent_at", value)


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading by `sent_at` per volume, kind and voxel, breaking ties by highest value."""
    return latest_per_key(readings, [*VOXEL_KEY, "kind"], _PRECEDENCE)


def pivot_by_kind(readings: DataFrame) -> DataFrame:
    """Return each reading's voxel key with `(sent_at, value)` in `image` or `dist` by kind, and null in the other."""
    reading = F.struct(*_PRECEDENCE)
    return readings.select(
        *VOXEL_KEY,
        *(F.when(F.col("kind") == kind, reading).alias(kind) for kind in VOLUME_KINDS)
    )


def current_pairs(pairs: DataFrame) -> DataFrame:
    """Return the latest `image` and `dist` readings per voxel, with null for a kind not yet received."""
    return pairs.groupBy(VOXEL_KEY).agg(
        *(F.max(kind).alias(kind) for kind in VOLUME_KINDS)
    )
