"""Bit-packing of voxel tables for the shuffle: each long holds a short run of voxels along x.

Runs are aggregated with a bitwise OR, which Spark applies map-side first. For 8-bit data this shuffles
a seventh of the rows, and it deduplicates identical voxels regardless of how often they repeat.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.voxels import AXES, VOXEL_KEY

MISSING = -1


@dataclass(frozen=True)
class Packing:
    """Bit layout of a run. Each voxel has a bit field (lane) that holds its value plus 1, or 0 if it is missing."""

    max_value: int

    @property
    def bits(self) -> int:
        """Bits per lane."""
        return (self.max_value + 1).bit_length()

    @property
    def length(self) -> int:
        """Voxels per run."""
        return 63 // self.bits

    @property
    def lane_mask(self) -> int:
        return (1 << self.bits) - 1

    def pack(self, **tables: DataFrame) -> DataFrame:
        """Pack voxel tables into runs keyed by their first voxel, with one column named after each table.

        A negative coordinate or an out-of-range value fails the job, as it would corrupt adjacent lanes.
        """
        value = F.col("value")
        lane = F.col("x") % self.length
        is_valid = value.between(0, self.max_value) & (F.least(*AXES) >= 0)
        range_error = F.raise_error(
            f"voxels need coordinates from 0 and values from 0 to {self.max_value}"
        )
        encoded = F.when(is_valid, value.cast("long") + 1).otherwise(range_error)
        shifted = F.call_function("shiftleft", encoded, lane * self.bits)
        run_key = ["volume_id", (F.col("x") - lane).alias("x"), "y", "z"]

        def encode_table(name: str) -> DataFrame:
            runs = [
                (shifted if other == name else F.lit(0)).alias(other)
                for other in tables
            ]
            return tables[name].filter(value.isNotNull()).select(*run_key, *runs)

        encoded_voxels = reduce(DataFrame.union, map(encode_table, tables))
        return encoded_voxels.groupBy(VOXEL_KEY).agg(
            *(F.bit_or(name).alias(name) for name in tables)
        )

    def unpack(self, runs: DataFrame) -> DataFrame:
        """Return one row per voxel present in any packed table, with each table's value or null if it has none."""
        names = runs.drop(*VOXEL_KEY).columns
        lane = F.col("lane")
        bit_fields = [
            F.call_function("shiftright", name, lane * self.bits).bitwiseAND(
                self.lane_mask
            )
            for name in names
        ]
        values = [
            F.when(encoded > 0, encoded - 1).alias(name)
            for name, encoded in zip(names, bit_fields)
        ]
        voxels = runs.withColumn(
            "lane", F.explode(F.lit(list(range(self.length))))
        ).filter(sum(bit_fields) > 0)
        return voxels.select(
            "volume_id", (F.col("x") + lane).alias("x"), "y", "z", *values
        )

    def values(self, runs: np.ndarray) -> np.ndarray:
        """Decode an array of runs into values indexed by `[run, lane]`, with MISSING for empty lanes."""
        shifts = np.arange(self.length) * self.bits
        return ((runs[:, None] >> shifts) & self.lane_mask) - 1


BYTE_RUNS = Packing(max_value=255)
INTEGER_RUNS = Packing(max_value=2**31 - 2)
