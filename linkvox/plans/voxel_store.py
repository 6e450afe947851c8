"""A persistent voxel table, updated incrementally from voxel text."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.sources.tables import SCHEMAS
from linkvox.sources.voxel_text import (
    READING_SCHEMA,
    current_readings,
    find_invalid_lines,
    parse_readings,
)
from linkvox.storage.commits import CommitLog
from linkvox.storage.merged_table import MergedTable

_INVALID_LINE_SCHEMA = f"{SCHEMAS['voxel_lines']}, reason string"


class VoxelStore:
    """Stores the latest value of each voxel and quarantines each distinct invalid row with its rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        self._voxels = MergedTable(
            CommitLog(spark, f"{folder}/voxels"), READING_SCHEMA, current_readings
        )
        self._quarantine = MergedTable(
            CommitLog(spark, f"{folder}/quarantine"),
            _INVALID_LINE_SCHEMA,
            DataFrame.distinct,
        )

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert a batch of `(volume_id, kind, sent_at, line)` rows, which may be late, duplicated or out of order."""
        self._voxels.merge(parse_readings(lines))
        self._quarantine.merge(find_invalid_lines(lines))

    def voxels(self) -> DataFrame:
        """Return `(volume_id, kind, x, y, z, value)` with all corrections applied."""
        return self._voxels.read().drop("sent_at")

    def quarantine(self) -> DataFrame:
        """Return the invalid rows with their rejection `reason`."""
        return self._quarantine.read()
