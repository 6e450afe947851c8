"""Parquet tables of neighborhood feature vectors."""

from pyspark.sql import DataFrame

from linkvox.storage.workspace import write_table

WRITE_OPTIONS = {
    # Writers buffer the current row group on the heap, where Spark's memory manager cannot track or spill it.
    "parquet.block.size": 16 << 20,
    # Vectors of nearby voxels overlap, but most repeated data falls outside Snappy's 64 KB window.
    "compression": "zstd",
}


def write_vectors(records: DataFrame, path: str, by_volume: bool = True) -> DataFrame:
    """Write records with `features` to a new table, partitioned by volume by default, and return its rows."""
    return write_table(records, path, "volume_id" if by_volume else None, WRITE_OPTIONS)
