"""Page dumps: folders of bz2 text files with one `name:xhtml` line per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.sources.text_folders import read_text_folder


def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `*.bz2` file directly in `folder` as `(dump_file, line)` rows.

    bz2 is splittable, so large files are read in parallel. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    lines = read_text_folder(spark, folder, ".bz2")
    return lines.select(
        F.col("file_name").alias("dump_file"), F.make_valid_utf8("line").alias("line")
    )


def write_page_dump(lines: DataFrame, folder: str) -> None:
    """Write the `line` column to a new dump folder. Nulls are written as empty lines."""
    lines.select("line").write.text(folder, compression="bzip2")
