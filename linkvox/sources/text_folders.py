"""Non-recursive reader for folders of text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.storage.files import is_folder, escape_glob, glob_names, qualify_path

# Metadata files that writers create alongside their output: commit markers and checksums.
_MARKER_PREFIXES = ("_SUCCESS", "_started_", "_committed_")
_CHECKSUM_SUFFIX = ".crc"


def read_text_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read `(file_name, line)` from files directly in `folder` whose names end with `suffix`, or from a single file.

    Spark's partition discovery would treat a subfolder such as `year=2005` as a partition and read nothing else.
    To avoid that, files are listed recursively and nested ones are pruned by path without being opened. Spark also
    silently skips names starting with `_` or `.`, so a data file with such a name raises `ValueError`.
    """
    names = (
        glob_names(spark, folder, "[_.]*")
        if is_folder(spark, folder)
        else folder.split("/")[-1:]
    )
    for name in names:
        is_metadata_file = name.startswith(_MARKER_PREFIXES) or name.endswith(
            _CHECKSUM_SUFFIX
        )
        if (
            name.startswith(("_", "."))
            and name.endswith(suffix)
            and not is_metadata_file
        ):
            raise ValueError(
                f"Spark cannot read files whose names begin with _ or a dot, such as {name} in {folder}"
            )
    raw_lines = spark.read.text(
        escape_glob(folder),
        recursiveFileLookup=True,
        pathGlobFilter=f"*{escape_glob(suffix)}",
    )
    name = F.col("_metadata.file_name")
    depth = _path_depth(F.col("_metadata.file_path"))
    is_input_file = (
        depth <= _path_depth(F.lit(qualify_path(spark, folder))) + 1
    ) & ~name.endswith(_CHECKSUM_SUFFIX)
    return raw_lines.filter(is_input_file).select(name, F.col("value").alias("line"))


def _path_depth(path: Column) -> Column:
    """Count the segments in a qualified path, excluding its scheme and authority."""
    return F.regexp_count(
        F.regexp_replace(path, r"\A[^/]*(//[^/]*)?", ""), F.lit("/[^/]")
    )
