"""Training text format: one `label,v0,v1,...` line per record, without coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions.vectors import format_training_line
from linkvox.operators.ordering import Order, number_sliced_rows, sort_into_slices
from linkvox.storage.files import escape_glob


def write_training_text(
    records: DataFrame, folder: str, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Write records sorted by `order_by`, optionally partitioned by the `within` columns.

    Each sorted range is written by a separate task, and file names within a folder follow the sort order.
    Returns the records with their formatted `line` and their `position` in the folder.
    """
    line = format_training_line(F.col("label"), F.col("features"))
    sorted_records = sort_into_slices(records, [*within, *order_by]).withColumn(
        "line", line
    )
    sorted_records.sortWithinPartitions(*within, "_slot").select(
        *within, "line"
    ).write.partitionBy(*within).text(folder)
    return number_sliced_rows(sorted_records, within)


def read_training_text(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `(label, features)` rows from the text files under `folder`."""
    lines = spark.read.text(escape_glob(folder), recursiveFileLookup=True)
    fields = lines.select(F.split("value", ",", 2).alias("fields"))
    return fields.select(
        F.col("fields")[0].cast("int").alias("label"),
        F.split(F.col("fields")[1], ",").cast("array<smallint>").alias("features"),
    )
