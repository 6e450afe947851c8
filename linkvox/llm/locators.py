"""Fetch individual texts from Parquet files by file path and row index, using only built-in Spark functions."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.llm.documents import text_or_empty
from linkvox.storage.files import create_folder, escape_glob
from linkvox.storage.workspace import store, new_work_folder

LOCATOR = ["file", "row"]
# A Spark bitmap is 4 KiB. Each row range (`stretch`) needs two, so a group's broadcast is at most 32 MiB.
STRETCH_ROWS = 1 << 15
STRETCHES_PER_GROUP = 4096

_STRETCH = ["file", "stretch"]


def locator_columns(scan: DataFrame) -> list[Column]:
    """Return the `file` and `row` columns that identify the source of each row in a Parquet scan."""
    metadata = scan.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def fetch_texts(locators: DataFrame) -> DataFrame:
    """Return `(file, row, is_marked, text)` once per locator in `locators(file, row, is_marked)`.

    Locators are encoded as bitmaps over each file's rows and broadcast to the scan, one bounded group of files
    at a time. Each file is therefore read once and no text is shuffled, however many rows are requested.
    Null texts are returned as empty strings.
    """
    spark = locators.sparkSession
    folder = new_work_folder(locators.sparkSession, "texts")
    range_id = F.floor(F.col("row") / STRETCH_ROWS).alias("stretch")
    bit = F.col("row") % STRETCH_ROWS
    bitmaps = locators.groupBy("file", range_id).agg(
        F.bitmap_construct_agg(bit).alias("wanted"),
        F.bitmap_construct_agg(F.when(F.col("is_marked"), bit)).alias("marked"),
    )
    create_folder(spark, folder)
    for files, group_bitmaps in _iter_file_groups(store(bitmaps)):
        paths = [escape_glob(unquote(file)) for file in files]
        scan = (
            spark.read.schema("text string")
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        rows = (
            scan.select("text", *locator_columns(scan))
            .select("*", range_id)
            .join(F.broadcast(group_bitmaps), _STRETCH)
        )
        output_columns = [
            *LOCATOR,
            _is_bit_set("marked", bit).alias("is_marked"),
            text_or_empty().alias("text"),
        ]
        rows.filter(_is_bit_set("wanted", bit)).select(output_columns).write.parquet(
            folder, mode="append"
        )
    return spark.read.schema(
        "file string, row long, is_marked boolean, text string"
    ).parquet(folder)


def _iter_file_groups(bitmaps: DataFrame) -> Iterator[tuple[set[str], DataFrame]]:
    """Yield groups of consecutive files with their bitmaps. A file is split only if it alone exceeds the group limit."""
    remaining = bitmaps
    while (
        page := remaining.select(_STRETCH)
        .orderBy(_STRETCH)
        .take(STRETCHES_PER_GROUP + 1)
    ):
        if len(page) <= STRETCHES_PER_GROUP:
            yield {row.file for row in page}, remaining
            return
        group = [row for row in page if row.file != page[-1].file] or page[:-1]
        last_file, last_range_id = group[-1]
        in_group = (F.col("file") < last_file) | (F.col("file") == last_file) & (
            F.col("stretch") <= last_range_id
        )
        yield {row.file for row in group}, remaining.filter(in_group)
        remaining = bitmaps.filter(~in_group)


def _is_bit_set(bitmap_col: str, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, (bit % 8).cast("int")) == 1
