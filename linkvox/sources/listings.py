"""Rank listings: text files of `(rank,page)` lines. Archives are partitioned by `run_date`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions.ranks import (
    is_rank_line,
    parse_ranked_page,
    parse_rank,
    format_rank_line,
)
from linkvox.sources.text_folders import read_text_folder
from linkvox.storage.files import escape_glob


def parse_listing_lines(
    lines: DataFrame, within: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Parse `page` and `rank` from each valid `line`. Deduplicate pages per run, keeping the highest rank."""
    line = F.col("line")
    valid_lines = lines.filter(is_rank_line(line))
    return valid_lines.groupBy(*within, parse_ranked_page(line).alias("page")).agg(
        F.max(parse_rank(line)).alias("rank")
    )


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(page, rank)` rows from the listing of a single run."""
    return parse_listing_lines(read_text_folder(spark, folder), within=())


def read_top_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(position, page, rank)` rows from a single-file top-N listing, using the line number as `position`."""
    files = spark.read.text(
        escape_glob(folder), wholetext=True, recursiveFileLookup=True
    )
    line = F.col("line")
    lines = files.select(
        F.posexplode(F.split("value", "\n")).alias("index", "line")
    ).filter(is_rank_line(line))
    return lines.select(
        F.col("index") + 1, parse_ranked_page(line), parse_rank(line)
    ).toDF("position", "page", "rank")


def read_listing_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `(run_date, page, rank)` rows from an archive's `run_date=...` partitions."""
    run_date = F.regexp_extract(
        "_metadata.file_path", r".*/run_date=([0-9-]+)/", 1
    ).try_cast("date")
    raw_lines = spark.read.text(escape_glob(folder), recursiveFileLookup=True)
    lines = raw_lines.select(run_date.alias("run_date"), F.col("value").alias("line"))
    return parse_listing_lines(lines).filter(F.col("run_date").isNotNull())


def write_listing_archive(lines: DataFrame, folder: str) -> None:
    """Write `(run_date, line)` rows unchanged to a new archive partitioned by `run_date`."""
    lines.select("run_date", "line").write.partitionBy("run_date").text(folder)


def write_listing(ranks: DataFrame, folder: str) -> None:
    """Write `(page, rank)` rows in parallel as an unordered listing of any size."""
    ranks.select(format_rank_line(F.col("rank"), F.col("page"))).write.text(folder)


def write_top_listing(
    top_ranks: DataFrame, folder: str, within: Sequence[str] = ()
) -> None:
    """Write a top-N listing sorted by `position`, as a single file or one file per `within` partition."""
    repartitioned = (
        top_ranks.repartition(*within) if within else top_ranks.repartition(1)
    )
    line = format_rank_line(F.col("rank"), F.col("page")).alias("line")
    lines = repartitioned.sortWithinPartitions(*within, "position").select(
        *within, line
    )
    lines.write.partitionBy(*within).text(folder)
