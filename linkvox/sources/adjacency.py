"""Adjacency list text format: one `page:target, target` line per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions.links import (
    format_adjacency_line,
    parse_adjacency_targets,
    substring_before_colon,
)
from linkvox.sources.text_folders import read_text_folder


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into `page` and `links`, skipping lines without a colon or a page name."""
    line = F.col("line")
    parsed = lines.withColumns(
        {"page": substring_before_colon(line), "links": parse_adjacency_targets(line)}
    )
    return parsed.filter(F.col("page") != "").drop("line")


def format_adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """Replace `links` with the page's formatted adjacency `line`."""
    return adjacency.withColumn(
        "line", format_adjacency_line(F.col("page"), F.col("links"))
    ).drop("links")


def read_adjacency_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(page, links)` from each valid line of the text files directly in `folder`."""
    return parse_adjacency_lines(read_text_folder(spark, folder).select("line"))


def write_adjacency_files(lines: DataFrame, folder: str) -> None:
    """Write the `line` column to a new folder of text files."""
    lines.select("line").write.text(folder)
