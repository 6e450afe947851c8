"""Derive nodes, links and degrees from a link list keyed by page name."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkvox.session import bind_to_session, build_iteration_session
from linkvox.storage.workspace import checkpoint

ROWS_PER_TASK = 500_000


def to_link_list(adjacency: DataFrame) -> DataFrame:
    """Flatten `(page, links)` into a link list. A page without links keeps one row with a null `dst`."""
    return adjacency.select(
        F.col("page").alias("src"), F.explode_outer("links").alias("dst")
    )


def drop_self_links(link_list: DataFrame) -> DataFrame:
    """Remove self-links while preserving all pages. Only `dst` can be null in the result."""
    src, dst = F.col("src"), F.col("dst")
    cleaned = link_list.select(
        F.coalesce(src, dst).alias("src"), F.when(src != dst, dst).alias("dst")
    )
    return cleaned.filter(src.isNotNull())


def clean_link_list(link_list: DataFrame) -> DataFrame:
    """Remove self-links and duplicate rows while preserving all pages."""
    return drop_self_links(link_list).distinct()


def distinct_links(link_list: DataFrame) -> DataFrame:
    """Return the distinct links between different pages."""
    return (
        link_list.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )


def all_nodes(link_list: DataFrame) -> DataFrame:
    """Return every distinct `page` in a link list, including pages that appear only as targets."""
    return (
        link_list.select(F.explode(F.array("src", "dst")).alias("page"))
        .dropna()
        .distinct()
    )


def page_degrees(link_list: DataFrame) -> DataFrame:
    """Return `(page, out_degree, in_degree)` for every node, counting distinct links to and from other pages."""
    endpoints = clean_link_list(link_list).select(
        F.col("dst").isNotNull().alias("is_link"),
        F.posexplode(F.array("src", "dst")).alias("end", "page"),
    )
    return (
        endpoints.filter(F.col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.count_if(F.col("is_link") & (F.col("end") == 0)).alias("out_degree"),
            F.count_if(F.col("end") == 1).alias("in_degree"),
        )
    )


def adjacency_lists(link_list: DataFrame) -> DataFrame:
    """Return `(page, links, out_degree)` for every node, with its distinct targets in code point order.

    This is an export format, since each list must fit in one row. Links are deduplicated before aggregation,
    so a group is never larger than its output row. Page names take far more space in memory than on disk, so
    the rows are counted first and split into partitions of bounded size before deduplication. The same applies
    to the target names. The result is checkpointed so that downstream plans cannot coalesce those partitions.
    """
    spark = link_list.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(link_list.count() / ROWS_PER_TASK),
    )
    links = drop_self_links(
        bind_to_session(build_iteration_session(spark, tasks), link_list)
    ).repartition("src", "dst")
    targets = links.select(F.coalesce("dst", "src").alias("page")).distinct()
    rows = (
        links.distinct()
        .toDF("page", "target")
        .unionByName(targets, allowMissingColumns=True)
        .repartition("page")
    )
    adjacency = rows.groupBy("page").agg(
        F.sort_array(F.collect_list("target")).alias("links"),
        F.count("target").alias("out_degree"),
    )
    return bind_to_session(spark, checkpoint(adjacency))


def summarize_graph(link_list: DataFrame) -> DataFrame:
    """Return one row of size and data quality metrics for a raw link list and its graph."""
    src, dst = F.col("src"), F.col("dst")
    no_outlinks = F.col("out_degree") == 0
    no_inlinks = F.col("in_degree") == 0
    row_stats = link_list.agg(
        F.count("*").alias("input_rows"),
        F.count_if(src.isNull() | dst.isNull()).alias("null_rows"),
        F.count_if(src == dst).alias("self_rows"),
    )
    node_stats = page_degrees(link_list).agg(
        F.count("*").alias("nodes"),
        F.sum("out_degree").alias("links"),
        F.count_if(no_outlinks).alias("dangling"),
        F.count_if(no_inlinks).alias("orphans"),
        F.count_if(no_outlinks & no_inlinks).alias("isolated"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )
    pair_stats = (
        link_list.filter(src != dst)
        .groupBy(F.least(src, dst), F.greatest(src, dst))
        .agg((F.bool_or(src < dst) & F.bool_or(src > dst)).alias("mutual"))
        .agg(F.count_if("mutual").alias("mutual_pairs"))
    )
    stats = row_stats.unionByName(node_stats, allowMissingColumns=True).unionByName(
        pair_stats, allowMissingColumns=True
    )
    ordered_columns = sorted(stats.columns, key=lambda name: name.startswith("max_"))
    return stats.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ordered_columns)
    )


def degree_histogram(link_list: DataFrame) -> DataFrame:
    """Return `(direction, degree, pages, pages_at_least)` for every observed in-degree and out-degree."""
    degrees = page_degrees(link_list).select(
        F.col("in_degree").alias("in"), F.col("out_degree").alias("out")
    )
    unpivoted = degrees.unpivot([], ["in", "out"], "direction", "degree")
    histogram = unpivoted.groupBy("direction", "degree").agg(
        F.count("*").alias("pages")
    )
    # Window partitions stay small: n links allow only about sqrt(2n) distinct degrees.
    cumulative_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn(
        "pages_at_least", F.sum("pages").over(cumulative_window)
    )
