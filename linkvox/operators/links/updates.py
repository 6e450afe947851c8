"""Parse page edits and apply them to the pages of a dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.links import is_article_name
from linkvox.operators.links.graph import to_link_list
from linkvox.operators.links.pages import outlinks, page_outlinks, parse_pages
from linkvox.operators.ordering import latest_per_key
from linkvox.operators.skew import lookup

# The state of a page as of one edit. Dump pages have a null edit time, so any edit takes precedence over them.
PAGE_VERSION_SCHEMA = "page string, edited_at timestamp, update_id long, deleted boolean, links array<string>"


def parse_updates(updates: DataFrame) -> DataFrame:
    """Replace each update's `line` with its `page`, sorted `links` and a `usable` flag.

    A usable update has an edit time and an article name, and is either a deletion or well-formed.
    """
    is_deleted = F.col("deleted")
    is_valid_page = is_article_name(F.col("page")) & (
        is_deleted | F.col("hrefs").isNotNull()
    )
    derived_cols = {
        "usable": F.col("edited_at").isNotNull() & is_valid_page,
        "links": F.when(is_deleted, F.array()).otherwise(F.sort_array(outlinks())),
    }
    return (
        parse_pages(updates).withColumns(derived_cols).drop("line", "hrefs", "status")
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert each usable update to a page version."""
    return (
        parse_updates(updates)
        .filter("usable")
        .select("page", "edited_at", "update_id", "deleted", "links")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each page by edit time, breaking ties by the highest update id."""
    return latest_per_key(versions, ["page"], ["edited_at", "update_id"])


def get_latest_edits(updates: DataFrame) -> DataFrame:
    """Return the latest version of each page that has a usable update."""
    return latest_versions(updates_to_versions(updates))


def dump_to_versions(lines: DataFrame) -> DataFrame:
    """Convert a dump's valid pages to page versions, merging the links of lines with the same page name."""
    links = to_link_list(page_outlinks(lines)).distinct()
    return links.groupBy(F.col("src").alias("page")).agg(
        F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit(False).alias("deleted"),
        F.sort_array(F.collect_list("dst")).alias("links"),
    )


def apply_edits(link_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_edits`: an edit replaces a page's links and a deletion removes them."""
    unchanged = lookup(
        link_list, edits.select(F.col("page").alias("src")), "src", "left_anti"
    )
    return unchanged.unionByName(to_link_list(edits.filter(~F.col("deleted"))))


def changed_links(link_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Return `(src, dst, change, update_id)` for each link added or removed by the output of `get_latest_edits`."""
    src = F.col("page").alias("src")
    is_new = F.col("is_new")
    old_links = lookup(
        link_list.dropna().distinct(), edits.select(src, "update_id"), "src"
    )
    new_links = edits.select(src, F.explode("links").alias("dst"), "update_id")
    all_links = old_links.withColumn("is_new", F.lit(False)).unionByName(
        new_links.withColumn("is_new", F.lit(True))
    )
    change = F.when(F.bool_and(is_new), "added").when(F.bool_and(~is_new), "removed")
    diff = all_links.groupBy("src", "dst", "update_id").agg(change.alias("change"))
    return diff.filter(F.col("change").isNotNull()).select(
        "src", "dst", "change", "update_id"
    )
