"""Parse dump lines into pages and their links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.links import (
    substring_after_colon,
    extract_article_targets,
    substring_before_colon,
    decode_link,
    escape_ampersands,
    is_article_name,
    extract_link_target,
    extract_quoted_hrefs,
)
from linkvox.functions.markup import CONTENT_ID, extract_content_hrefs
from linkvox.operators.links.graph import page_degrees, to_link_list
from linkvox.storage.workspace import checkpoint


def split_page_records(lines: DataFrame) -> DataFrame:
    """Split `line` at its first colon into `page` and `html`. Both are null if there is no colon."""
    return lines.withColumns(
        {
            "page": substring_before_colon(F.col("line")),
            "html": substring_after_colon(F.col("line")),
        }
    )


def parse_pages(lines: DataFrame, container_id: str = CONTENT_ID) -> DataFrame:
    """Add `page`, `status` and `hrefs` to every dump line.

    `status` is `no_colon`, `bad_name`, `malformed` or `accepted`. `hrefs` holds the URLs in the
    content div of an accepted line and is null otherwise. Only articles are passed to the XML parser.
    """
    page = F.col("page")
    xml = F.when(is_article_name(page), escape_ampersands(F.col("html")))
    status = (
        F.when(page.isNull(), "no_colon")
        .when(~is_article_name(page), "bad_name")
        .when(F.col("hrefs").isNull(), "malformed")
        .otherwise("accepted")
    )
    parsed = split_page_records(lines).withColumn(
        "hrefs", extract_content_hrefs(xml, container_id)
    )
    return parsed.withColumn("status", status).drop("html")


def accepted_pages(lines: DataFrame, container_id: str = CONTENT_ID) -> DataFrame:
    """Return the rows of `parse_pages` that are well-formed articles. Any parse error rejects the whole page."""
    return (
        parse_pages(lines, container_id)
        .filter(F.col("status") == "accepted")
        .drop("status")
    )


def outlinks(keep_repeated_loop: bool = False) -> Column:
    """Return the distinct link targets of a `parse_pages` row, excluding self-links.

    With `keep_repeated_loop`, a self-link is kept if it occurs more than once on the page.
    """
    page = F.col("page")
    targets = extract_article_targets(F.col("hrefs"))
    filtered_targets = F.array_remove(targets, page)
    if keep_repeated_loop:
        self_link_count = F.size(F.filter(targets, lambda target: target == page))
        filtered_targets = F.when(self_link_count > 1, targets).otherwise(
            filtered_targets
        )
    return F.array_distinct(filtered_targets)


def page_outlinks(lines: DataFrame, keep_repeated_loop: bool = False) -> DataFrame:
    """Return `(page, links)` for every accepted line. Lines with the same page name are not merged."""
    return accepted_pages(lines).select(
        "page", outlinks(keep_repeated_loop).alias("links")
    )


def extract_content_anchors(lines: DataFrame) -> DataFrame:
    """Return one row per content anchor of an accepted line: `position`, `page`, `href`, `decoded` and `target`."""
    extra_columns = [name for name in lines.columns if name != "line"]
    anchors = accepted_pages(lines).select(
        *extra_columns, "page", F.posexplode("hrefs").alias("index", "href")
    )
    decoded = decode_link(F.col("href")).alias("decoded")
    numbered = anchors.select(
        *extra_columns, (F.col("index") + 1).alias("position"), "page", "href", decoded
    )
    return numbered.withColumn("target", extract_link_target(F.col("decoded")))


def audit_lines(lines: DataFrame) -> DataFrame:
    """Add `page` and `status` to every line, and count the `anchors` and `targets` of accepted lines."""
    counts = {"anchors": F.array_size("hrefs"), "targets": F.array_size(outlinks())}
    return parse_pages(lines).withColumns(counts).drop("hrefs")


def find_dangling_pages(lines: DataFrame) -> DataFrame:
    """Return `(page, reason, in_degree)` for the nodes of a dump's graph that have no outlinks.

    `reason` is `no_links` for an accepted page, `malformed` for a page whose records all have invalid
    XML, and `absent` for a target that is missing from the dump.
    """
    parsed = checkpoint(
        parse_pages(lines).select("page", "status", outlinks().alias("links"))
    )
    is_accepted = F.col("status") == "accepted"
    dangling = page_degrees(to_link_list(parsed.filter(is_accepted))).filter(
        F.col("out_degree") == 0
    )
    page_status = parsed.groupBy("page").agg(F.bool_or(is_accepted).alias("accepted"))
    reason = (
        F.when(F.col("accepted"), "no_links")
        .when(~F.col("accepted"), "malformed")
        .otherwise("absent")
    )
    return dangling.join(page_status, "page", "left").select(
        "page", reason.alias("reason"), "in_degree"
    )


def extract_site_links(pages: DataFrame) -> DataFrame:
    """Return `(page_id, target, anchors)` for the site-relative links in `html`, which may be malformed."""
    hrefs = pages.select(
        "page_id", F.explode(extract_quoted_hrefs(F.col("html"))).alias("href")
    )
    url = F.col("address")
    site_links = hrefs.withColumn("address", decode_link(F.col("href"))).filter(
        url.startswith("/") & (url != "/")
    )
    return site_links.groupBy("page_id", F.substr(url, F.lit(2)).alias("target")).agg(
        F.count("*").alias("anchors")
    )
