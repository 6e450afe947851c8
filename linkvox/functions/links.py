"""Column expressions for page names, link URLs and adjacency list text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump conventions: the separator that marks non-article pages, and the URL pattern of article links.
NAMESPACE_SEPARATOR = "~"
ARTICLE_LINK_PATTERN = r"^\..*/([^~]+)\.html$"

# Delimiter between the targets in an adjacency line.
TARGET_SEPARATOR = ", "

_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_QUOTED_HREF_PATTERN = r"""(?i)<a\s(?:[^>]*?\s)??href\s*=\s*("[^"]*"|'[^']*')"""


def substring_before_colon(line: Column) -> Column:
    """Return the text before the first colon, or null if there is no colon."""
    return F.when(line.contains(":"), F.substring_index(line, ":", 1))


def substring_after_colon(line: Column) -> Column:
    """Return the text after the first colon, or null if there is no colon."""
    return F.when(line.contains(":"), F.substr(line, F.instr(line, ":") + 1))


def is_article_name(page: Column) -> Column:
    """Check whether a page is an article. Talk, user and other special pages have a tilde in their name."""
    return page.isNotNull() & (page != "") & ~page.contains(NAMESPACE_SEPARATOR)


def escape_ampersands(html: Column) -> Column:
    """Escape every ampersand so that HTML entities neither break XML parsing nor get resolved."""
    return F.replace(html, F.lit("&"), F.lit("&amp;"))


def decode_link(href: Column) -> Column:
    """URL-decode once as UTF-8. URLs with an invalid percent escape are returned unchanged."""
    return F.when(href.rlike(_INVALID_ESCAPE_PATTERN), href).otherwise(
        F.try_url_decode(href)
    )


def extract_link_target(decoded_href: Column) -> Column:
    """Extract the target article from a decoded URL, or null if it is not an article link."""
    return F.nullif(F.regexp_extract(decoded_href, ARTICLE_LINK_PATTERN, 1), F.lit(""))


def extract_article_targets(hrefs: Column) -> Column:
    """Extract the target articles from an array of raw hrefs, preserving order and duplicates."""
    return F.array_remove(
        F.transform(
            hrefs,
            lambda href: F.regexp_extract(decode_link(href), ARTICLE_LINK_PATTERN, 1),
        ),
        "",
    )


def extract_quoted_hrefs(html: Column) -> Column:
    """Extract quoted anchor hrefs with a regex, for markup that cannot be parsed as XML."""
    quoted_hrefs = F.regexp_extract_all(html, F.lit(_QUOTED_HREF_PATTERN), 1)
    return F.transform(
        quoted_hrefs, lambda value: F.substr(value, F.lit(2), F.length(value) - 2)
    )


def format_adjacency_line(page: Column, links: Column) -> Column:
    """Format a line as `page:target, target`, or `page:` for a page without links."""
    return F.concat(page, F.lit(":"), F.array_join(links, TARGET_SEPARATOR))


def parse_adjacency_targets(line: Column) -> Column:
    """Parse the non-empty targets from an adjacency line, preserving order and duplicates."""
    return F.array_remove(F.split(substring_after_colon(line), TARGET_SEPARATOR), "")
