"""Keyword search over a wiki, with results ordered by PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.links import escape_ampersands, is_article_name
from linkvox.functions.markup import extract_content_hrefs_and_text
from linkvox.functions.ranks import ranking_sort_order, round_rank
from linkvox.functions.words import extract_distinct_words
from linkvox.operators.links.pagerank import TOP_COUNT, top_pages
from linkvox.operators.links.pages import outlinks, split_page_records
from linkvox.operators.ordering import with_position
from linkvox.operators.skew import lookup


def extract_page_contents(lines: DataFrame) -> DataFrame:
    """Return `(page, links, words)` for each dump line that is a well-formed article, parsing each line once."""
    articles = split_page_records(lines.select("line")).filter(
        is_article_name(F.col("page"))
    )
    parsed = articles.select(
        "page",
        extract_content_hrefs_and_text(escape_ampersands(F.col("html"))).alias(
            "content"
        ),
    )
    valid_pages = parsed.select("page", "content.*").filter(F.col("hrefs").isNotNull())
    return valid_pages.select(
        "page",
        outlinks().alias("links"),
        extract_distinct_words(F.col("text")).alias("words"),
    )


def build_ranked_postings(contents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build the inverted index `(word, page, position, rank)`, numbering each word's pages by descending rank.

    Words from multiple rows of the same page are merged. Ranks are joined once per page, before its words are
    exploded. A word may appear on every page, so positions come from a range sort, which distributes its postings
    over as many tasks as needed.
    """
    ranked = lookup(
        contents.select("page", "words"), ranks.select("page", "rank"), "page"
    )
    rounded_rank = round_rank(F.col("rank")).alias("standing")
    postings = ranked.select("*", rounded_rank).select(
        F.explode("words").alias("word"), "page", "rank", "standing"
    )
    numbered = with_position(
        postings.distinct(), ranking_sort_order("standing"), within=["word"]
    )
    return numbered.select("word", "page", "position", "rank")


def find_pages(index: DataFrame, query: str, count: int = TOP_COUNT) -> DataFrame:
    """Return `(position, page, rank)` for the top pages that contain every word of `query`.

    A query with no words returns no rows. The word filter is pushed down to the scan of `index` (see
    `build_ranked_postings`), as is the `count` limit for single-word queries.
    """
    (words,) = (
        index.sparkSession.range(1, numPartitions=1)
        .select(extract_distinct_words(F.lit(query)))
        .first()
    )
    postings = index.filter(F.col("word").isin(words))
    if len(words) == 1:
        postings = postings.filter(F.col("position") <= count)
    return top_pages(
        postings.groupBy("page", "rank").count().filter(F.col("count") == len(words)),
        count,
    )
