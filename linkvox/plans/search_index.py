"""Job that builds and writes a search index from a page dump."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.operators.links.graph import to_link_list
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.pagerank import pagerank
from linkvox.operators.links.search import extract_page_contents, build_ranked_postings
from linkvox.storage.workspace import store, write_table


def build_index(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write the inverted index table `index(word, page, position, rank)` from dump lines, dropping invalid lines.

    Files are sorted by word and position so that a search reads only the row groups containing its query terms.
    """
    contents = store(extract_page_contents(lines))
    postings = build_ranked_postings(
        contents, pagerank(index_graph(to_link_list(contents)))
    )
    return write_table(
        postings.sortWithinPartitions("word", "position"), f"{output_folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `build_index` wrote to `folder`."""
    return spark.read.parquet(f"{folder}/index")
