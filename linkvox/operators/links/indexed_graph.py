"""A link graph with numeric node ids, the representation used by iterative jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkvox.operators.links.fanout import Fanout, graph_session, reverse_links
from linkvox.operators.links.graph import all_nodes
from linkvox.operators.skew import distinct_by
from linkvox.session import bind_to_session
from linkvox.storage.workspace import checkpoint_measuring, store_measuring

ID_BITS = 63
CLASHES_PER_PASS = 100_000


@dataclass(frozen=True)
class IndexedGraph:
    """A graph of `nodes(id, page, out_degree)` and distinct `links(src, dst)`, both materialized in shared storage.

    Ids are non-negative. In a graph with parallel links, `links` also holds their count as `weight`.
    `nodes` is hash-partitioned by id to match the partitioning of `session`, the iteration session.
    """

    nodes: DataFrame
    links: DataFrame
    session: SparkSession
    node_count: int
    link_count: int
    max_out_degree: int

    def forward(self) -> Fanout:
        """Build a `Fanout` that sends values from each page to its targets."""
        return Fanout(self.session, self.links, self.max_out_degree)

    def backward(self) -> Fanout:
        """Build a `Fanout` that sends values from each page to the pages that link to it."""
        return Fanout(self.session, reverse_links(self.links), self.node_count)

    def in_degrees(self) -> DataFrame:
        """Return `nodes` with `in_degree`, the number of pages that link to each node."""
        counts = self.links.groupBy(F.col("dst").alias("id")).agg(
            F.count("*").alias("in_degree")
        )
        return self.nodes.join(counts, "id", "left").fillna(0, "in_degree")

    def named(self, values: DataFrame) -> DataFrame:
        """Left join `values` onto the `id` and `page` of every node. Unmatched nodes get nulls."""
        return self.nodes.select("id", "page").join(values.hint("merge"), "id", "left")


def index_graph(link_list: DataFrame, parallel_links: bool = False) -> IndexedGraph:
    """Build an indexed graph from a link list. The input is read repeatedly, so it should be materialized.

    Self-links and duplicates are dropped unless `parallel_links` is set, in which case every link is counted.

    Ids are hashes of page names, so links are mapped to ids without a join or shuffling a name for every
    link. Hash collisions are detected, and the colliding names rehashed with a new seed until all ids are unique.
    """
    collisions: list[list[str]] = []
    while True:
        names, links, rows = _store_by_id(link_list, collisions, parallel_links)
        graph, colliding_pages = _assemble_graph(names, links, rows)
        if not colliding_pages:
            return graph
        collisions.append(colliding_pages)


def save_graph(graph: IndexedGraph, folder: str) -> None:
    """Write a graph to Parquet so that `load_graph` can restore it with the same ids."""
    graph.nodes.select("id", "page").write.parquet(f"{folder}/names")
    graph.links.write.parquet(f"{folder}/links")


def load_graph(spark: SparkSession, folder: str) -> IndexedGraph:
    """Read a graph written by `save_graph`."""
    names = spark.read.parquet(f"{folder}/names")
    links = spark.read.parquet(f"{folder}/links")
    return _assemble_graph(names, links, names.select().union(links.select()).count())[
        0
    ]


def _node_id(page: Column, collisions: list[list[str]]) -> Column:
    seed = F.lit(0)
    for attempt, pages in enumerate(collisions, start=1):
        seed = F.when(page.isin(pages), attempt).otherwise(seed)
    return F.shiftrightunsigned(F.xxhash64(seed, page), 64 - ID_BITS)


def _store_by_id(
    link_list: DataFrame, collisions: list[list[str]], parallel_links: bool
) -> tuple[DataFrame, DataFrame, int]:
    """Write `names(id, page)` and the links between ids in a single job. Return both and their total row count."""
    src = F.col("src")
    dst = F.col("dst")
    page = F.col("page")
    endpoint_ids = [
        _node_id(src, collisions).alias("src"),
        _node_id(dst, collisions).alias("dst"),
    ]
    if parallel_links:
        links = (
            link_list.dropna(subset=["src", "dst"])
            .groupBy(*endpoint_ids)
            .agg(F.count("*").alias("weight"))
        )
    else:
        links = distinct_by(link_list.filter(src != dst).select(*endpoint_ids), "src")
    names = all_nodes(link_list).select(_node_id(page, collisions).alias("id"), page)

    stored, metrics = store_measuring(
        names.unionByName(links, allowMissingColumns=True), rows=F.count("*")
    )
    return (
        stored.filter(F.col("id").isNotNull()).select(names.columns),
        stored.filter(src.isNotNull()).select(links.columns),
        metrics["rows"],
    )


def _assemble_graph(
    names: DataFrame, links: DataFrame, rows: int
) -> tuple[IndexedGraph, list[str]]:
    """Build a graph from stored names and links. Also return names whose id collides with an earlier-sorting name."""
    spark = names.sparkSession
    session = graph_session(spark, rows)
    degree = F.sum("weight") if "weight" in links.columns else F.count("*")
    degrees = links.groupBy(F.col("src").alias("id")).agg(degree.alias("out_degree"))
    is_collision = F.row_number().over(Window.partitionBy("id").orderBy("page")) > 1
    nodes, metrics = checkpoint_measuring(
        bind_to_session(session, names)
        .withColumn("clash", is_collision)
        .join(degrees, "id", "left")
        .fillna(0, "out_degree"),
        nodes=F.count("*"),
        max_out_degree=F.coalesce(F.max("out_degree"), F.lit(0)),
        any_clash=F.max("clash"),
    )
    colliding_rows = (
        nodes.filter("clash").take(CLASHES_PER_PASS) if metrics["any_clash"] else []
    )
    graph = IndexedGraph(
        nodes=bind_to_session(spark, nodes.drop("clash")),
        links=links,
        session=session,
        node_count=metrics["nodes"],
        link_count=rows - metrics["nodes"],
        max_out_degree=metrics["max_out_degree"],
    )
    return graph, [row["page"] for row in colliding_rows]
