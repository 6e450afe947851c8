"""Test that graph jobs are correct across multiple blocks and keep shuffle, storage and memory usage bounded."""

import random
import time
import tracemalloc
from itertools import combinations, groupby, pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from linkvox.functions.packing import compress_array, decompress_array
from linkvox.operators import components
from linkvox.operators.links import (
    blocks,
    cocitation,
    connectivity,
    contraction,
    estimates,
    pair_counts,
    rank_reports,
    rank_variants,
    triangles,
)
from linkvox.operators.links.fanout import Fanout
from linkvox.operators.links.graph import adjacency_lists
from linkvox.operators.links.hits import compute_hits_scores
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.matrix import LinkMatrix
from linkvox.operators.links.pagerank import pagerank
from linkvox.plans.ranking import export_adjacency
from linkvox.plans.resumable_ranking import run_ranking
from linkvox.queries.link_steps import link_contributions
from linkvox.storage import workspace
from tests.support import plain_links
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_part_files,
)
from tests.support.plain_links import Graph

RNG = random.Random(7)
SAMPLE_EDGES = [
    (f"p{RNG.randrange(100)}", f"p{RNG.randrange(120)}") for _ in range(400)
] + [("alone", None)]
SAMPLE_EDGES += [(f"p{page}", "hub") for page in range(90)] + [
    ("hub", f"p{page}") for page in range(30, 120)
]


def capture_return_values(monkeypatch, target, name: str) -> list:
    """Patch a function on `target` and return a list that records the result of each subsequent call."""
    results, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def test_sketches_are_shuffled_in_batches_without_leaking_shuffle_files(
    spark, frame, as_if_huge, monkeypatch
):
    monkeypatch.setattr(estimates, "WAVE_BYTES", 20 << 10)
    links = [
        *pairwise(f"p{page}" for page in range(30)),
        *((f"p{page}", "hub") for page in range(30)),
    ]
    graph = index_graph(frame("page_links", links))
    batches_per_hop = capture_return_values(monkeypatch, Fanout, "relay_in_waves")
    (local_dir,) = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    files_before = set(Path(local_dir).rglob("shuffle_*"))
    reach = estimates.estimate_reach(graph)
    assert any(
        set(Path(local_dir).rglob("shuffle_*")) <= files_before or time.sleep(0.1)
        for _ in range(50)
    )
    assert list(map(len, batches_per_hop)) == [3, 3]
    expected = [(f"p{page}", min(30 - page, 4) + 1) for page in range(30)]
    assert_same_rows(reach.select("page", "reach"), [*expected, ("hub", 1)])


@pytest.fixture
def states(monkeypatch) -> list[DataFrame]:
    """Force SAMPLE_EDGES into three blocks and capture DataFrames checkpointed with metrics, such as iteration state."""
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 250)
    return capture_return_values(monkeypatch, workspace, "checkpoint")


def is_block_encoded(state: DataFrame) -> bool:
    """Return whether the state has at most one row per block and per tile, rather than one per page."""
    return state.count() <= 3 + 3 * 3


def compute_reference_ranks(**options) -> dict[str, float]:
    return plain_links.pagerank(
        Graph(SAMPLE_EDGES).nodes, Graph(SAMPLE_EDGES).links, **options
    )


def test_converged_pagerank_uses_block_encoded_state(frame, states):
    ranks = rank_variants.converged_pagerank(
        index_graph(frame("page_links", SAMPLE_EDGES)), damping=0.5
    )
    assert dict(collect_rows(ranks.drop("iterations"))) == pytest.approx(
        compute_reference_ranks(iterations=60, damping=0.5), rel=0.001
    )
    assert is_block_encoded(states[-1])


def test_edge_contraction_memory_is_bounded_regardless_of_partition_size():
    rng, chunk_size = np.random.default_rng(0), 50_000
    batches = (
        pa.record_batch(list(rng.integers(10**5, size=(2, 10_000))), ["src", "dst"])
        for _ in range(50)
    )
    tracemalloc.start()
    try:
        assert (
            len(
                [
                    roots.num_rows
                    for roots in components._make_contraction_fn(chunk_size)(batches)
                ]
            )
            == 5
        )
        assert tracemalloc.get_traced_memory()[1] < 80 * 2 * chunk_size
    finally:
        tracemalloc.stop()


def test_estimate_top_pages_uses_block_encoded_state(frame, states):
    top_pages = rank_variants.estimate_top_pages(
        index_graph(frame("page_links", SAMPLE_EDGES)), count=1, damping=0.5
    )
    assert collect_rows(top_pages) == [
        (
            "hub",
            1,
            pytest.approx(
                compute_reference_ranks(iterations=60, damping=0.5)["hub"], rel=0.1
            ),
        )
    ]
    assert is_block_encoded(states[-1])


def test_pagerank_uses_block_encoded_state(frame, states):
    ranks = pagerank(index_graph(frame("page_links", SAMPLE_EDGES)), iterations=3)
    assert_same_rows(
        ranks.select("page", "rank"), compute_reference_ranks(iterations=3).items()
    )
    assert is_block_encoded(states[-1])


def test_multiple_damping_factors_share_block_encoded_state(frame, states):
    ranks = rank_variants.pagerank_per_damping(
        index_graph(frame("page_links", SAMPLE_EDGES)), [50, 95], iterations=2
    )
    expected = {
        percent: compute_reference_ranks(iterations=2, damping=percent / 100)
        for percent in (50, 95)
    }
    assert_same_rows(
        ranks,
        [(percent, *row) for percent in expected for row in expected[percent].items()],
    )
    assert is_block_encoded(states[-2])


def test_hits_reuses_blocks_in_both_directions(frame, states):
    pages = sorted(Graph(SAMPLE_EDGES).nodes)
    links = set(Graph(SAMPLE_EDGES).links)
    matrix = np.array([[(src, dst) in links for dst in pages] for src in pages], float)
    authority = matrix.T @ matrix @ matrix.sum(axis=0)
    expected = zip(
        pages,
        matrix @ authority / (matrix @ authority).sum(),
        authority / authority.sum(),
    )
    assert_same_rows(
        compute_hits_scores(
            index_graph(frame("page_links", SAMPLE_EDGES)), iterations=2
        ),
        expected,
    )
    assert is_block_encoded(states[-2])


def test_trace_metrics_are_collected_during_iterations(frame, states):
    trace = rank_reports.trace_iterations(
        index_graph(frame("page_links", SAMPLE_EDGES)), iterations=2
    )
    ranks = [compute_reference_ranks(iterations=i) for i in range(3)]
    metrics = [
        (sum(abs(new[page] - old[page]) for page in new), max(new.values()))
        for old, new in pairwise(ranks)
    ]
    assert_same_rows(
        trace.drop("dangling_mass"), [(1, *metrics[0], 1.0), (2, *metrics[1], 1.0)]
    )
    assert "Join" not in get_physical_plan(trace)


def test_topics_share_block_encoded_state(frame, states):
    topics = frame(
        "topic_pages",
        [("all", page) for page in Graph(SAMPLE_EDGES).nodes] + [("one", "alone")],
    )
    ranks = rank_variants.topic_pagerank(
        index_graph(frame("page_links", SAMPLE_EDGES)), topics, iterations=2
    )
    expected = [
        ("all", *row) for row in compute_reference_ranks(iterations=2).items()
    ] + [("one", "alone", 1.0)]
    assert_same_rows(ranks.filter("rank > 0"), expected)
    assert is_block_encoded(states[-3])


def test_triangle_count_shuffles_each_higher_neighbour_pair_once(frame):
    graph = index_graph(frame("page_links", list(combinations("abcdefgh", 2))))
    with patch.object(triangles, "lookup", wraps=triangles.lookup) as lookup_spy:
        assert_same_rows(
            triangles.count_triangles(graph),
            [(page, 7, 21, 1.0) for page in "abcdefgh"],
        )
    assert collect_rows(
        lookup_spy.call_args.args[0].selectExpr("sum(size(above))")
    ) == [(56,)]


def test_warm_start_uses_block_encoded_state(frame, states):
    initial_ranks = compute_reference_ranks(iterations=3)
    final_ranks = compute_reference_ranks(iterations=5)
    listing = frame("page string, rank double", initial_ranks.items())
    ranks = rank_variants.warm_pagerank(
        index_graph(frame("page_links", SAMPLE_EDGES)), listing, iterations=2
    )
    assert_same_rows(
        ranks, [(page, initial_ranks[page], final_ranks[page]) for page in final_ranks]
    )
    assert is_block_encoded(states[-2])


def test_iterations_are_persisted_directly_from_blocks(spark, frame, states, tmp_path):
    with patch(
        "linkvox.operators.links.pagerank.checkpoint", wraps=workspace.checkpoint
    ) as checkpoint_spy:
        ranks = run_ranking(
            spark, str(tmp_path), frame("page_links", SAMPLE_EDGES), iterations=3
        )
    assert_same_rows(
        ranks.select("page", "rank"), compute_reference_ranks(iterations=3).items()
    )
    assert checkpoint_spy.call_count == 1


def test_adjacency_list_partitions_scale_with_link_count(spark, monkeypatch):
    monkeypatch.setattr("linkvox.operators.links.graph.ROWS_PER_TASK", 100)
    links = spark.range(4_000, numPartitions=1).selectExpr(
        "string(id % 1000) AS src", "string(id % 7) AS dst"
    )
    partition_totals = (
        adjacency_lists(links)
        .selectExpr("spark_partition_id() AS task", "out_degree")
        .groupBy("task")
        .sum()
    )
    assert max(row[-1] for row in collect_rows(partition_totals)) < 200


def test_export_adjacency_writes_part_files_of_bounded_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("linkvox.operators.links.graph.ROWS_PER_TASK", 50)
    export_adjacency(
        spark.range(1_000, numPartitions=1).selectExpr(
            "string(id) AS src", "'hub' AS dst"
        ),
        str(tmp_path),
    )
    parts = read_part_files(tmp_path / "adjacency")
    assert sum(map(len, parts)) == 1_001 and max(map(len, parts)) < 100


def test_link_contributions_detects_hot_keys_without_join(spark, frame, as_if_huge):
    graph = index_graph(frame("page_links", [("a", "c"), ("a", "d"), ("b", "c")]))
    with patch("linkvox.queries.link_steps.crawled_graph", return_value=graph):
        with patch(
            "linkvox.operators.skew._heaviest", return_value=[]
        ) as hot_keys_mock:
            contributions = link_contributions(spark, "")
    assert_same_rows(
        contributions, [("a", "c", 0.125), ("a", "d", 0.125), ("b", "c", 0.25)]
    )
    assert [
        "Join" in get_physical_plan(call.args[0])
        for call in hot_keys_mock.call_args_list
    ] == [False, False]


def generate_random_edges(num_pages: int, num_links: int) -> list[tuple[str, str]]:
    return [
        (f"p{src}", f"p{dst}")
        for src, dst in np.random.default_rng(0).integers(
            num_pages, size=(num_links, 2)
        )
    ]


def count_shuffled_bytes(state: DataFrame) -> int:
    return (
        state.filter(f"origin != {blocks.KEPT}")
        .selectExpr("sum(length(data))")
        .first()[0]
        or 0
    )


@pytest.mark.parametrize(
    "values",
    [[], [0.0] * 9, [1.5, 0.0, -2e-300, np.inf], [0, 7, 2**62], np.float32([0.1, 0])],
)
def test_array_compression_round_trip(values):
    np.testing.assert_array_equal(
        decompress_array(compress_array(np.array(values))),
        np.array(values),
        strict=True,
    )


def test_single_precision_halves_shuffle_size_and_preserves_top_pages(
    frame, monkeypatch
):
    graph = index_graph(frame("page_links", generate_random_edges(5_000, 30_000)))
    checkpoints = capture_return_values(monkeypatch, workspace, "checkpoint")
    baseline = collect_rows(
        rank_variants.estimate_top_pages(graph, count=10, damping=0.5)
    )
    offset = len(checkpoints)
    monkeypatch.setattr(rank_variants, "SINGLE_PRECISION_LINKS", 0)
    top_pages = rank_variants.estimate_top_pages(graph, count=10, damping=0.5)
    assert collect_rows(top_pages) == [
        (page, position, pytest.approx(estimate, rel=1e-6))
        for page, position, estimate in baseline
    ]
    assert count_shuffled_bytes(checkpoints[offset]) < 0.5 * count_shuffled_bytes(
        checkpoints[0]
    )


@pytest.mark.parametrize("parallel_links", [False, True])
def test_cocitation_generates_pair_rows_only_for_pages_in_huge_lists(
    frame, monkeypatch, parallel_links
):
    monkeypatch.setattr(cocitation, "BLOCK_DELEGATES", 40)
    monkeypatch.setattr(pair_counts, "PAIRS_PER_TASK", 2_000)
    links = generate_random_edges(200, 2_500) + [
        (f"index{start}", f"p{page}") for start in (0, 5) for page in range(start, 50)
    ]
    links, pair_dfs = [
        link for link in links if link[0] != link[1]
    ], capture_return_values(monkeypatch, cocitation, "formed_pairs")
    cocited_pages = cocitation.find_cocited_pages(
        index_graph(frame("page_links", links), parallel_links)
    )
    assert_same_rows(cocited_pages, Graph(links).related())
    assert pair_dfs[0].count() < len(links)


def test_encoded_pairs_average_under_two_bytes(monkeypatch):
    monkeypatch.setattr(pair_counts, "PAIRS_AT_ONCE", 20_000)
    rng, id_bound = random.Random(3), 10_000
    lists = [
        sorted(rng.sample(range(id_bound), size)) for size in [1, 300, *[20] * 200]
    ]
    pair_batches = list(
        pair_counts._generate_encoded_pairs(
            pa.array([[2 * page for page in pages] for pages in lists]), id_bound
        )
    )
    messages = pa.Table.from_batches(
        pair_counts._partition_pairs(pairs, id_bound, tasks=1) for pairs in pair_batches
    )
    expected = sorted(
        low * id_bound + high for pages in lists for low, high in combinations(pages, 2)
    )
    assert np.repeat(*pair_counts._merge_pair_counts(messages)).tolist() == expected
    assert max(map(len, pair_batches)) <= 20_300 and messages.nbytes < 2 * len(expected)


def test_scc_search_receives_only_links_outside_giant_component(frame, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 1_000)
    links = generate_random_edges(500, 2_000) + [
        ("p1", "trap"),
        ("trap", "door"),
        ("door", "trap"),
    ]
    with patch.object(
        connectivity, "least_labels", wraps=connectivity.least_labels
    ) as propagation_spy:
        actual = connectivity.find_strongly_connected_components(
            index_graph(frame("page_links", links))
        )
    assert_same_rows(actual, Graph(links).strong_components())
    assert max(call.args[1] for call in propagation_spy.call_args_list) < 50


@pytest.mark.parametrize(
    "way_out",
    [[], [("loop4", "end")], [("a", "end")]],
    ids=["trap", "far exit", "near exit"],
)
def test_partially_contracted_scc_is_not_split(frame, monkeypatch, way_out):
    monkeypatch.setattr(contraction, "HOPS_PER_JOB", 3)
    monkeypatch.setattr(contraction, "MAX_JOBS", 1)
    links = [(src, dst) for src in "abcde" for dst in "abcde"] + [
        ("start", "a"),
        *way_out,
    ]
    links += pairwise(["a", *(f"loop{step}" for step in range(9)), "b"])
    actual = connectivity.find_strongly_connected_components(
        index_graph(frame("page_links", links))
    )
    assert_same_rows(actual, Graph(links).strong_components())


def test_shuffle_size_does_not_scale_with_damping_factor_count(frame, monkeypatch):
    graph = index_graph(frame("page_links", SAMPLE_EDGES))
    steps = capture_return_values(monkeypatch, LinkMatrix, "step")
    pagerank(graph, iterations=3)
    offset, percents = len(steps), (0, 50, 85, 100)
    ranks = rank_variants.pagerank_per_damping(graph, percents, iterations=3)
    expected = {
        percent: compute_reference_ranks(iterations=3, damping=percent / 100)
        for percent in percents
    }
    assert_same_rows(
        ranks,
        [(percent, *row) for percent in expected for row in expected[percent].items()],
    )
    assert count_shuffled_bytes(steps[offset + 1]) < 1.2 * count_shuffled_bytes(
        steps[1]
    )


def test_links_are_clustered_by_source(frame, many_tasks):
    sources = [
        src
        for src, _ in collect_rows(index_graph(frame("page_links", SAMPLE_EDGES)).links)
    ]
    assert len(sources) == len(Graph(SAMPLE_EDGES).links) and len(
        list(groupby(sources))
    ) == len(set(sources))


def test_links_of_skewed_source_are_split_across_files(frame, many_tasks, as_if_huge):
    links = index_graph(
        frame(
            "page_links",
            [("index", f"p{page % 200}") for page in range(400)] + [("a", "b")],
        )
    ).links
    rows_per_file = collect_rows(links.groupBy("_metadata.file_name").count())
    assert (
        sum(count for _, count in rows_per_file) == 201
        and max(count for _, count in rows_per_file) < 100
    )


def test_top_contributors_partitions_scale_with_link_count(frame, monkeypatch):
    graph = index_graph(frame("page_links", SAMPLE_EDGES))
    ranks = pagerank(graph, iterations=1)
    expected = collect_rows(rank_reports.top_contributors(graph, ranks))
    monkeypatch.setattr(rank_reports, "LINKS_PER_TASK", 20)
    actual = rank_reports.top_contributors(graph, ranks)
    assert_same_rows(actual, expected)
    assert actual.rdd.getNumPartitions() >= graph.link_count / 20


def test_warm_start_checkpoints_ranks_periodically_without_messages(frame, states):
    initial_ranks = compute_reference_ranks(iterations=1)
    final_ranks = compute_reference_ranks(iterations=11)
    listing = frame("page string, rank double", initial_ranks.items())
    ranks = rank_variants.warm_pagerank(
        index_graph(frame("page_links", SAMPLE_EDGES)), listing
    )
    assert_same_rows(
        ranks, [(page, initial_ranks[page], final_ranks[page]) for page in final_ranks]
    )
    assert [
        count_shuffled_bytes(state) for state in states if "origin" in state.columns
    ] == [0, 0, 0]


def test_adjacency_lists_avoids_map_side_aggregation(spark):
    links = spark.range(100, numPartitions=2).selectExpr(
        "string(id % 10) AS src", "string(id + 10) AS dst"
    )
    with patch("linkvox.operators.links.graph.checkpoint", lambda df: df, create=True):
        adjacency = adjacency_lists(links)
    *branches, _ = get_physical_plan(adjacency).split("Range (")
    assert branches and not any(
        "Aggregate" in branch.rsplit("Exchange", 1)[-1] for branch in branches
    )
    assert adjacency.count() == 110
