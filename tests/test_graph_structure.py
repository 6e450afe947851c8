"""Test large-graph code paths by forcing them on small graphs."""

import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkvox.operators.components import find_component_roots, connected_components
from linkvox.operators.links import cocitation, propagation
from linkvox.operators.links.communities import iter_community_levels, find_communities
from linkvox.operators.links.connectivity import find_strongly_connected_components
from linkvox.operators.links.depths import click_paths
from linkvox.operators.links.estimates import find_frequent_targets
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.queries.inputs import crawled_graph
from tests.support.built_tables import make_link_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_links import Graph

TWO_CYCLE_EDGES = [tuple(link) for link in "ab bc ca cd de ed ef".split()]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_component_root_is_minimum_node_id(edges):
    roots = find_component_roots(30, *np.array(edges, int).reshape(-1, 2).T)
    expected = Graph(edges + [(node, None) for node in range(30)]).islands()
    assert roots.tolist() == [root for _, root, _ in sorted(expected)]


def test_connected_components_with_multiple_contraction_levels(frame, as_if_huge):
    ids = random.Random(1).sample(range(10**6), 400)
    chain = zip(ids[:199], ids[1:200])
    star = [(max(ids[200:]), leaf) for leaf in ids[200:350]]
    edges = [*chain, *star, *zip(ids[350::2], ids[351::2])]
    components = connected_components(
        frame("src long, dst long", edges).repartition(6), edges_per_task=40
    )
    assert_same_rows(components, [row[:2] for row in Graph(edges).islands()])


def generate_mixed_topology_edges() -> list[tuple[str, str]]:
    """Generate directed and bidirectional paths and cycles, plus diamonds.

    A few random links connect the subgraphs, except for two cycles that stay isolated.
    """
    rng, links = random.Random(5), []
    for prefix in "abcdefgh":
        chain = [
            (f"{prefix}{step}", f"{prefix}{(step + 1) % 9}")
            for step in range(9 if prefix in "abcd" else 8)
        ]
        links += chain + [(dst, src) for src, dst in chain if prefix in "aceg"]
    for step in range(4):
        links += [
            link
            for side in "lr"
            for link in pairwise([f"x{step}", f"{side}{step}", f"x{step + 1}"])
        ]
    pages = sorted({page for link in links for page in link if page[0] not in "ab"})
    return (
        links
        + [("e0", "x0"), ("x4", "d3")]
        + [tuple(rng.sample(pages, 2)) for _ in range(7)]
    )


@pytest.fixture
def eager_jumps(monkeypatch):
    monkeypatch.setattr(propagation, "HOPS_PER_PASS", 2)
    monkeypatch.setattr(propagation, "PASSES_BEFORE_JUMP", 1)


def test_scc_with_pointer_jumping(frame, eager_jumps):
    links = generate_mixed_topology_edges() + TWO_CYCLE_EDGES
    assert_same_rows(
        find_strongly_connected_components(index_graph(frame("page_links", links))),
        Graph(links).strong_components(),
    )


def test_scc_without_giant_component(frame):
    links = [
        link
        for pair in range(60)
        for link in [(f"a{pair}", f"b{pair}"), (f"b{pair}", f"a{pair}")]
    ]
    links += [
        (f"a{pair}", f"b{pair + offset}")
        for pair in range(1, 59, 2)
        for offset in (-1, 1)
    ]
    assert_same_rows(
        find_strongly_connected_components(index_graph(frame("page_links", links))),
        Graph(links).strong_components(),
    )


def test_click_paths_with_pointer_jumping(frame, eager_jumps, as_if_huge):
    links = (
        generate_mixed_topology_edges()
        + make_link_rows(pages=20, chain=15)
        + [("list0", "e4")]
    )
    actual = click_paths(index_graph(frame("page_links", links)), start="list0")
    assert_same_rows(actual, Graph(links).click_paths("list0"))


def test_job_count_grows_logarithmically_with_cycle_length(spark, eager_jumps):
    job_counts = []
    for length in (16, 128, 1024):
        cycle = spark.range(length, numPartitions=1).selectExpr(
            "id AS src", f"(id + 1) % {length} AS dst"
        )
        spark.sparkContext.setJobGroup(f"ring-{length}", "")
        labels = propagation.least_labels(
            cycle, length, spark.sql("SELECT 0L AS id, 0 AS label"), step=1
        )
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"ring-{length}"))
        )
        assert_same_rows(labels, zip(range(length), range(length)))
    assert 0 < job_counts[2] - job_counts[1] < 1.5 * (job_counts[1] - job_counts[0])


def test_cocitation_is_exact_with_hundreds_of_long_lists(
    frame, as_if_huge, monkeypatch
):
    monkeypatch.setattr(cocitation, "SHORT_LIST_LINKS", 4)
    monkeypatch.setattr(cocitation, "PROFILE_LISTS", 16)
    monkeypatch.setattr(cocitation, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(cocitation, "BLOCK_DELEGATES", 16)
    monkeypatch.setattr(cocitation, "LISTS_AT_ONCE", 50)
    rng = random.Random(2)
    lists = [[0, *rng.sample(range(900), rng.randint(10, 40))] for _ in range(300)]
    lists += [rng.sample(pages, rng.randint(1, 4)) for pages in lists * 2] + lists[:5]
    links = [
        (f"list{list_id}", f"p{page}")
        for list_id, pages in enumerate(lists)
        for page in pages
    ]
    links += [(src, f"p{page}") for src in ("all", "copy") for page in range(880, 930)]
    graph = index_graph(frame("page_links", links))
    assert_same_rows(cocitation.find_cocited_pages(graph), Graph(links).related())
    entries = cocitation.build_list_entries(graph)
    pair_count = cocitation.formed_pairs(
        entries, cocitation.build_page_profiles(entries)
    ).count()
    assert pair_count < 0.15 * sum(
        len(pages) * (len(pages) - 1) // 2 for pages in lists
    )


def count_shuffled_candidates(frame, lists: list) -> int:
    """Verify the co-citation results for `lists` and return the number of candidates shuffled for comparison."""
    links = [
        (f"list{list_id}", f"p{page}")
        for list_id, pages in enumerate(lists)
        for page in pages
    ]
    with patch.object(
        cocitation, "_partners_in", wraps=cocitation._partners_in
    ) as comparison_spy:
        assert_same_rows(
            cocitation.find_cocited_pages(index_graph(frame("page_links", links))),
            Graph(links).related(),
        )
    return sum(call.args[0].count() for call in comparison_spy.call_args_list)


def test_huge_lists_shuffle_few_candidates_despite_distinct_page_profiles(
    frame, monkeypatch
):
    monkeypatch.setattr(cocitation, "BLOCK_DELEGATES", 64)
    grid = np.arange(35 * 35).reshape(35, 35)
    assert (
        count_shuffled_candidates(
            frame, [grid.ravel(), grid.ravel()[1:], *grid, *grid.T]
        )
        <= 2 * grid.size + 6
    )


def test_cocitation_prunes_blocks_that_cannot_improve_initial_matches(
    frame, monkeypatch
):
    monkeypatch.setattr(cocitation, "BLOCK_DELEGATES", 16)
    rng = random.Random(6)
    long_lists = [rng.sample(range(600), 300) for _ in range(10)]
    short_lists = [range(start, start + 6) for start in range(0, 600, 6)] * 10
    assert (
        count_shuffled_candidates(frame, long_lists + short_lists)
        < count_shuffled_candidates(frame, long_lists) / 10
    )


def test_community_detection_adds_levels_while_modularity_improves(frame):
    """Use a ring of triangles, where modularity peaks at about seven consecutive triangles per community."""
    links = [
        (f"{triangle}-{node}", f"{triangle}-{(node + 1) % 3}")
        for triangle in range(200)
        for node in range(3)
    ]
    links += [(f"{triangle}-0", f"{(triangle + 1) % 200}-1") for triangle in range(200)]
    graph = index_graph(frame("page_links", links))
    levels = list(iter_community_levels(graph, min_rise=0.01))
    modularities = [
        Graph(links).modularity(
            dict(collect_rows(graph.named(level.membership).drop("id")))
        )
        for level in levels
    ]
    assert [level.modularity for level in levels] == pytest.approx(
        modularities
    ) and modularities == sorted(modularities)
    assert modularities[2] > modularities[1] + 0.01 and modularities[-1] > 0.91


def test_community_detection_converges_in_few_passes_on_sample_crawl(spark, data_dir):
    first_level, *_, last_level = iter_community_levels(
        crawled_graph(spark, str(data_dir / "sf0.1"))
    )
    assert first_level.sweeps <= 10 and first_level.modularity >= 0.547
    assert last_level.modularity >= 0.553


@pytest.mark.parametrize("volumes_fit", [True, False])
def test_recovers_planted_communities(frame, monkeypatch, volumes_fit):
    if not volumes_fit:
        monkeypatch.setattr("linkvox.operators.links.communities.VOLUME_BYTES", 1 << 30)
        monkeypatch.setattr("linkvox.operators.links.fanout.LINKS_PER_LIST", 15)
    rng = random.Random(3)
    links = [
        (f"{topic}{link // 8}", f"{topic}{rng.randrange(25)}")
        for topic in "abcd"
        for link in range(25 * 8)
    ]
    links += [
        (f"{rng.choice('ab')}{page}", f"{rng.choice('cd')}{page}") for page in range(25)
    ]
    graph = index_graph(frame("page_links", links))
    assignments = {
        (page[0], community)
        for _, page, community in collect_rows(graph.named(find_communities(graph)))
    }
    assert len(assignments) == len({community for _, community in assignments}) == 4


def test_finds_frequent_targets_in_long_tailed_data(frame):
    targets = (
        [f"rare{i}" for i in range(8_000)]
        + ["often"] * 1_000
        + ["just"] * 460
        + ["seldom"] * 200
    )
    random.Random(4).shuffle(targets)
    frequent_targets = find_frequent_targets(
        frame("dst string", zip(targets)).repartition(5), share=0.045
    )
    estimates = {page: estimate for page, _, estimate in collect_rows(frequent_targets)}
    assert estimates.keys() == {"often", "just"}
    assert all(
        0 <= estimate - targets.count(page) <= 0.015 * len(targets)
        for page, estimate in estimates.items()
    )
