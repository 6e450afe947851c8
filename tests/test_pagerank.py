import re
from itertools import pairwise

import pytest
from pytest import approx

from linkvox.operators.links import indexed_graph, rank_variants
from linkvox.operators.links.fanout import graph_session
from linkvox.operators.links.indexed_graph import index_graph
from linkvox.operators.links.pagerank import (
    RankingSpec,
    pagerank,
    power_iterations,
    top_pages,
    uniform_ranking,
)
from linkvox.plans.resumable_ranking import run_ranking
from linkvox.session import clone_session
from tests.support import plain_links
from tests.support.built_tables import make_link_rows
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    snapshot_mtimes,
)

SIX_PAGE_EDGES = [
    ("A", "B"),
    ("A", "C"),
    ("B", "C"),
    ("B", "E"),
    ("C", "A"),
    ("D", "C"),
    ("F", None),
]

# Expected ranks of pages A to F by iteration count, computed with exact fractions.
SIX_PAGE_EXPECTED_RANKS = {
    1: [
        0.213888888889,
        0.143055555556,
        0.355555555556,
        0.072222222222,
        0.143055555556,
        0.072222222222,
    ],
    9: [
        0.301819167620,
        0.177311305710,
        0.295577579256,
        0.049789870358,
        0.125712206697,
        0.049789870358,
    ],
    10: [
        0.301103736617,
        0.178135940488,
        0.295814635219,
        0.049862794250,
        0.125220099176,
        0.049862794250,
    ],
}


def collect_ranks(ranks_df) -> dict[str, float]:
    return dict(collect_rows(ranks_df.select("page", "rank")))


def compute_reference_ranks(links, **options) -> dict[str, float]:
    graph = plain_links.Graph(links)
    return plain_links.pagerank(graph.nodes, graph.links, **options)


def test_six_page_ranks_and_tie_break_at_top_n_cutoff(frame):
    graph = index_graph(frame("page_links", SIX_PAGE_EDGES))
    rankings = list(power_iterations(graph, uniform_ranking(graph), 10))
    for iterations, expected_ranks in SIX_PAGE_EXPECTED_RANKS.items():
        assert collect_ranks(graph.named(rankings[iterations - 1].ranks)) == approx(
            dict(zip("ABCDEF", expected_ranks)), abs=1e-12
        )
    top_df = top_pages(graph.named(rankings[-1].ranks), count=5)
    assert [row[:2] for row in collect_rows(top_df)] == list(
        enumerate("ACBEF", start=1)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_ranks_equal_to_ten_significant_digits_are_tied(frame):
    ranks = zip(
        "abcdeA",
        [0.1 + 0.2, 0.3, 1.00000000001e-3, 0.99999999999e-3, 0.0, 0.3000000001],
    )
    assert [
        page
        for _, page, _ in collect_rows(
            top_pages(frame("page string, rank double", ranks))
        )
    ] == list("Abadce")


@pytest.mark.parametrize(
    "links",
    [[("a", "b"), ("b", "c"), ("c", "a")], [("a", "a")]],
    ids=["ring", "one page"],
)
def test_symmetric_pages_have_equal_rank(frame, links):
    ranks = collect_ranks(
        pagerank(index_graph(frame("page_links", links)), iterations=2)
    )
    assert ranks == approx({page: 1 / len(links) for page, _ in links})


@pytest.mark.parametrize("parallel_links", [False, True])
def test_sharding_source_pages_preserves_ranks(frame, as_if_huge, parallel_links):
    links = make_link_rows()
    graph = plain_links.Graph(links)
    reference_links = (
        [link for link in links if None not in link] if parallel_links else graph.links
    )
    ranks = pagerank(
        index_graph(frame("page_links", links), parallel_links),
        iterations=3,
        damping=0.6,
    )
    assert collect_ranks(ranks) == approx(
        plain_links.pagerank(graph.nodes, reference_links, iterations=3, damping=0.6)
    )


def test_hash_collisions_do_not_merge_pages(frame, monkeypatch):
    monkeypatch.setattr(indexed_graph, "ID_BITS", 9)
    ranks = pagerank(index_graph(frame("page_links", make_link_rows())), iterations=2)
    assert collect_ranks(ranks) == approx(
        compute_reference_ranks(make_link_rows(), iterations=2)
    )


def test_each_iteration_runs_one_job_with_two_stages(spark, frame):
    graph = index_graph(frame("page_links", SIX_PAGE_EDGES))
    rankings = power_iterations(graph, uniform_ranking(graph), 3)
    next(rankings)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup("iterations", "two iterations")
    final_ranking = list(rankings)[-1]
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert not re.search(
        "Exchange|Union", get_physical_plan(graph.named(final_ranking.ranks))
    )
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup("iterations")
    ]
    assert [
        sum(
            tracker.getStageInfo(stage_id).numCompletedTasks > 0
            for stage_id in job.stageIds
        )
        for job in jobs
    ] == [2, 2]


def test_pagerank_leaves_session_unchanged(spark, frame):
    original_conf = spark.conf.getAll
    pagerank(index_graph(frame("page_links", SIX_PAGE_EDGES)), iterations=1)
    assert spark.conf.getAll == original_conf and spark.getActiveSession() is spark


def test_multi_pass_topic_pagerank_on_large_graph_matches_single_pass(
    frame, monkeypatch, request
):
    graph = index_graph(frame("page_links", SIX_PAGE_EDGES))
    topics = frame("topic_pages", [("x", "A"), ("y", "D"), ("y", "E"), ("z", "F")])
    single_pass_rows = collect_rows(
        rank_variants.topic_pagerank(graph, topics, iterations=2)
    )
    monkeypatch.setattr(rank_variants, "TOPICS_PER_PASS", 2)
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        rank_variants.topic_pagerank(graph, topics, iterations=2), single_pass_rows
    )
    assert ("z", "F", 1.0) in single_pass_rows


def test_damping_must_be_a_probability():
    with pytest.raises(ValueError, match="probability"):
        RankingSpec(damping=85)


def test_ranking_resumes_from_last_committed_iteration(spark, frame, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(ValueError, match="no graph"):
        run_ranking(spark, output_dir)
    run_ranking(spark, output_dir, frame("page_links", SIX_PAGE_EDGES), iterations=2)

    # Simulate the partial output left by a crash while writing the third iteration.
    uncommitted_dir = (
        tmp_path / "iterations-damping-0.85" / "rows" / "commit=0000000003-dead"
    )
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"PAR1")

    saved_ranks = compute_reference_ranks(SIX_PAGE_EDGES, iterations=2)
    final_ranks = compute_reference_ranks(SIX_PAGE_EDGES, iterations=4)
    assert_same_rows(
        run_ranking(spark, output_dir, iterations=4),
        [(page, saved_ranks[page], final_ranks[page], 2) for page in final_ranks],
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert_same_rows(
        run_ranking(spark, output_dir, iterations=4),
        [(page, rank, rank, 4) for page, rank in final_ranks.items()],
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_large_graphs_use_at_least_configured_shuffle_partitions(spark):
    base_session = clone_session(spark, {"spark.sql.shuffle.partitions": "2000"})
    sessions = [
        graph_session(base_session, row_count) for row_count in (10, 10**9, 10**11)
    ]
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in sessions
    ] == ["2", "2000", "5000"]


@pytest.mark.parametrize("chain", [8, 25])
def test_estimate_top_pages_does_not_stop_early_on_long_chains(frame, chain):
    """Ranks of hubs fed by chains plateau for many iterations while a closed cycle acts as a rank sink."""
    links = [(f"ring{page}", f"ring{(page + 1) % 2_500}") for page in range(2_500)]
    for hub in range(25):
        links += [(f"hub{hub}", f"ring{100 * hub + page}") for page in range(100)]
        for chain_id in range(8 + hub):
            links += pairwise(
                [*(f"{hub}-{chain_id}-{step}" for step in range(chain)), f"hub{hub}"]
            )
    expected = plain_links.pagerank([], links, iterations=200)
    top_df = rank_variants.estimate_top_pages(
        index_graph(frame("page_links", links)), count=10
    )
    estimates = {page: estimate for page, _, estimate in collect_rows(top_df)}
    cutoff_rank = sorted(expected.values())[-10]
    assert len(estimates) == 10 and estimates == approx(
        {page: expected[page] for page in estimates}, rel=0.1
    )
    assert {
        page for page in expected if expected[page] > 1.1 * cutoff_rank
    } <= estimates.keys()
    assert all(expected[page] >= cutoff_rank / 1.1 for page in estimates)


def test_accumulated_error_from_negligible_contributions_stays_within_tolerance(frame):
    links = [
        link
        for chain_id in range(300)
        for link in pairwise([*(f"{chain_id}-{step}" for step in range(30)), "sink"])
    ]
    links += [(src, "drain") for src, _ in links[::5]]
    ranks = rank_variants.converged_pagerank(
        index_graph(frame("page_links", links)), 0.1, neglected_share=0.9
    )
    assert collect_ranks(ranks) == approx(
        plain_links.pagerank([], links, iterations=200), rel=0.1
    )
