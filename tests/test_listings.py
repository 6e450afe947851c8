from datetime import date

from linkvox.plans.ranking import export_adjacency, publish_top_pages
from linkvox.sources.listings import read_listing, write_listing, write_listing_archive
from tests.support.compare import collect_rows, read_part_files


def test_listing_round_trip_preserves_ranks(spark, frame, tmp_path):
    ranks = {
        "a, (b)": 4.25e-6,
        "x)": 0.001,
        " ": 0.0,
        "tiny": 5e-324,
        "third": 1 / 3,
        "huge": 12345678.123456789,
    }
    write_listing(
        frame("page string, rank double", ranks.items()), f"{tmp_path}/listing"
    )
    assert dict(collect_rows(read_listing(spark, f"{tmp_path}/listing"))) == ranks
    assert {"(4.25E-6,a, (b))", "(0.001,x))"} <= set(
        sum(read_part_files(tmp_path / "listing"), [])
    )


def test_publish_top_pages_writes_one_sorted_file_per_run_date(
    spark, frame, many_tasks, tmp_path
):
    lines = [
        "(9.0E-4,c)",
        "(0.5,a)",
        "(0.25,d)",
        "(0.5,b)",
        "(0.1,a)",
        "(1.0E-9,cut)",
        "junk",
    ]
    run_dates = [date(2024, 1, day) for day in (1, 2, 3)]
    write_listing_archive(
        frame(
            "rank_lines", [(run_date, line) for line in lines for run_date in run_dates]
        ),
        f"{tmp_path}/archive",
    )
    publish_top_pages(spark, f"{tmp_path}/archive", str(tmp_path), count=4)
    for run_date in run_dates:
        (published,) = read_part_files(tmp_path / "top_pages" / f"run_date={run_date}")
        assert published == ["(0.5,b)", "(0.5,a)", "(0.25,d)", "(9.0E-4,c)"]


def test_export_adjacency_writes_one_line_per_page(frame, tmp_path):
    export_adjacency(
        frame("page_links", [("a", "c"), ("a", "B"), ("a", "c"), ("d", "d")]),
        str(tmp_path),
    )
    assert sorted(sum(read_part_files(tmp_path / "adjacency"), [])) == [
        "B:",
        "a:B, c",
        "c:",
        "d:",
    ]
