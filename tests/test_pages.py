"""Tests for extracting links from dump lines. All pages, including malformed ones, are synthetic."""

import bz2

from pyspark.sql import functions as F

from linkvox.functions.links import decode_link, extract_link_target
from linkvox.operators.links.graph import distinct_links, to_link_list
from linkvox.operators.links.pages import accepted_pages, page_outlinks
from linkvox.plans.ranking import audit_dump
from linkvox.sources.dumps import read_page_dump
from tests.support.built_tables import page_line
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

LINK_TARGET_CASES = {
    "../../articles/b/B.html": "B",
    "./B.html": "B",
    "%2E./a/B%2ehtml": "B",
    "../a/Km%C2%B2.html": "Km²",
    "../a/A+B.html": "A B",
    "../a/C%2B%2B.html": "C++",
    "../a/%2541.html": "%41",
    "../a/100%_a+b.html": "100%_a+b",
    "../a/%-0+.html": "%-0+",
    "../a/%FF.html": "\N{REPLACEMENT CHARACTER}",
    "../a/AC%2FDC.html": "DC",
    "../a/AT&amp;T.html": "AT&amp;T",
    "../~/B.html": "B",
    "../a/User~B.html": None,
    "../a/User%7EB.html": None,
    "../a/B.html#top": None,
    "../a/B.HTML": None,
    "B.html": None,
    "http://example.com/B.html": None,
    "": None,
}

LINK_EXTRACTION_CASES = {
    '<DIV id="BODYCONTENT"><A href="./B.html"/></DIV>': ["B"],
    '<div ID="bodyContent"><a href="./B.html"/></div>': [],
    '<span id="bodyContent"><a href="./B.html"/></span>': [],
    '<div id="bodyContent"><a HREF="./B.html"/><a name="x"/><!-- <a href="./C.html"/> --></div>': [],
    '<p><div id="bodyContent"><div/><div></div><a href="./B.html"/></div><a href="./C.html"/></p>': [
        "B"
    ],
    '<p><div id="bodyContent"/><a href="./B.html"/><div id="bodyContent"><a href="./C.html"/></div></p>': [
        "C"
    ],
    '<p><div id="bodyContent"><a href="./B.html"/></div>'
    '<div id="bodyContent"><a href="./C.html"/></div></p>': ["B", "C"],
    '<!DOCTYPE p SYSTEM "http://dtd.invalid/p.dtd"><p>&nbsp; & </p>': [],
    '<div id="bodyContent"><a href="./B.html"/><br></div>': None,
    "<p/><p/>": None,
    "<p>\x00</p>": None,
    "": None,
}


def test_extracts_link_targets_from_hrefs(frame):
    hrefs = frame("href string", zip(LINK_TARGET_CASES))
    assert (
        dict(
            collect_rows(
                hrefs.select("href", extract_link_target(decode_link(F.col("href"))))
            )
        )
        == LINK_TARGET_CASES
    )


def test_extracts_outlinks_from_html(frame):
    lines = frame(
        "line string",
        [(f"{case_id}:{html}",) for case_id, html in enumerate(LINK_EXTRACTION_CASES)],
    )
    outlinks_by_page = dict(collect_rows(page_outlinks(lines)))
    assert {
        html: outlinks_by_page.get(str(case_id))
        for case_id, html in enumerate(LINK_EXTRACTION_CASES)
    } == LINK_EXTRACTION_CASES


def test_container_id_is_configurable(frame):
    lines = frame("line string", [('A:<div id="Main"><a href="x"/></div>',)])
    assert accepted_pages(lines, container_id="main").first()["hrefs"] == ["x"]


def test_self_links_are_kept_only_when_repeated_and_enabled(frame):
    lines = frame(
        "line string",
        [
            (page_line("Once", "Once", "B"),),
            (page_line("Twice", "Twice", "B", "%54wice"),),
        ],
    )
    assert dict(collect_rows(page_outlinks(lines))) == {"Once": ["B"], "Twice": ["B"]}
    assert dict(collect_rows(page_outlinks(lines, keep_repeated_loop=True))) == {
        "Once": ["B"],
        "Twice": ["Twice", "B"],
    }


def test_pages_are_parsed_by_single_arrow_udf(frame):
    plan = get_physical_plan(
        distinct_links(to_link_list(page_outlinks(frame("line string", [("A:<p/>",)]))))
    )
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_reads_only_bz2_files_and_tolerates_invalid_utf8(spark, tmp_path):
    (tmp_path / "one.bz2").write_bytes(
        bz2.compress(page_line("A", "B").encode() + b"\nB:<p>\xff</p>\n")
    )
    (tmp_path / "two.bz2").write_bytes(bz2.compress(b"no colon\nC:<p/>"))
    (tmp_path / "notes.txt").write_text("D:<p/>")
    (tmp_path / "old.bz2.bak").write_text("E:<p/>")
    assert_same_rows(
        page_outlinks(read_page_dump(spark, str(tmp_path))),
        [("A", ["B"]), ("B", []), ("C", [])],
    )


def test_rejected_lines_are_quarantined(spark, frame, tmp_path):
    lines = [(1, "f", "A:<p/>"), (2, "f", None), (3, "g", "~:<p/>"), (4, "g", "B:<p>")]
    assert audit_dump(frame("dump_lines", lines), str(tmp_path)).count() == 4
    rejected_rows = [
        (*line, status)
        for line, status in zip(lines[1:], ["no_colon", "bad_name", "malformed"])
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), rejected_rows)
