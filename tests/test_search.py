"""Tests for tokenization and the search index. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from linkvox.functions import markup
from linkvox.operators.links.search import find_pages, extract_page_contents
from linkvox.plans.search_index import build_index
from tests.support import plain_links
from tests.support.built_tables import page_line
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

TOKENIZATION_CASES = {
    "Plain, plain PLAIN_text 42": {"plain", "text", "42"},
    "a<b>b</b>c<!-- not this -->d<?nor this?>e<![CDATA[nor <b>this</b>]]>f": set(
        "abcdef"
    ),
    "AT&T &amp; x&#233;y &am<i/>p; <img alt='no'/>": {"at", "t", "x", "y", "am", "p"},
    "ΟΔΟΣ ΟΔΟΣ.Α İ I E\N{COMBINING ACUTE ACCENT} É": {
        "οδος",
        "α",
        "i̇",
        "i",
        "e\N{COMBINING ACUTE ACCENT}",
        "é",
    },
    "x²y ٣ Ⅷ \U00010400\U0001f600z": {"x", "y", "٣", "\U00010428", "z"},
    "in</div>out<DIV id='BODYCONTENT'>again<div id='bodyContent'>deep</div></DIV><div>": {
        "in",
        "again",
        "deep",
    },
    "": set(),
}


def test_tokenizes_page_content_into_alphanumeric_words(frame):
    lines = [
        page_line(str(case_id), extra=html)
        for case_id, html in enumerate(TOKENIZATION_CASES)
    ]
    invalid_lines = [
        None,
        "",
        "no colon",
        "empty:",
        page_line("Talk~A", extra="word"),
        page_line("Broken", extra="<b>"),
    ]
    actual = collect_rows(
        extract_page_contents(frame("line string", zip(lines + invalid_lines)))
    )
    assert [set(words) for *_, words in sorted(actual)] == list(
        TOKENIZATION_CASES.values()
    )
    assert list(map(plain_links.content_words, lines)) == list(
        TOKENIZATION_CASES.values()
    )


@pytest.fixture
def wiki(frame, tmp_path, many_tasks, as_if_huge):
    """Return a search index of pages that share a common word, and their reference ranks."""
    links = [(f"p{page}", f"p{page // 3}") for page in range(1, 60)]
    lines = [
        page_line(src, dst, extra=f"all {'odd' if int(src[1:]) % 2 else 'even'}")
        for src, dst in links
    ]
    lines += [lines[0], page_line("p2", extra="all odd")]
    return build_index(
        frame("line string", zip(lines)), str(tmp_path)
    ), plain_links.pagerank([], links)


def test_index_and_search_results_are_ordered_by_rank(wiki):
    index, ranks = wiki
    del ranks["p0"]
    assert_same_rows(
        index.filter("word = 'all'").select("position", "page", "rank"),
        plain_links.top(ranks),
    )
    assert_same_rows(
        top_df := find_pages(index, "ALL, all", count=3), plain_links.top(ranks, 3)
    )
    assert "EqualTo(word,all)" in get_physical_plan(top_df)
    assert_same_rows(find_pages(index, "odd even"), [(1, "p2", ranks["p2"])])
    assert (
        find_pages(index, "all absent").isEmpty() and find_pages(index, "?").isEmpty()
    )


def test_batch_parsing_bounds_peak_python_memory():
    documents = pa.array(["word " * 400] * 5_000)
    tracemalloc.start()
    try:
        assert markup._parse_in_batches(documents, str.lower, pa.string()).equals(
            documents
        )
        assert tracemalloc.get_traced_memory()[1] < documents.nbytes / 10
    finally:
        tracemalloc.stop()
