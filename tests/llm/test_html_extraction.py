"""Tests for HTML main text extraction. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkvox.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    find_dense_spans,
)
from linkvox.llm.html_lines import KEYWORD_WEIGHTS
from tests.llm.corpus import generate_text
from tests.llm.plain import line_block_text
from tests.support.compare import get_physical_plan, collect_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 14)
COMMENT = generate_text(4, 150)
MENU = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))
BODY = f"<h1>Title</h1><p>{FIRST}<p>No.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nNo.\n{SECOND}\nEnd."
SHORT_MENU = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"
THREAD = "<div>" + f"<div><b>Name</b><p>{FIRST}</p></div>" * 9 + "</div>"


def extract_text(page: str) -> str:
    return extract_page_text(page, window=3, surge_chars=80)


def test_dense_span_extends_from_start_of_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 0, 40, 50, 0, 0, 3, 0, 0, 0, 20, 0, 0, 0, 90]
    assert list(find_dense_spans(lengths, window=3, surge_chars=80)) == [
        (4, 11),
        (18, 19),
    ]
    assert list(find_dense_spans([0, 7, 0, 0, 0, 2], window=3, surge_chars=80)) == [
        (0, 2)
    ]


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<head><title>Tab</title><body><header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article>"
        f"<aside>{COMMENT}</aside><footer>{ASIDE}",
        f"<div><div><ul>{MENU}</ul></div><div>{ASIDE}</div></div><div><div>{BODY}</div></div><div><div>{ASIDE}",
        f"<div>{ASIDE}</div><div>{BODY}</div><div>{ASIDE}</div>",
        f'<div id="cookie-bar">{FIRST}</div><div class="post has-comments">{BODY}</div><div id=comments><p>{COMMENT}',
        f"<main><article>{BODY}</article><section><h2>Readers say</h2><p>{ASIDE}</p></section></main>",
        f"<main>{BODY.replace('<p>No.', f'<div class=ad><div><p>{ASIDE}</div></div><p>No.')}<form>{ASIDE}</form>",
        f"<article><header><h1>Title</h1><p>By Someone</p></header>{BODY.partition('</h1>')[2]}<footer>Tags</footer>",
        f"<div class=a>{BODY}</div><div class=b>"
        + f"<div class=c><b>Name</b><p>{FIRST}</p></div>" * 9,
        "<div class=a>"
        + "".join(
            f"<div class=b><div class=c><p>{line}</div></div>"
            for line in ARTICLE.split("\n")
        ),
        f"<div>{BODY.replace('<p>End.', f'<aside><div><p>{ASIDE}</div></aside><p>End.')}</div>",
        f"<article>{BODY}</article><article><h3>Next</h3>{ASIDE}</article>",
        f"<article>{BODY}</article><section><article><p>{FIRST}</article><article><p>{SECOND}</article>",
        f"<body><nav><ul>{MENU}</ul><article>{BODY}</article><footer>{ASIDE}",
        f"<form><div>{BODY}</div><div class=comments>{COMMENT}</div></form>",
        f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td class=footer>{ASIDE}</table>",
        f"<body class='sidebar-left'><form><div class='sidebar-layout'><article>{BODY}</article></div></form>",
        f'<script>var t="</p>{ASIDE}"</script><!-- <p>{ASIDE} -->{BODY}<p hidden>{ASIDE}<STYLE>{COMMENT}',
        "".join(f"<div><div>{block}</div></div>" for block in ARTICLE.split("\n")).join(
            ["<main>", "</main>"]
        ),
        "".join(f"<div>{block}</div>" for block in ARTICLE.split("\n")),
    ],
    ids=lambda page: page[:25],
)
def test_extracts_only_article_text(page):
    assert extract_text(page) == ARTICLE


@pytest.mark.parametrize(
    "advert", ["<div class=ad>x</div>", "<div class=ad><img src=x></div>"]
)
@pytest.mark.parametrize(
    "parts", [[SECOND], [SECOND, FIRST], ["Yes.", ASIDE, SECOND]], ids=len
)
@pytest.mark.parametrize("rest", ["", f"<div><p>{ASIDE}</p></div>", THREAD], ids=len)
def test_keeps_full_article_when_split_by_ads(advert, parts, rest):
    page = advert.join(
        [f"<div>{BODY}</div>", *(f"<div><p>{part}</p></div>" for part in parts), rest]
    )
    assert extract_text(page) == "\n".join([ARTICLE, *parts])


@pytest.mark.parametrize(
    "region", ["<main>{}</main>", "<div role=main>{}</div>", "<article>{}</article>"]
)
@pytest.mark.parametrize(
    "other",
    [
        f"<div><div>{ASIDE}</div></div>",
        "<div><div>Print</div></div>",
        THREAD,
        SHORT_MENU,
        "<p><a>Up</a> | <a>On</a>",
    ],
    ids=len,
)
def test_removes_unlabelled_boilerplate_inside_semantic_element(region, other):
    assert extract_text(region.format(f"{other}<div>{BODY}</div>{other}")) == ARTICLE


@pytest.mark.parametrize(
    "comments",
    [
        THREAD,
        "<section><h2>Readers say</h2>" + f"<div><b>Name</b><p>{FIRST}.</p></div>" * 3,
        "<div>" + f"<div class=c><p>Name, Monday</p><p>{ASIDE}.</p></div>" * 4,
        "<h3>Three replies</h3>" + f"<div><p>Name</p><p>{ASIDE}.</p></div>" * 3,
        f"<article><header>Name</header><p>{ASIDE}.</p></article>" * 2,
        f"<section id=comments><h2>Comments</h2><div class=comment><p>{COMMENT}.</p></div>",
    ],
    ids=len,
)
def test_removes_trailing_comments(comments):
    assert extract_text(f"<article>{BODY}{comments}</article>") == ARTICLE


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    ("box", "label"),
    [
        ("<div class=step><b>{}</b><p>{}</p></div>", "Step {}"),
        ("<div class=item><span>{}</span><p>{}</p></div>", "{}."),
        ("<div class=term><b>{}</b><p>{}</p></div>", "Speed {}:"),
        ("<section><p><b>{}</b></p><p>{}</p></section>", "Topic {}"),
        (
            "<div class=row><figure><img src=x><figcaption>{}</figcaption></figure><p>{}</p></div>",
            "Harbour {}",
        ),
        ("<details><summary>{}</summary><p>{}</p></details>", "Shipping {}"),
        ("<div class=highlight><pre>{}</pre></div><p>{}</p>", "x = {}"),
        ("<div><div><div><pre>{}</pre></div></div></div><p>{}</p>", "x = {}"),
        ("<div class=picture><img src=x><p>{}</p></div><p>{}</p>", "Photo {}"),
        ("<div class=subhead>{}</div><p>{}</p>", "Topic {}"),
        ("<div class=subhead><p>{}</div><div class=text><p>{}</p></div>", "Topic {}"),
        ("<ul><li><b>{}</b><p>{}</p></li></ul>", "Topic {}"),
        ("<section><h2>{}</h2><div><p>{}</p></div></section>", "Topic {}"),
        ("<section><header><h2>{}</h2></header><p>{}</p></section>", "Topic {}"),
        ("<div><div><h2>{}</h2><p>{}</p></div></div>", "Topic {}"),
    ],
)
def test_labelled_blocks_are_not_treated_as_comments(tag, box, label):
    parts = [(label.format(i), f"{generate_text(10 + i, 30)}.") for i in (1, 2, 3)]
    page = f"<{tag}>{BODY}{''.join(box.format(*part) for part in parts)}</{tag}>"
    assert extract_text(page) == "\n".join([ARTICLE, *map("\n".join, parts)])


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>"])
def test_blocks_followed_by_article_text_are_not_treated_as_comments(around):
    cards = around.format(f"<div><b>Name</b><p>{ASIDE}.</p></div>" * 3)
    page = f"<article>{BODY}{cards}<p>{SECOND}.</p></article>"
    assert extract_text(page) == "\n".join(
        [ARTICLE, *["Name", f"{ASIDE}."] * 3, f"{SECOND}."]
    )


@pytest.mark.parametrize(
    "exhibit", ["<div><pre>a<br>1</pre></div>", "<table><tr><th>a<td>1</table>"]
)
def test_keeps_trailing_code_blocks_and_tables(exhibit):
    assert (
        extract_text(
            f"<article>{BODY}{f'<div><div>{exhibit}</div></div>' * 3}</article>"
        )
        == ARTICLE + "\na\n1" * 3
    )


def test_removes_block_outside_title_container_despite_matching_heading():
    section, sidebar = (
        f"<div><div><h2>Part</h2><p>{text}.</p></div></div>" for text in (SECOND, ASIDE)
    )
    assert (
        extract_text(f"<div>{BODY}{section}</div><div>{sidebar}</div>")
        == f"{ARTICLE}\nPart\n{SECOND}."
    )


def test_stanzas_are_not_treated_as_comments():
    page = f"<article>{BODY}{'<div class=stanza>A short verse<br>and another</div>' * 3}</article>"
    assert extract_text(page) == ARTICLE + "\nA short verse\nand another" * 3


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    "comments",
    [
        "<h3>3 comments</h3><ol>"
        + f"<li><b>Name</b><p>{ASIDE}.</p></li>" * 3
        + "</ol>",
        "<section><h2>Comments (2)</h2>"
        + f"<div><p>Name says:</p><p>{FIRST}.</p></div>" * 2
        + "</section>",
        f"<h2>One Reply</h2><div><div><p>Name</p><p>Monday</p></div><p>{COMMENT}.</p></div>",
    ],
    ids=len,
)
def test_removes_comments_under_comment_heading_regardless_of_count(tag, comments):
    assert extract_text(f"<{tag}>{BODY}{comments}</{tag}>") == ARTICLE


def test_comment_removal_stops_at_next_section():
    page = f"<article>{BODY}<h2>Comments</h2><div><b>Name</b><p>{ASIDE}.</p></div><h2>Update</h2><p>{SECOND}.</p>"
    assert extract_text(page) == f"{ARTICLE}\nUpdate\n{SECOND}."


@pytest.mark.parametrize(
    "opening", ["<p>Use them.</p>", "<pre># why</pre>", "<ul><li>short</li></ul>"]
)
def test_keeps_article_section_titled_comments(opening):
    lines = extract_text(
        f"<article>{BODY}<h2>Comments</h2>{opening}<p>{SECOND}.</p></article>"
    ).split("\n")
    assert len(lines) == 8 and lines[5::2] == ["Comments", f"{SECOND}."]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "mark",
    ["id=related-work", "id=social-impact", "id=binary-search", "class=advertising"],
)
@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_section_with_boilerplate_keyword_in_id_or_class(around, mark, tag):
    section = f"<{tag} {mark}><h2 id=search>Part</h2><p>{FIRST}</p></{tag}>"
    assert (
        extract_text(around.format(f"{BODY}{section}")) == f"{ARTICLE}\nPart\n{FIRST}"
    )


def test_keeps_short_section_with_boilerplate_keyword_in_anchor():
    page = f"<article>{BODY}<section id=related-work><h2>Part</h2><p>A <i class=search-term>term</i></section>"
    assert extract_text(page) == f"{ARTICLE}\nPart\nA term"


@pytest.mark.parametrize(
    "layout",
    ["<{}><h2>Title</h2>", "<h1>Title</h1><{}>", "<article><h1>Title</h1><{}>"],
)
def test_single_wrapper_keyword_does_not_remove_article(layout):
    class_names = [
        "content-sidebar-wrap",
        "layout-sidebar-right",
        *(f"{keyword}-layout" for keyword in KEYWORD_WEIGHTS),
    ]
    for wrapper in [
        "form",
        "div id=sidebar",
        *(f"div class={name}" for name in class_names),
    ]:
        page = f"<nav>{MENU}</nav>{layout.format(wrapper)}<p>{FIRST}</p><div class=ad>{ASIDE}</div><p>{SECOND}</p>"
        assert extract_text(page) == f"Title\n{FIRST}\n{SECOND}", wrapper


@pytest.mark.parametrize("window", [1, 2, 3, 5])
@pytest.mark.parametrize("surge_chars", [1, 300, 10**9])
def test_unlabelled_pages_match_line_block_reference(window, surge_chars):
    for seed in range(100):
        rng, page = random.Random(seed), ""
        for block in range(rng.randint(1, 8)):
            sizes = [rng.choice([12, 15, 60]) for _ in range(rng.randint(1, 4))]
            paragraphs = "".join(
                f"<p>{generate_text(rng.random(), size)}.</p>" for size in sizes
            )
            depth = rng.randint(1, 3)
            links = rng.choice(["", "", SHORT_MENU])
            page += (
                f"<div class=b{block}>" * depth + paragraphs + "</div>" * depth + links
            )
        assert extract_page_text(page, window, surge_chars) == line_block_text(
            page, window, surge_chars
        )


def test_window_size_applies_inside_article_element():
    page = f"<article><div>{BODY}</div><div><div>{ASIDE}</div></div></article>"
    assert [extract_page_text(page, window, 80) for window in (3, 6)] == [
        ARTICLE,
        f"{ARTICLE}\n{ASIDE}",
    ]


@pytest.mark.parametrize(("tag", "end"), [("main", []), ("article", ["End."])])
def test_keeps_text_across_dissimilar_containers_in_semantic_element(tag, end):
    parts = [FIRST, "No.", ASIDE, SECOND, *end]
    body = "".join(
        f"<div class=part{i}><div><p>{part}</div></div>" for i, part in enumerate(parts)
    )
    assert extract_text(f"<{tag}><h1>Title</h1>{body}</{tag}>") == "\n".join(
        ["Title", *parts]
    )


def test_keeps_much_longer_text_outside_article_element():
    page = (
        f"<article><h1>Title</h1><p>Lead.</p></article><div><p>{FIRST}<p>{SECOND}</div>"
    )
    assert extract_text(page) == f"Title\nLead.\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#x1F600;&nbsp;&copy; 1 < 2<br>d</p>",
            "a bc &lt; \U0001f600 © 1 < 2\nd",
        ),
        (
            '<p title="a>b">See <a href=x/>this</a> page<button>Share</button> now</p>',
            "See this page now",
        ),
        (
            "<article><h1>A</h1><p><a href=x>Source</a></p><p>B</article><div>Longer than all</div>",
            "A\nSource\nB",
        ),
        (
            "<article><h1><a href=x>Linked title</a></h1><p>B</p><p><a href=y>Next page</a>",
            "Linked title\nB",
        ),
        ('<pre><span class="comment"># why</span>\nx = 1</pre>', "# why x = 1"),
        (
            f"<div><div><h1>A</h1><p>{ASIDE}</div></div><div><div><p>{FIRST}",
            f"A\n{ASIDE}\n{FIRST}",
        ),
        (
            f"<div class=masthead><h1>Site</h1>Motto</div><div><p>A</div><div id=comments>{COMMENT}",
            "A",
        ),
        (
            f"<div><div>{ASIDE}</div></div><div><h1>A</h1><p>{generate_text(5, 6)}",
            f"A\n{generate_text(5, 6)}",
        ),
        (
            f"<h1>A</h1><div class=layout-sidebar-right><p>{ASIDE}</p></div>",
            f"A\n{ASIDE}",
        ),
        (
            f"<div><h1>A</h1><p>{ASIDE}</div><div id=comments><h3>Comments</h3><p>{COMMENT}<p>{FIRST}",
            f"A\n{ASIDE}",
        ),
        (f"<div class=ad>{COMMENT}</div><article><h1>A</h1><p>B</article>", "A\nB"),
        (
            f"<form><div class=site-header><h2>Site</h2></div><div><h2>A</h2><p>{SECOND}</div></form>",
            f"A\n{SECOND}",
        ),
        (
            "<h1>A</h1><p><a>It is so</a>, or <a>it is not</a>.<p>B",
            "A\nIt is so, or it is not.\nB",
        ),
        (f"<nav>{FIRST}</nav><ul>{MENU}</ul>", ""),
    ],
    ids=lambda value: value[:25],
)
def test_extracts_blocks_with_decoded_entities_and_collapsed_whitespace(page, text):
    assert extract_text(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <a> </a> <nav> <article> <h1> </b> <td> < > = " & x'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(tokens):
    text = extract_text(" ".join(tokens))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x</i>", "<a ", '<a b="', "<!--", "<script>", "&"]
)
def test_pathological_markup_takes_linear_time(unit):
    start = time.process_time()
    extract_text(unit * 50_000)
    assert time.process_time() - start < 5


def test_long_comment_thread_takes_linear_time():
    def time_extraction(num_comments: int) -> float:
        start = time.process_time()
        assert (
            extract_text(
                f"<article>{BODY}{'<div>Name<p>Well said.</div>' * num_comments}"
            )
            == ARTICLE
        )
        return time.process_time() - start

    assert time_extraction(20_000) < 40 * time_extraction(2_000)


def test_extracts_edge_case_pages_without_shuffle(cluttered):
    rows = [(1, None), (2, ""), (None, BODY), (None, BODY), (3, BODY * 2_000)]
    result = extract_main_text(
        cluttered(rows, "page_id long, html string").withColumnRenamed("spans", "text")
    )
    assert collect_rows(result.select("text")) == list(
        zip(["", "", ARTICLE, ARTICLE, "\n".join([ARTICLE] * 2_000)])
    )
    assert "Exchange" not in get_physical_plan(result)
