"""Use DOM structure to distinguish unlabelled reader comments from an article's callouts, captions and steps."""

import re
from collections.abc import Iterator
from itertools import accumulate

from linkvox.llm.html_lines import Line

# A thread needs this many consecutive same-shape containers, each starting with a line short enough for a name or date.
MIN_THREAD_POSTS = 3
MAX_POST_HEADER_CHARS = 40
# Such containers belong to the surrounding text if it resumes after them with a line at least this long.
ARTICLE_RESUME_CHARS = 120
# Tags that authors use to label or quote content.
LABEL_TAGS = frozenset("caption dt figcaption pre summary th".split())

# Matches a numbered label such as "Step 2", a bare number, or text ending in a colon that is not an attribution.
_LABEL_TEXT_PATTERN = re.compile(
    r"(?:chapter|day|example|figure|no\.|part|question|rule|stage|step|table|tip|week) ?\d+\b.*"
    r"|\d{1,4}[.)]?|.*(?<!says)(?<!said)(?<!wrote):",
    re.IGNORECASE,
)
# Matches a heading that only introduces a comment section, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|one|reader|user) (?:comments?|repl(?:y|ies)|responses?)|comments|replies)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)


def find_post_headers(lines: list[Line]) -> set[Line]:
    """Return the header lines (author names or dates) of the posts in comment threads.

    Posts are same-shape siblings with no other text between them, each with prose after its header. Containers
    that all follow boilerplate are excluded, as they are more likely article sections separated by ads.
    """
    first_idx_by_container = {
        line.setting.container: i for i, line in reversed(list(enumerate(lines)))
    }
    prose_prefix_counts = [0, *accumulate(not _is_short(line) for line in lines)]
    runs: list[list[Line]] = []
    run_by_idx: dict[int, list[Line]] = {}
    for i, (line, sibling_idx) in enumerate(zip(lines, _iter_previous_siblings(lines))):
        run, context = run_by_idx.get(sibling_idx), line.setting
        if (
            first_idx_by_container[context.container] == i
            and context.name != "li"
            and _is_post_header(line)
        ):
            if not (
                run
                and run[0].setting.shape == context.shape
                and prose_prefix_counts[i] > prose_prefix_counts[sibling_idx]
            ):
                runs.append(run := [])
            run.append(line)
            run_by_idx[i] = run
        elif (
            run
            and context.container < run[0].setting.container
            and len(line.text) - line.linked >= ARTICLE_RESUME_CHARS
        ):
            run.clear()
    threads = (
        run
        for run in runs
        if len(run) >= MIN_THREAD_POSTS
        and not all(header.follows_furniture for header in run)
    )
    return {header for thread in threads for header in thread}


def find_comment_section_lines(lines: list[Line]) -> set[Line]:
    """Return the lines of each section that starts with a heading such as "2 comments" followed by at least one post.

    A section ends with the element containing both the heading and the first post, or at the next heading of the
    same or higher rank.
    """
    comment_lines = set()
    section_depth = None
    section_heading = ""
    for i, line in enumerate(lines):
        heading = line.setting.heading
        if section_depth is not None and (
            line.depth < section_depth or heading and heading <= section_heading
        ):
            section_depth = None
        if section_depth is None and heading and heading != "h1" and i + 2 < len(lines):
            post_header, post_body = lines[i + 1 : i + 3]
            if (
                _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
                and _is_post_header(post_header)
                and post_body.depth > post_header.depth
            ):
                section_depth = post_header.depth
                section_heading = heading
        if section_depth is not None:
            comment_lines.add(line)
    return comment_lines


def _iter_previous_siblings(lines: list[Line]) -> Iterator[int | None]:
    """For each line, yield the index of the first line in the previous sibling of the element it starts, or None."""
    stack: list[int] = []
    for i, line in enumerate(lines):
        while stack and lines[stack[-1]].depth > line.depth:
            stack.pop()
        yield stack[-1] if stack else None
        stack.append(i)


def _is_short(line: Line) -> bool:
    return len(line.text) <= MAX_POST_HEADER_CHARS and not line.is_sentence


def _is_post_header(line: Line) -> bool:
    context = line.setting
    is_label = (
        context.heading
        or context.name in LABEL_TAGS
        or context.container_name == "section"
    )
    return (
        _is_short(line)
        and not is_label
        and not _LABEL_TEXT_PATTERN.fullmatch(line.text)
    )
