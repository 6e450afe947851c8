"""Extract the main text of web pages using line-based text density."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from linkvox.llm.batches import with_computed_columns
from linkvox.llm.documents import text_or_empty
from linkvox.llm.html_lines import (
    SUSPECTED_BOILERPLATE_WEIGHT,
    Line,
    ElementContext,
    parse_page_lines,
)
from linkvox.llm.html_threads import find_comment_section_lines, find_post_headers

# Lines above this link density count as navigation and add nothing to a window's sum.
LINK_DENSITY_THRESHOLD = 0.7
# Spans and declared articles with less than this fraction of the largest one's text are minor content.
MINOR_CONTENT_RATIO = 0.3
# Suspected boilerplate at a heading is a page wrapper if the text outside it is below this fraction of its own, and it
# contains a declared article, this many characters, or the most text under an only partly suspicious class or id.
WRAPPED_CONTENT_RATIO = 0.1
WRAPPED_CONTENT_CHARS = 200
# Minimum number of consecutive links, with no words between them, that count as a menu.
MENU_LINK_THRESHOLD = 2

LineProfile = list[Line | None]
Span = tuple[int, int]


def extract_main_text(
    pages: DataFrame, window: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Add a `text` column with the article in `html`: one block per line, entities decoded, whitespace collapsed.

    Stripping the markup leaves lines of text, with empty lines in place of containers, menus and explicit boilerplate.
    A class or id such as `sidebar` only down-weights an element's text, which is dropped if its weighted length is
    below `surge_chars`. Weighted lengths are summed over a sliding window of `window` lines. A span starts where the
    sum reaches `surge_chars`, or the page's maximum if lower, and ends where it drops to zero. Spans that are small
    relative to the title span or the largest span are dropped. A span after the title must outweigh the title span,
    unless only boilerplate separates it from the article or it continues in the same container.

    An `article` or `main` element is a hint: spans break at its boundaries, and a span outside it must far outweigh
    those inside. Inside it, spans are detected as usual, and small spans and comment threads around the text are
    dropped. However, a span in an `article` is never too small if it has a full sentence, a code block or a table
    with headers. Posts under a heading such as "2 comments" are dropped on every page.

    Null, empty and textless pages yield an empty string. Malformed markup is parsed on a best-effort basis, and pages
    are never truncated. Spans of equal size are all kept. Rows are processed independently without a shuffle, so
    duplicates are preserved and an empty DataFrame stays empty. An existing `text` column is overwritten.
    """
    if window < 1:
        raise ValueError("the window must have at least one line")

    def extract(batch: pa.RecordBatch) -> dict:
        return {
            "text": [
                extract_page_text(page, window, surge_chars)
                for page in batch["text"].to_pylist()
            ]
        }

    return with_computed_columns(
        pages, lambda: extract, "text string", text=text_or_empty("html")
    )


def extract_page_text(page: str, window: int, surge_chars: int) -> str:
    """Extract the main text of a single HTML page."""
    content = _filter_content_lines(
        _restore_wrapper_weights(parse_page_lines(page)), surge_chars
    )
    articles = _select_declared_articles(content)
    post_headers = find_post_headers(content)
    profile = _build_line_profile(content, articles, post_headers, window)
    lengths = [
        (
            _effective_length(line) + surge_chars * _is_strong_content(line, articles)
            if line
            else 0
        )
        for line in profile
    ]
    article_mask = [bool(line) and line.setting.article in articles for line in profile]
    inside_spans = list(
        find_dense_spans(
            [length * is_inside for length, is_inside in zip(lengths, article_mask)],
            window,
            surge_chars,
        )
    )
    outside_spans = [
        span
        for span in find_dense_spans(lengths, window, surge_chars)
        if not any(article_mask[slice(*span)])
    ]
    if inside_spans:
        outside_spans = [
            span
            for span in outside_spans
            if any(
                line.setting.weight > SUSPECTED_BOILERPLATE_WEIGHT
                for line in _get_span_lines(profile, span)
            )
        ]
    thread_spans = {
        span
        for span in inside_spans + outside_spans
        if _first_non_heading_line(_get_span_lines(profile, span)) in post_headers
    }
    selected = list(_find_declared_spans(profile, inside_spans, thread_spans))
    min_length = (
        sum(
            _effective_length(line)
            for span in selected
            for line in _get_span_lines(profile, span)
        )
        / MINOR_CONTENT_RATIO
    )
    selected += [
        span
        for span in _select_main_spans(profile, outside_spans, thread_spans)
        if _max_container_length(_get_span_lines(profile, span)) >= min_length
    ]
    return "\n".join(
        line.text
        for span in sorted(selected)
        for line in _get_span_lines(profile, span)
    )


def find_dense_spans(
    lengths: list[int], window: int, surge_chars: int
) -> Iterator[Span]:
    """Yield the `(start, stop)` line range of each run of nonzero window sums that reaches the density threshold."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths) + 1)
    ]
    threshold = max(min(surge_chars, max(window_sums)), 1)
    start, reached_threshold = 0, False
    for i, total in enumerate(window_sums):
        reached_threshold |= total >= threshold
        if total == 0:
            if reached_threshold:
                yield start, i
            start, reached_threshold = i + window, False


def _restore_wrapper_weights(lines: list[Line]) -> list[Line]:
    """Restore full weight to apparent boilerplate that wraps the page, such as an enclosing form or unclosed menu."""
    sizes = _sum_lengths_by(
        [line for line in lines if not _is_title(line)], "furniture", _non_link_length
    )
    largest_id = max(sizes, key=sizes.get, default=0)
    for prev_line, line in pairwise(lines[:1] + lines):
        context, size = line.setting, sizes[line.setting.furniture]
        is_likely_wrapper = (
            context.weight > SUSPECTED_BOILERPLATE_WEIGHT
            and context.furniture == largest_id
        )
        if context.furniture and (
            context.heading or _is_title(prev_line) and is_likely_wrapper
        ):
            max_ratio = (
                WRAPPED_CONTENT_RATIO
                if _is_title(line)
                else min(WRAPPED_CONTENT_RATIO, context.weight)
            )
            if sizes[0] < max_ratio * size and (
                size >= WRAPPED_CONTENT_CHARS
                or context.article > context.furniture
                or is_likely_wrapper
            ):
                return [
                    (
                        _with_full_weight(other)
                        if other.setting.furniture == context.furniture
                        else other
                    )
                    for other in lines
                ]
    return lines


def _with_full_weight(line: Line) -> Line:
    return line._replace(setting=line.setting._replace(weight=1.0, furniture=0))


def _filter_content_lines(lines: list[Line], surge_chars: int) -> list[Line]:
    """Drop menus, comment sections, and boilerplate or bylines below the density threshold, recording them as gaps."""
    comments = find_comment_section_lines(lines)
    boilerplate_lengths = _sum_lengths_by(
        [line for line in lines if line.setting.furniture],
        "furniture",
        _effective_length,
    )
    byline_lengths = _sum_lengths_by(
        [line for line in lines if line.setting.is_byline],
        "container",
        _effective_length,
    )

    def is_below_threshold(context: ElementContext) -> bool:
        is_short_byline = (
            context.is_byline
            and not context.heading
            and SUSPECTED_BOILERPLATE_WEIGHT * byline_lengths[context.container]
            < surge_chars
        )
        return (
            is_short_byline
            or context.furniture > 0
            and boilerplate_lengths[context.furniture] < max(surge_chars, 1)
        )

    content, gap, depth = [], 0, math.inf
    for is_link_only, group in groupby(lines, _has_only_links):
        run = list(group)
        is_menu = (
            is_link_only and sum(line.links for line in run) >= MENU_LINK_THRESHOLD
        )
        for line in run:
            depth = min(depth, line.depth)
            if (
                is_menu
                or is_below_threshold(line.setting)
                or comments
                and line in comments
            ):
                gap += line.gap + 1
            else:
                content.append(
                    line._replace(gap=gap + line.gap, depth=depth) if gap else line
                )
                gap, depth = 0, math.inf
    return content


def _build_line_profile(
    content: list[Line], articles: set[int], post_headers: set[Line], window: int
) -> LineProfile:
    """Return the page's lines in order, with None for each empty line.

    Containers with the same pattern have no gap between their lines. Inside a declared article, neither do
    single-line containers with the same shape, and a full-window gap precedes each post. Suspected boilerplate gets
    one extra empty line, unless it has the same shape as its neighbour in a declared article. Matching sections
    under a title have no gap between them.
    """
    line_counts = Counter(line.setting.container for line in content)
    continuation_headings = set(_find_continuation_headings(content))

    def count_empty_lines(prev_line: Line, line: Line) -> int:
        prev_context = prev_line.setting
        context = line.setting
        in_article = prev_context.article in articles or context.article in articles
        if in_article and prev_context.article != context.article:
            return window
        same_shape = in_article and prev_context.shape == context.shape
        if (
            prev_context.pattern == context.pattern
            or same_shape
            and line_counts[prev_context.container]
            == line_counts[context.container]
            == 1
        ):
            return 0
        if line in continuation_headings:
            return 0
        if in_article and line in post_headers:
            return window
        return min(
            line.gap + (prev_context.furniture != context.furniture and not same_shape),
            window,
        )

    profile = content[:1]
    for prev_line, line in pairwise(content):
        profile += [*[None] * count_empty_lines(prev_line, line), line]
    return profile


def _find_continuation_headings(content: list[Line]) -> Iterator[Line]:
    """Yield headings with the same level and shape as an earlier one, within the container of a title and its text."""
    seen, depth = set(), math.inf
    for prev_line, line in pairwise(content):
        context = line.setting
        if (
            _is_title(prev_line)
            and context.container == prev_line.setting.container
            and context.container_name != "body"
        ):
            seen, depth = set(), line.depth
        if line.depth < depth:
            depth = math.inf
        elif context.heading:
            if (context.heading, context.shape) in seen:
                yield line
            seen.add((context.heading, context.shape))


def _find_declared_spans(
    profile: LineProfile, spans: list[Span], thread_spans: set[Span]
) -> Iterator[Span]:
    """Yield spans covering each declared article's text, from its first significant span to its last."""
    lines_by_span = {span: _get_span_lines(profile, span) for span in spans}
    for _, group in groupby(spans, lambda span: lines_by_span[span][0].setting.article):
        article_spans = list(group)
        lengths = {
            span: sum(map(_effective_length, lines_by_span[span]))
            for span in article_spans
            if span not in thread_spans
        }
        min_length = MINOR_CONTENT_RATIO * max(lengths.values(), default=0)
        significant = [
            span
            for span in lengths
            if lengths[span] >= min_length
            or any(map(_is_article_content, lines_by_span[span]))
        ]
        main_containers = {
            container
            for span in significant
            for container in _find_paragraph_containers(lines_by_span[span])
        }
        significant += [
            span
            for span in lengths
            if main_containers & _find_paragraph_containers(lines_by_span[span])
        ]
        # Treat an apparent comment thread as the main text if everything else is just headings.
        if not any(
            _first_non_heading_line(lines_by_span[span]) for span in significant
        ):
            significant = article_spans
        significant += [
            span for span in article_spans if any(map(_is_title, lines_by_span[span]))
        ]
        *leading_spans, last_span = article_spans[
            article_spans.index(min(significant)) : article_spans.index(
                max(significant)
            )
            + 1
        ]
        for prev_span, next_span in pairwise([*leading_spans, last_span]):
            yield from [prev_span, *_find_text_between(profile, prev_span, next_span)]
        yield (
            _trim_trailing_heading(profile, last_span)
            if thread_spans & set(article_spans[article_spans.index(last_span) + 1 :])
            else last_span
        )


def _trim_trailing_heading(profile: LineProfile, span: Span) -> Span:
    """Drop a span's trailing non-title heading, if any, since it belongs to the comment thread that follows."""
    last_idx = max(i for i in range(*span) if profile[i])
    return (
        (span[0], last_idx)
        if profile[last_idx].setting.heading and not _is_title(profile[last_idx])
        else span
    )


def _select_main_spans(
    profile: LineProfile, spans: list[Span], thread_spans: set[Span]
) -> list[Span]:
    """Select the title span, its continuations and any spans that outweigh it.

    If there is no title, select the largest span and those of comparable size.
    """
    lines_by_span = {span: _get_span_lines(profile, span) for span in spans}
    sizes = {
        span: _max_container_length(span_lines)
        for span, span_lines in lines_by_span.items()
    }
    min_length = MINOR_CONTENT_RATIO * max(sizes.values(), default=0)
    title_span = next(
        (span for span in spans if any(map(_is_title, lines_by_span[span]))), None
    )
    if not title_span:
        return [span for span in spans if sizes[span] >= min_length]

    title_span_length = sum(map(_effective_length, lines_by_span[title_span]))
    min_length, is_continuation, main_containers = (
        max(title_span_length, min_length),
        True,
        _find_paragraph_containers(lines_by_span[title_span]),
    )
    selected = [
        *(
            span
            for span in spans
            if span < title_span and MINOR_CONTENT_RATIO * sizes[span] >= min_length
        ),
        title_span,
    ]
    for prev_span, span in pairwise(spans[spans.index(title_span) :]):
        is_continuation = (
            is_continuation
            and _is_separated_by_boilerplate(profile, prev_span, span)
            and span not in thread_spans
        )
        if (
            is_continuation
            and sizes[span] >= MINOR_CONTENT_RATIO * title_span_length
            or main_containers & _find_paragraph_containers(lines_by_span[span])
        ):
            selected += [*_find_text_between(profile, selected[-1], span), span]
        elif sizes[span] >= min_length:
            selected.append(span)
            is_continuation = True
    return selected


def _find_paragraph_containers(span_lines: list[Line]) -> set[int]:
    """Return the IDs of the containers, other than `body`, in which a span has full-sentence paragraphs."""
    return {
        line.setting.container
        for line in span_lines
        if _is_prose(line) and line.setting.container_name != "body"
    }


def _is_separated_by_boilerplate(
    profile: LineProfile, prev_span: Span, next_span: Span
) -> bool:
    """Return whether there is at least one gap between two spans and every such gap contained boilerplate."""
    lines_after_gaps = [
        line
        for prev_line, line in pairwise(profile[prev_span[1] - 1 : next_span[0] + 1])
        if line and not prev_line
    ]
    return bool(lines_after_gaps) and all(
        line.follows_furniture for line in lines_after_gaps
    )


def _find_text_between(
    profile: LineProfile, prev_span: Span, next_span: Span
) -> list[Span]:
    """Return a single-line span for each line of text between two spans, excluding navigation."""
    return [
        (i, i + 1)
        for i in range(prev_span[1], next_span[0])
        if profile[i] and _effective_length(profile[i])
    ]


def _first_non_heading_line(span_lines: list[Line]) -> Line | None:
    """Return the first line that is not a heading, or None."""
    return next((line for line in span_lines if not line.setting.heading), None)


def _get_span_lines(profile: LineProfile, span: Span) -> list[Line]:
    return list(filter(None, profile[slice(*span)]))


def _max_container_length(span_lines: list[Line]) -> int:
    """Return the effective text length of a span's largest container.

    Only the largest counts because comment threads and teasers spread their text over many containers.
    """
    return max(_sum_lengths_by(span_lines, "container", _effective_length).values())


def _sum_lengths_by(
    lines: list[Line], field: str, length_fn: Callable[[Line], int]
) -> Counter:
    sums = Counter()
    for line in lines:
        sums[getattr(line.setting, field)] += length_fn(line)
    return sums


def _has_only_links(line: Line) -> bool:
    """Return whether a line is all link text, excluding headings and sentences, which are never menu items."""
    is_linked = line.linked > 0 and line.linked >= sum(map(str.isalnum, line.text))
    return is_linked and not line.setting.heading and not line.is_sentence


def _is_title(line: Line) -> bool:
    return line.setting.heading == "h1"


def _is_prose(line: Line) -> bool:
    return (
        line.setting.name == "p"
        and not line.setting.furniture
        and _effective_length(line) > 0
        and line.is_sentence
    )


def _is_article_content(line: Line) -> bool:
    """Return whether a line is a sentence, code block or table header inside an `article`."""
    context = line.setting
    is_code_or_table = (
        context.name in ("pre", "th")
        and not context.furniture
        and _effective_length(line) > 0
    )
    return (
        context.article > 0
        and not context.is_region
        and (is_code_or_table or _is_prose(line))
    )


def _is_strong_content(line: Line, articles: set[int]) -> bool:
    """Return whether a line should meet the density threshold regardless of its length.

    Definite article content and titles qualify, except linked titles outside an article, which are often site names.
    """
    in_article = line.setting.article in articles
    return (
        in_article
        and _is_article_content(line)
        or _is_title(line)
        and (in_article or not line.linked)
    )


def _select_declared_articles(content: list[Line]) -> set[int]:
    """Return the IDs of declared articles that are titled or among the largest; empty if all are small and untitled."""
    sizes = _sum_lengths_by(content, "article", _effective_length)
    outside_size = sizes.pop(0, 0)
    titled_articles = {line.setting.article for line in content if _is_title(line)} - {
        0
    }
    max_size = max(sizes.values(), default=0)
    if max_size < MINOR_CONTENT_RATIO * outside_size and not titled_articles:
        return set()
    min_length = max(
        1,
        MINOR_CONTENT_RATIO * max_size,
        *(sizes[article] for article in titled_articles)
    )
    return titled_articles | {
        article for article, size in sizes.items() if size >= min_length
    }


def _effective_length(line: Line) -> int:
    """Return the weighted length that a line contributes to a window's sum."""
    return math.ceil(line.setting.weight * _non_link_length(line))


def _non_link_length(line: Line) -> int:
    """Count a line's non-link characters. Navigation counts as zero, and a title counts in full."""
    if _is_title(line):
        return len(line.text)
    return (
        0
        if line.linked > LINK_DENSITY_THRESHOLD * len(line.text)
        else len(line.text) - line.linked
    )
