"""Strip the markup from a web page, producing one line per block of text."""

import html
import math
import re
from collections import Counter
from itertools import count
from typing import NamedTuple

# Tags grouped by their effect on the text: raw (skipped), void (never closed), inline, paragraph-level
# and boilerplate. Any other element is a container that separates its content from the surrounding text.
RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe xmp".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr
    picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    """address blockquote br caption dd details dl dt figcaption figure hr li ol p pre summary tbody td tfoot th thead
    tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer head header menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# ARIA roles that mark boilerplate, and the tags, roles and `itemprop` values that declare an article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
ARTICLE_KEYWORDS = frozenset("main article articlebody".split())
# Weight of text in a form, a nested article, or an element whose class or id is one of these keywords.
# Reader comments weigh much less: they are prose like the article, so their length is weak evidence of content.
SUSPECTED_BOILERPLATE_WEIGHT = 0.25
KEYWORD_WEIGHTS = (
    dict.fromkeys(
        """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies
    dialog disclaimer footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice
    pagination popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split(),
        SUSPECTED_BOILERPLATE_WEIGHT,
    )
    | dict.fromkeys(
        "comment commentlist comments disqus replies reply respond".split(), 0.02
    )
)
# Suspected inline boilerplate up to this weighted length is treated as a label and dropped.
MAX_LABEL_CHARS = 20

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s="'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments[-_](?:open|closed)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SENTENCE_END_PATTERN = re.compile(r"""[.!?。！？]["'”’»)]?\Z""")


class ElementContext(NamedTuple):
    """The DOM context of a piece of text: its element's tag `name` and the state inherited from its ancestors.

    `weight` is 1 for normal text, lower inside suspected boilerplate and 0 inside definite boilerplate.
    `furniture`, `article` and `container` are the IDs of the innermost boilerplate, article and container elements,
    or 0 if there is none. An article is declared by its tag or role. Containers share a `pattern` if their classes
    match along the whole ancestor path; `shape` also treats elements with no class as matching. `is_region` is true
    if the article is only declared as the page's `main` region, which may also hold other content.
    """

    name: str
    heading: str | None = None
    is_byline: bool = False
    weight: float = 1.0
    furniture: int = 0
    article: int = 0
    container: int = 0
    container_name: str = "body"
    pattern: int = 0
    shape: int = 0
    is_region: bool = False


class Line(NamedTuple):
    """A block of `text` with its counts of `links`, `linked` characters and preceding empty lines (`gap`).

    `depth` is the number of ancestor elements it shares with the previous line.
    """

    text: str
    links: int
    linked: int
    gap: int
    setting: ElementContext
    follows_furniture: bool
    depth: int

    @property
    def is_sentence(self) -> bool:
        return _SENTENCE_END_PATTERN.search(self.text[-2:]) is not None


def parse_page_lines(page: str) -> list[Line]:
    """Parse possibly malformed HTML into text blocks in document order. Runs in linear time.

    Each container start or end tag adds one empty line, plus one more if it separates paragraphs from bare text.
    """
    parser, position = _LineParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if not markup[2]:
            continue
        tag = markup[2].lower()
        if markup[1]:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, markup[3])
        elif not markup[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end() if end_tag else len(page)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Track open elements and buffer text until the current block ends."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack = [ElementContext("")]
        self.open_count = Counter()
        self.pieces: list[str] = []
        self.numbers = count(1)
        self.links = self.linked = self.gap = self.depth = 0
        self.follows_furniture = False
        self._begin_block()

    def add_text(self, raw: str) -> None:
        # Drop inline boilerplate, such as a button or a short label, without leaving a gap.
        context = self.stack[-1]
        is_label = (
            context.weight <= SUSPECTED_BOILERPLATE_WEIGHT
            and context.weight * len(raw) <= MAX_LABEL_CHARS
        )
        if raw and not (is_label and context.furniture != self.block.furniture):
            self.pieces.append(text := html.unescape(raw))
            self.linked += len(text.strip()) if self.open_count["a"] else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            if self.gap and self.lines:
                self.gap += (self.block.name in PARAGRAPH_TAGS) != (
                    self.lines[-1].setting.name in PARAGRAPH_TAGS
                )
            line = Line(
                text,
                self.links,
                self.linked,
                self.gap,
                self.block,
                self.follows_furniture,
                self.depth,
            )
            self.lines.append(line)
            self.gap, self.follows_furniture, self.depth = (
                0,
                False,
                self.block_depth - 1,
            )
        self.pieces, self.links, self.linked = [], 0, 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag not in VOID_TAGS:
            self._pop("head")
        if tag not in INLINE_TAGS:
            self._break_at(tag)
            if tag not in VOID_TAGS:
                self._pop("p")
        while self.stack[-1].name in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop(self.stack[-1].name)
        if (
            tag not in VOID_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            self.stack.append(self._setting(tag, raw_attrs))
            self.open_count[tag] += 1
            self.links += tag == "a"
        if tag not in INLINE_TAGS:
            self._begin_block()

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._break_at(tag)
        self._pop(tag)

    def _break_at(self, tag: str) -> None:
        self.end_line()
        self.gap += tag not in PARAGRAPH_TAGS

    def _pop(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self.open_count[tag] - 1
        while self.open_count[tag] > remaining >= 0:
            if ends_block := len(self.stack) <= self.block_depth:
                self.end_line()
            closed = self.stack.pop()
            self.open_count[closed.name] -= 1
            if ends_block:
                self.depth = min(self.depth, len(self.stack) - 1)
                self.follows_furniture |= closed.furniture != self.stack[-1].furniture
                self._begin_block()

    def _begin_block(self) -> None:
        self.block, self.block_depth = self.stack[-1], len(self.stack)

    def _setting(self, tag: str, raw_attrs: str) -> ElementContext:
        parent = self.stack[-1]
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        # Ignore classes and ids on root elements and in code: the page and highlighted comments are not boilerplate.
        is_exempt = (
            tag in ("html", "body") or self.open_count["pre"] or self.open_count["code"]
        )
        token_lists = (
            _tokenize_class_and_id(tag, attrs) if attrs and not is_exempt else []
        )
        all_tokens = {token for tokens in token_lists for token in tokens}

        is_header = (
            tag == "header" or "header" in all_tokens and tag not in HEADING_TAGS
        )
        is_in_content = parent.article > 0 or parent.name == "section"
        is_byline = is_header and (
            is_in_content or not all_tokens.isdisjoint(("article", "entry", "post"))
        )
        has_hidden_style = (
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
        )
        is_hidden = (
            has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
        )
        if (
            is_hidden
            or tag in BOILERPLATE_TAGS
            and not is_byline
            or attrs.get("role") in BOILERPLATE_ROLES
        ):
            weight = 0.0
        else:
            ignored_token = "header" if is_byline or tag in HEADING_TAGS else None
            is_suspect = (
                tag == "form" or tag == "article" and self.open_count["article"]
            )
            weight = min(
                [
                    SUSPECTED_BOILERPLATE_WEIGHT if is_suspect else 1.0,
                    *(
                        _compute_keyword_weight(tokens, ignored_token)
                        for tokens in token_lists
                    ),
                ]
            )
        declared_as = ARTICLE_KEYWORDS.intersection(
            (tag, attrs.get("role"), attrs.get("itemprop"))
        )
        is_article = declared_as and not self.open_count["article"]
        element_id = next(self.numbers)
        is_container = tag not in INLINE_TAGS and tag not in PARAGRAPH_TAGS
        pattern_key = attrs.get("class") or ("" if tag == "section" else element_id)
        return ElementContext(
            tag,
            heading=tag if tag in HEADING_TAGS else parent.heading,
            is_byline=parent.is_byline or is_byline,
            weight=min(weight, parent.weight),
            furniture=element_id if weight < 1 else parent.furniture,
            article=element_id if is_article else parent.article,
            container=element_id if is_container else parent.container,
            container_name=tag if is_container else parent.container_name,
            pattern=(
                hash((parent.pattern, tag, pattern_key))
                if is_container
                else parent.pattern
            ),
            shape=(
                hash((parent.shape, tag, attrs.get("class")))
                if is_container
                else parent.shape
            ),
            is_region=declared_as == {"main"} if is_article else parent.is_region,
        )


def _tokenize_class_and_id(tag: str, attrs: dict[str, str]) -> list[list[str]]:
    """Tokenize each of an element's classes, and its id unless that is a heading or section anchor."""
    classes, ids = (
        [
            tokens
            for name in _MODIFIER_CLASS_PATTERN.sub("", attrs.get(key, "")).split()
            if (tokens := re.findall("[a-z]+", name))
        ]
        for key in ("class", "id")
    )
    is_anchor = (
        tag in HEADING_TAGS
        or tag == "section"
        and any(set(tokens) - KEYWORD_WEIGHTS.keys() for tokens in ids)
    )
    return classes if is_anchor else classes + ids


def _compute_keyword_weight(tokens: list[str], ignored_token: str | None) -> float:
    """The geometric mean over the words of a class or id, so that `sidebar` weighs less than `content-sidebar-wrap`."""
    return math.prod(
        KEYWORD_WEIGHTS.get(token, 1.0) for token in tokens if token != ignored_token
    ) ** (1 / len(tokens))
