"""Extract anchors and text from well-formed pages.

This requires an XML parser: a regex cannot handle nesting, and Spark's `xpath` fails the whole job on
a single malformed row.
"""

from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ID of the div that holds a page's main content, excluding navigation menus.
CONTENT_ID = "bodyContent"
PARSE_BATCH_SIZE = 64


def _extract_container_hrefs(
    document: str, container_id: str, text_parts: list[str] | None = None
) -> list[str] | None:
    hrefs = []
    in_container = [False]

    def on_start_element(name: str, attributes: dict[str, str]) -> None:
        if in_container[-1] and name in ("a", "A") and "href" in attributes:
            hrefs.append(attributes["href"])
        in_container.append(
            in_container[-1]
            or (
                attributes.get("id", "").lower() == container_id
                and name.lower() == "div"
            )
        )

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = on_start_element
    parser.EndElementHandler = lambda name: in_container.pop()
    if text_parts is not None:
        _register_text_handlers(parser, in_container, text_parts)
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return hrefs


def _register_text_handlers(
    parser: "expat.XMLParserType", in_container: list[bool], text_parts: list[str]
) -> None:
    """Add handlers that append text to `text_parts` while `in_container[-1]` is True, and a space for any markup."""

    def with_separator(handler: Callable = lambda *_: None) -> Callable:
        def wrapper(*args) -> None:
            text_parts.append(" ")
            handler(*args)

        return wrapper

    parser.CharacterDataHandler = lambda data: text_parts.append(
        data if in_container[-1] else ""
    )
    parser.StartElementHandler = with_separator(parser.StartElementHandler)
    parser.EndElementHandler = with_separator(parser.EndElementHandler)
    parser.StartCdataSectionHandler, parser.EndCdataSectionHandler = (
        with_separator(lambda: in_container.append(False)),
        in_container.pop,
    )
    parser.CommentHandler = parser.ProcessingInstructionHandler = with_separator()


def _parse_in_batches(
    documents: pa.Array,
    parse_fn: Callable[[str | None], object],
    return_type: pa.DataType,
) -> pa.Array:
    """Apply `parse_fn` to each document in small batches, since Python objects use far more memory than Arrow."""
    batches = (
        documents.slice(start, PARSE_BATCH_SIZE)
        for start in range(0, max(len(documents), 1), PARSE_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array([parse_fn(document.as_py()) for document in batch], return_type)
            for batch in batches
        ]
    )


def extract_content_hrefs(xml: Column, container_id: str = CONTENT_ID) -> Column:
    """Return the href of each anchor inside the content div in document order, or null for malformed XML.

    Element names and the div's ID are case-insensitive; attribute names are case-sensitive. DTDs are never fetched.
    """
    normalized_id = container_id.lower()

    @F.arrow_udf("array<string>")
    def parse_anchors(documents: pa.Array) -> pa.Array:
        return _parse_in_batches(
            documents,
            lambda text: _extract_container_hrefs(text or "", normalized_id),
            pa.list_(pa.string()),
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and parse every page twice.
    return parse_anchors.asNondeterministic()(xml)


def extract_content_hrefs_and_text(
    xml: Column, container_id: str = CONTENT_ID
) -> Column:
    """Extract `hrefs` (as in `extract_content_hrefs`) and `text` from the content div in a single pass.

    Tags, comments, processing instructions and entire CDATA sections are each replaced with a space.
    """
    normalized_id = container_id.lower()

    def parse_document(document: str | None) -> tuple[list[str] | None, str]:
        return _extract_container_hrefs(
            document or "", normalized_id, text_parts := []
        ), "".join(text_parts)

    @F.arrow_udf("struct<hrefs array<string>, text string>")
    def parse_content(documents: pa.Array) -> pa.Array:
        return _parse_in_batches(
            documents,
            parse_document,
            pa.struct({"hrefs": pa.list_(pa.string()), "text": pa.string()}),
        )

    return parse_content.asNondeterministic()(xml)
