"""Extract the element structure of HTML pages into Spark columns.

Native Spark expressions cannot recover element nesting, so pages are parsed here in Python, over
Arrow batches. The extracted elements are interpreted downstream with native expressions.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from listingflow.functions.html_page import (
    Element,
    ParsedPage,
    get_attribute,
    find_tag_attributes,
)
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags that can form a listing card around a link, and tags that can contain a text block.
CARD_TAGS = ("div", "article")
BLOCK_TAGS = ("div", "span", "p")

# To avoid duplicating text across nested spans, the page text is returned once and spans refer to
# it by offset. Only leaf spans, which cannot overlap, also store their text in ``leaf``.
_TEXT_AND_SPANS_FIELDS = (
    "text:string,spans:array<struct<leaf:string,start:int,length:int>>"
)
_LINKS_SCHEMA = "array<struct<link_no:int,href:string,title:string,image_url:string>>"

# Pages and parse results take many times their raw size as Python objects. To limit memory use,
# each task parses about this many characters at a time, regardless of the Arrow batch size.
_CHUNK_CHARS = 1 << 20


def extract_listing_hrefs(html: Column, listing_path: str) -> Column:
    """Extract the hrefs of a page's listing links, in document order."""
    return _per_page(
        partial(_parse_hrefs, listing_path=listing_path), "array<string>", html
    )


def extract_listing_cards(html: Column, listing_path: str) -> Column:
    """Extract a page's text, spans and cards. Each card has a span range and its listing links."""
    cards_schema = f"array<struct<first_span:int,span_count:int,links:{_LINKS_SCHEMA}>>"
    parse_page = partial(_parse_cards, listing_path=listing_path)
    return _per_page(
        parse_page, f"struct<{_TEXT_AND_SPANS_FIELDS},cards:{cards_schema}>", html
    )


def extract_page_outline(html: Column, block_lengths: range) -> Column:
    """Extract a page's text, spans, meta descriptions and text blocks of the given lengths."""
    schema_ddl = (
        f"struct<{_TEXT_AND_SPANS_FIELDS},blocks:array<string>,meta:string,og:string>"
    )
    return _per_page(
        partial(_parse_outline, block_lengths=block_lengths), schema_ddl, html
    )


def extract_span_text(page_text: Column, span: Column) -> Column:
    """Return all text inside a span."""
    return F.coalesce(
        span["leaf"], F.substring(page_text, span["start"], span["length"])
    )


def _parse_hrefs(html: str, listing_path: str) -> list[str]:
    hrefs = (
        get_attribute(attributes, "href")
        for attributes in find_tag_attributes(html, "a")
    )
    return [href for href in hrefs if href and listing_path in href]


def _parse_cards(html: str, listing_path: str) -> tuple:
    page = ParsedPage(html)
    anchors = (
        (anchor, get_attribute(anchor.attributes, "href")) for anchor in page.find("a")
    )
    links = (
        (anchor, href) for anchor, href in anchors if href and listing_path in href
    )
    links_by_card = defaultdict(list)
    for link_no, (anchor, href) in enumerate(links, start=1):
        spans, images = page.find("span", anchor), page.find("img", anchor)
        title = page.text(spans[0]) if spans else None
        image_url = get_attribute(images[0].attributes, "src") if images else None
        links_by_card[anchor.enclosing(CARD_TAGS)].append(
            (link_no, href, title, image_url)
        )

    spans = [span for span in page.find("span") if span.is_leaf or _is_outermost(span)]
    span_offsets = [span.inner_from for span in spans]
    cards = []
    for card, card_links in links_by_card.items():
        card_bounds = (card.inner_from, card.inner_to) if card else (0, 0)
        start, end = (bisect_right(span_offsets, offset) for offset in card_bounds)
        cards.append((start + 1, end - start, card_links))
    return page.whole_text, _serialise_spans(page, spans), cards


def _is_outermost(span: Element) -> bool:
    """Check that no other span in the same card encloses this one and already covers its text."""
    ancestor = span.enclosing((*CARD_TAGS, "span"))
    return ancestor is None or ancestor.tag != "span"


def _parse_outline(html: str, block_lengths: range) -> tuple:
    page = ParsedPage(html)
    blocks = (element for element in page.elements if element.tag in BLOCK_TAGS)
    texts = (
        page.text(block)
        for block in blocks
        if block.text_to - block.text_from in block_lengths
    )
    descriptions = _get_meta_content(page, "name", "description"), _get_meta_content(
        page, "property", "og:description"
    )
    return (
        page.whole_text,
        _serialise_spans(page, page.find("span")),
        [*dict.fromkeys(texts)],
        *descriptions,
    )


def _serialise_spans(
    page: ParsedPage, spans: list[Element]
) -> list[tuple[str | None, int, int]]:
    texts = (page.text(span) if span.is_leaf else None for span in spans)
    return [
        (text, s.text_from + 1, s.text_to - s.text_from)
        for text, s in zip(texts, spans)
    ]


def _get_meta_content(page: ParsedPage, name: str, value: str) -> str | None:
    for meta in page.find("meta"):
        if get_attribute(meta.attributes, name) == value:
            return get_attribute(meta.attributes, "content")
    return None


def _per_page(read: Callable[[str], object], shape: str, html: Column) -> Column:
    """Apply ``read`` to every non-null page in an Arrow UDF with the DDL return type ``shape``.

    The UDF is marked non-deterministic only to stop the optimiser from inlining it into
    filters, which would parse each page twice.
    """
    spark_type = DataType.fromDDL(shape)
    arrow_type = to_arrow_type(spark_type)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in _chunk_pages(batch):
                yield pa.array(
                    [None if page is None else read(page) for page in pages], arrow_type
                )

    return F.arrow_udf(parse_batches, spark_type).asNondeterministic()(
        F.make_valid_utf8(html)
    )


def _chunk_pages(batch: pa.Array) -> Iterator[list[str | None]]:
    """Yield consecutive whole pages in chunks of about ``_CHUNK_CHARS`` characters."""
    pages, char_count = [], 0
    for page in batch:
        pages.append(page.as_py())
        char_count += len(pages[-1] or "")
        if char_count >= _CHUNK_CHARS:
            yield pages
            pages, char_count = [], 0
    if pages:
        yield pages
