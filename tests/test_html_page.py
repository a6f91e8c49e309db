"""Test HTML parsing on synthetic, partly malformed markup, with Python's parser as a reference."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listingflow.functions import markup
from listingflow.functions.html_page import (
    ParsedPage,
    get_attribute,
    find_tag_attributes,
)
from listingflow.operators.harvest import extract_cards, prepare_complete_pages
from tests.brute_force import tree

many_examples = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)

FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<span>",
        "</span>",
        "<SPAN class='a>b'>",
        "</Span >",
        "<span/>",
    ),
    *('<a href="/x">', "</a>", "<br>", "<img src=x>", "</p>", "<!DOCTYPE html>"),
    *("<!-- <span>c</span> -->", "<script>'</span>'</script>", "<style>a>b{}</style>"),
    *("text", " ", " ", "&amp;", "&#3647;", "1 < 2", "ไม้"),
]


@many_examples
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_element_text_and_span_counts_match_python_parser(html):
    page, expected = ParsedPage(html), tree(html)
    for tag in ("span", "div", "a"):
        actual = [
            (page.text(node), len(page.find("span", node))) for node in page.find(tag)
        ]
        assert actual == [
            (node.text, len([*node.find("span")])) for node in expected.find(tag)
        ]
    assert len(find_tag_attributes(html, "a")) == len(page.find("a"))


@many_examples
@given(st.text("<>/=\"'!-? &#;ascript", max_size=40))
def test_parser_handles_arbitrary_text(html):
    page = ParsedPage(html)
    for element in page.elements:
        assert len(page.text(element)) <= len(html)
        assert len(get_attribute(element.attributes, "a") or "") <= len(html)


@pytest.mark.parametrize(
    ("attributes", "href"),
    [
        (' data-href="no" HREF = "/a?b=1&amp;c=2"', "/a?b=1&c=2"),
        (" title='href=\"no\"' href='/a'", "/a"),
        (" href=/a?copy=1&copy=2 id=x", "/a?copy=1&copy=2"),
        (' href="first" href="second"', "first"),
        (" href", ""),
        (' data-href="no"', None),
    ],
)
def test_get_attribute_extracts_href(attributes, href):
    assert get_attribute(attributes, "href") == href


def test_extract_cards_tolerates_invalid_utf8_and_oversized_entities(spark):
    card = (
        b'<a href="/marketplace/item/1"><span>\xff</span><b>&#'
        + b"9" * 5000
        + b";</html>"
    )
    pages_df = spark.range(1).select(F.lit(card).cast("string").alias("html"))
    assert [row.title for row in extract_cards(pages_df).collect()] == ["\ufffd"]


def test_deep_nesting_does_not_hit_recursion_limit():
    page = ParsedPage("<div>" + "<b>" * 50_000 + "<span>deep")
    [span] = page.find("span")
    assert page.text(span.enclosing(("div",))) == "deep"


def test_output_size_stays_linear_with_unclosed_spans(spark):
    card = '<html><div><a href="/marketplace/item/1"></a>'
    html = card + "<span>abcdef" * 17_000 + "Bangkok</html>"
    pages_df = spark.createDataFrame([(html,)], "html string")
    parsed_columns = markup.extract_listing_cards(
        F.col("html"), "/item/"
    ), markup.extract_page_outline("html", range(9))
    output_sizes = pages_df.select(
        [F.length(F.to_json(column)) for column in parsed_columns]
    ).first()
    assert max(output_sizes) < 4 * len(html)
    assert extract_cards(pages_df).first().location == "abcdef" * 17_000 + "Bangkok"


def long_pages(spark, num_pages, num_partitions=1):
    """Generate 100 kB pages, each with one card whose title is the page ID. Every seventh is null."""
    card_sql = "'<a href=/marketplace/item/1><span>', id, '</span></a>'"
    html_sql = f"if(id % 7 = 0, NULL, concat({card_sql}, repeat('text ', 20000), '</html>')) AS html"
    return spark.range(0, num_pages, 1, num_partitions).selectExpr("id", html_sql)


def test_task_memory_stays_bounded_for_large_batches(spark):
    def measure_memory(html):
        if not tracemalloc.is_tracing():
            # PyArrow imports pandas when it builds its first array; exclude that from the measurement.
            pa.array([html])
            tracemalloc.start()
        allocated_bytes = tracemalloc.get_traced_memory()[0]
        if "<span>299<" in html:
            tracemalloc.stop()
        return html.upper(), allocated_bytes

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    result_column = markup._per_page(
        measure_memory, "struct<text:string,held:bigint>", F.col("html")
    )
    result_df = long_pages(session, 300).select(result_column.alias("found"))
    assert result_df.agg(F.max("found.held")).first()[0] < 4 << 20


def test_pages_are_sent_to_udfs_in_small_arrow_batches(spark):
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    num_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    pages_df = prepare_complete_pages(
        long_pages(spark.newSession(), 300 * num_partitions, num_partitions).where(
            "id < 300"
        )
    )
    batch_sizes = pages_df.select(
        F.arrow_udf(get_batch_bytes, "bigint")("html")
    ).collect()
    assert max(size for size, in batch_sizes) < 9 << 20


def test_cards_stay_aligned_with_page_ids_across_chunks_and_batches(spark):
    cards = extract_cards(long_pages(spark, 200)).select("id", "title").collect()
    assert sorted(cards) == [(n, str(n)) for n in range(200) if n % 7]
