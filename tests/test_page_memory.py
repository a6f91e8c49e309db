"""Queries keep a bounded number of parsed pages in Python memory throughout execution."""

import pytest

from listingflow.functions import markup
from listingflow.plans import harvest, jobs
from tests.rows import result_html, run, search_page, url
from tests.support import write_tables

PAGE_LENGTH = 100_000
PAGES_PER_CORE = 40
MAX_PAGES_IN_MEMORY = 15

# Each query is paired with a predicate matching the rows that confirm a run's pages were parsed.
QUERIES = [
    (jobs.listing_etl_job, "price_numeric = 9000"),
    (harvest.harvest_cards, "title = 'iPhone 13'"),
    (jobs.multi_site_job, "site_host = 'mirror.example'"),
    (harvest.keyword_stats, "items_found = 1 AND items_kept = 1"),
    (harvest.enrich_with_details, "condition = 'Used - Good'"),
    (jobs.crawl_backlog_job, "status = 'fetched'"),
    (harvest.harvest_listings, "item_no = 1"),
]


@pytest.fixture(scope="module")
def run_count(spark) -> int:
    return PAGES_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory, run_count) -> str:
    """Write input tables with large synthetic pages and one listing per run."""
    padding = "x" * PAGE_LENGTH
    runs, search_pages, detail_pages = [], [], []
    for n in range(run_count):
        runs.append(run(n, "2025-03-01 01:00"))
        search_html = result_html(n).replace("https://market.example", "")
        search_pages.append(
            search_page(1, padding + search_html) | {"page_id": n, "run_id": n}
        )
        detail_html = padding + "<html><span>Used - Good</span></html>"
        detail_pages.append(
            search_pages[-1] | {"fetch_id": n, "url": url(n), "html": detail_html}
        )
    tables = {
        "scrape_runs": runs,
        "search_pages": search_pages,
        "detail_pages": detail_pages,
    }
    return write_tables(tmp_path_factory.mktemp("long-pages"), **tables)


def limit_live_results(parser):
    """Wrap ``parser`` to fail the task if too many of its results are in memory at once."""

    class TrackedResult(tuple):
        held = 0

        def __del__(self):
            TrackedResult.held -= 1

    def parse_page(html):
        TrackedResult.held += 1
        if TrackedResult.held > MAX_PAGES_IN_MEMORY:
            raise MemoryError(f"{TrackedResult.held} parsed pages are held at once")
        return TrackedResult(parser(html))

    return parse_page


@pytest.mark.parametrize(("query", "was_read"), QUERIES)
def test_parses_all_pages_with_bounded_memory(
    spark, monkeypatch, long_pages_dir, run_count, query, was_read
):
    original_per_page = markup._per_page
    wrapped_parsers = []

    def limited_per_page(parser, schema, html):
        wrapped_parsers.append(parser)
        return original_per_page(limit_live_results(parser), schema, html)

    monkeypatch.setattr(markup, "_per_page", limited_per_page)
    assert (
        query(spark.newSession(), long_pages_dir).where(was_read).count() == run_count
    )
    assert wrapped_parsers
