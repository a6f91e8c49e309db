"""Page and file queries match their brute-force Python reference implementations."""

import pytest

from listingflow.operators.harvest import CARDS_PER_PAGE
from listingflow.operators.skew import GROUP_LIMIT_SETTING
from listingflow.plans import files, harvest, jobs, quality, streams
from tests import brute_force
from tests.support import assert_same_rows, session_settings, without_ids

QUERIES = (
    harvest.harvest_links,
    harvest.harvest_cards,
    harvest.harvest_listings,
    harvest.merge_keyword_results,
    harvest.keyword_stats,
    harvest.scroll_yield,
    harvest.extract_conditions,
    harvest.extract_descriptions,
    harvest.enrich_with_details,
    harvest.quarantine_pages,
    files.read_raw_files,
    files.gate_raw_files,
    files.read_document_items,
    files.convert_record_files,
    jobs.listing_etl_job,
    jobs.multi_keyword_job,
    jobs.multi_site_job,
    jobs.crawl_backlog_job,
    jobs.detail_tracking_job,
    jobs.basic_scrape_job,
    jobs.reprocess_raw_files_job,
    quality.tracking_report,
    streams.stream_ingest_raw_files,
    streams.stream_clean_and_load,
    streams.stream_match_details,
)


@pytest.mark.parametrize("query", QUERIES)
def test_query_equals_brute_force(result_of, data_dir, query):
    expected = getattr(brute_force, query.__name__)(data_dir)
    assert_same_rows(without_ids(result_of(query, data_dir)), expected)


@pytest.mark.usefixtures("tiny_slices")
def test_skew_handling_preserves_search_row_numbers_and_limit(spark, odd_dir):
    expected = brute_force.harvest_listings(odd_dir)
    assert_same_rows(harvest.harvest_listings(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query", [harvest.enrich_with_details, harvest.merge_keyword_results]
)
def test_mixed_normal_and_skewed_runs_match_brute_force(spark, odd_dir, query):
    with session_settings(spark, {GROUP_LIMIT_SETTING: 6 * CARDS_PER_PAGE}):
        assert_same_rows(
            query(spark, odd_dir), getattr(brute_force, query.__name__)(odd_dir)
        )
