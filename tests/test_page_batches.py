"""Page-parsing queries limit the Arrow batch size, even in a caller-provided Spark session."""

import pytest

from listingflow.plans import harvest, jobs

PAGE_QUERIES = [
    jobs.multi_keyword_job,
    jobs.listing_etl_job,
    harvest.harvest_links,
    harvest.harvest_cards,
    jobs.multi_site_job,
    harvest.keyword_stats,
    harvest.enrich_with_details,
    jobs.crawl_backlog_job,
    harvest.harvest_listings,
]


@pytest.mark.parametrize("query", PAGE_QUERIES)
def test_page_queries_limit_arrow_batch_size(spark, odd_dir, query):
    session = spark.newSession()
    query(session, odd_dir)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"
