"""Sketch estimates match the exact values within their error bounds."""

from collections import Counter
from datetime import timedelta

import pytest

from listingflow.operators import sketches
from listingflow.operators.sketches import estimate_frequent_values
from listingflow.plans import market
from listingflow.plans.cleaning import DERIVED_COLUMNS_SQL
from tests.brute_force import group
from tests.support import run_sql


@pytest.fixture
def sightings(data_dir):
    return run_sql(DERIVED_COLUMNS_SQL, data_dir)


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir, sightings):
    priced_rows = [row for row in sightings if row["price_numeric"] is not None]
    groups = group(priced_rows, "keyword") | (
        {None: priced_rows} if priced_rows else {}
    )
    result = market.approx_price_bounds(spark, data_dir).collect()
    assert Counter(row.keyword for row in result) == Counter(groups.keys())
    for row in result:
        prices = [record["price_numeric"] for record in groups[row.keyword]]
        assert row.price_count == len(prices)
        for quantile, estimate in {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}.items():
            assert estimate in prices
            assert (
                sum(p < estimate for p in prices)
                <= (quantile + 0.001) * len(prices) + 1
            )
            assert (
                sum(p <= estimate for p in prices)
                >= (quantile - 0.001) * len(prices) - 1
            )


def test_market_size_is_within_five_percent(spark, data_dir, sightings):
    def approx_distinct(rows, column):
        return pytest.approx(
            len({row[column] for row in rows} - {None}), rel=0.05, abs=2
        )

    dated_rows = (
        row for row in sightings if None not in (row["url"], row["scraped_at"])
    )
    by_day = group(
        (row | {"day": row["scraped_at"].date()} for row in dated_rows), "day"
    )
    result = market.approx_market_size(spark, data_dir).collect()
    assert sorted(row.scrape_day for row in result) == sorted(by_day)
    for row in result:
        day_rows = by_day[row.scrape_day]
        week_rows = [
            r for offset in range(7) for r in by_day[row.scrape_day - timedelta(offset)]
        ]
        assert row.sightings == len(day_rows)
        assert (row.day_urls, row.day_models) == (
            approx_distinct(day_rows, "url"),
            approx_distinct(day_rows, "phone_model"),
        )
        assert row.week_urls == approx_distinct(week_rows, "url")


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir, sightings
):
    result = market.approx_frequent_values(spark, data_dir).collect()
    for column in ("url", "image_url", "title", "location"):
        counts = Counter(row[column] for row in sightings if row[column] is not None)
        total = counts.total()
        reported = {
            row.frequent_value: row.est_rows
            for row in result
            if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for value, estimate in reported.items():
            assert counts[value] >= total / 200
            assert abs(estimate - counts[value]) <= total / 200


def test_price_quantiles_stay_accurate_after_merging_full_sketches(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    df = spark.range(0, 1_000_000, 1, 12).selectExpr(
        "NULL AS keyword", "string(id) AS price"
    )
    [row] = sketches.estimate_price_bounds(df).collect()
    assert row[1:] == pytest.approx((1_000_000, 10_000, 500_000, 990_000), abs=1000)


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 400 = 0 THEN 'common' WHEN id % 4 = 0 THEN string(id) END AS value"
    )
    [row] = estimate_frequent_values(df, ["value"]).collect()
    assert (row.frequent_value, row.est_rows) == (
        "common",
        pytest.approx(5000, abs=2500),
    )
