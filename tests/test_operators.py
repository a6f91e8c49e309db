"""Test the generic operators against brute-force reference implementations on random data."""

import random
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingflow.operators import daily, ordered
from listingflow.operators.components import connected_components
from listingflow.operators.keyed import (
    null_safe_join,
    first_per_key,
    semi_join,
    anti_join,
)
from listingflow.operators.listing_table import require_unique_urls
from listingflow.operators.overlap import compute_keyword_overlap
from listingflow.operators.quantiles import compute_quantiles
from listingflow.operators.skew import split_oversized
from listingflow.schemas import ROW_ID, RUN
from listingflow.sinks.daily import DAILY_ROW
from tests import brute_force
from tests.support import assert_same_rows, make_df

SERIES = {"key": "string", "turn": "int", "value": "bigint"}


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_path(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


def random_series(size=300):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None, "cold"]
    values = [None] * 30 + list(range(-5, 20))
    rows = [(rng.choice(keys), index, rng.choice(values)) for index in range(size)]
    return [
        dict(zip(SERIES, row)) for row in [*rows, ("single", 0, 3), ("blank", 0, None)]
    ]


@pytest.mark.usefixtures("either_path")
def test_running_aggregates_over_preceding_and_following_rows(spark):
    rows, value = random_series(), F.col("value")
    groups = ordered.OrderedGroups.of(
        make_df(spark, SERIES, rows * 2), ["key"], ["turn"], ["value"]
    )
    aggregated = groups.before(
        total=ordered.total(value),
        top=ordered.greatest(value),
        last=ordered.nearest(value),
    ).after(next=ordered.nearest(value), low=ordered.least(value))

    expected = []
    for group_rows in brute_force.group(rows, "key").values():
        for index, row in enumerate(group_rows):
            preceding, following = (
                [other["value"] for other in frame if other["value"] is not None]
                for frame in (group_rows[:index], group_rows[index + 1 :])
            )
            preceding_aggs = {
                "total": sum(preceding),
                "top": max(preceding, default=None),
            }
            following_aggs = {
                "next": brute_force.first(following),
                "low": min(following, default=None),
            }
            expected.append(
                row
                | preceding_aggs
                | following_aggs
                | {"last": brute_force.first(preceding[::-1])}
            )
    assert_same_rows(aggregated.rows, expected)


@pytest.mark.usefixtures("either_path")
def test_running_total_without_partition_keys_is_global(spark):
    df = make_df(spark, {"turn": "int"}, [(index,) for index in range(100)])
    totals_df = ordered.running_total(df, [], ["turn"], F.col("turn"), "total")
    assert sorted(map(tuple, totals_df.collect())) == list(
        enumerate(accumulate(range(100)))
    )


@pytest.mark.usefixtures("either_path")
def test_quantiles_match_numpy(spark):
    rows = random_series()
    probabilities = {"least": 0, "low": 0.01, "mid": 0.5, "high": 0.99, "top": 1}
    groups = brute_force.group((row for row in rows if row["value"] is not None), "key")
    expected = []
    for key, group_rows in groups.items():
        quantiles = np.quantile(
            [row["value"] for row in group_rows], list(probabilities.values())
        )
        expected.append({"key": key} | dict(zip(probabilities, quantiles.tolist())))
    assert_same_rows(
        compute_quantiles(
            make_df(spark, SERIES, rows), ["key"], "value", **probabilities
        ),
        expected,
    )


def test_splits_only_groups_over_size_limit(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS key")
    regular_df, oversized_df = split_oversized(df, ["key"])
    assert oversized_df.groupBy("key").count().collect() == [(None, 500_000)]
    assert regular_df.count() == 1_000_000
    assert split_oversized(regular_df, ["key"]).oversized is None


def test_splits_group_within_size_limit_if_it_would_cause_a_straggler(spark):
    df = spark.range(100_000).selectExpr("if(id < 80000, -1, id) AS key")
    assert split_oversized(df, ["key"]).oversized.count() == 80_000
    assert (
        split_oversized(df.where("key >= 0 OR rand(1) < 0.1"), ["key"]).oversized
        is None
    )


@pytest.mark.usefixtures("tiny_slices")
def test_split_preserves_all_rows_when_skewed_key_count_exceeds_limit(spark):
    df = spark.range(6000).selectExpr("if(id < 5000, id % 1250, id) AS key")
    regular_df, oversized_df = split_oversized(df, ["key"])
    assert (regular_df.count(), oversized_df.count()) == (0, 6000)


@pytest.mark.usefixtures("either_path")
def test_row_numbers_are_ordered_and_consecutive(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("id * 377 % 1000 AS turn")
    numbered_df = ordered.number_rows(df, [], ["turn"], "number")
    assert sorted(map(tuple, numbered_df.collect())) == [
        (index, index + 1) for index in range(1000)
    ]


def test_first_per_key_reduces_rows_before_shuffle(spark, capsys):
    df = spark.range(0, 100, 1, 4).selectExpr("string(id % 3) AS key", "id")
    deduplicated_df = first_per_key(df, ["key"], ["id"])
    deduplicated_df.explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]
    assert sorted(deduplicated_df.collect()) == [("0", 0), ("1", 1), ("2", 2)]


def test_joins_are_null_safe(spark):
    df = make_df(spark, {"key": "string"}, [(None,), (None,), ("a",)])
    labels_df = make_df(spark, {"key": "string", "label": "string"}, [(None, "none")])
    assert null_safe_join(df, labels_df, ["key"]).collect() == [(None, "none")] * 2
    assert semi_join(df, labels_df, ["key"]).collect() == [(None,)] * 2
    assert anti_join(df, labels_df, ["key"]).collect() == [("a",)]


@pytest.mark.usefixtures("either_path")
def test_daily_upsert_matches_sequential_reference(spark):
    rng = random.Random(2)
    start = datetime(2025, 3, 1)
    state_by_url, rows, outcomes = {}, [], []
    for run_id in range(400):
        url = rng.choice("aaab")
        row = {
            name: rng.choice([None] * 60 + ["x"] * 39 + ["y"])
            for name in brute_force.TRACKED_COLUMNS
        }
        row |= {
            "url": url,
            "run_id": run_id,
            "row_no": 1,
            "snapshot_day": date(2025, 3, 1),
        }
        rows.append(row | {"started_at": start + timedelta(minutes=run_id // 3)})
        changed = url in state_by_url and brute_force.changes(state_by_url[url], row)
        outcome = (
            "new" if url not in state_by_url else "updated" if changed else "unchanged"
        )
        outcomes.append({"run_id": run_id, "outcome": outcome})
        state_by_url[url] = state_by_url[url] if outcome == "unchanged" else row

    sightings = make_df(spark, DAILY_ROW | RUN | ROW_ID, rows)
    assert_same_rows(
        daily.classify_upsert_outcomes(sightings).select("run_id", "outcome"), outcomes
    )
    expected = [brute_force.pick(row, "url", "run_id") for row in state_by_url.values()]
    assert_same_rows(daily.upsert(sightings).select("url", "run_id"), expected)


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = random.Random(3).sample(range(1000), 700)
    chain = nodes[:500]
    cycle = nodes[500:550]
    star = nodes[550:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *((star[0], node) for node in star),
    ]
    expected = [
        {"node": node, "root": min(component)}
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, {"a": "int", "b": "int"}, edges)), expected
    )


def test_chunked_keyword_overlap_emits_each_pair_once(spark):
    keywords = [f"keyword {number:02}" for number in range(11)]
    sightings = make_df(
        spark, {"keyword": "string", "url": "string"}, [(k, "u") for k in keywords]
    )
    overlaps = compute_keyword_overlap(sightings, strip_width=3)
    pairs = overlaps.select("keyword_a", "keyword_b", "shared_urls")
    assert sorted(pairs.collect()) == [(*pair, 1) for pair in combinations(keywords, 2)]


@pytest.mark.parametrize("urls", [["a", "b", "a"], ["a", None]])
def test_rejects_duplicate_or_null_urls(spark, urls):
    with pytest.raises(ValueError, match="unique"):
        require_unique_urls(make_df(spark, {"url": "string"}, [(url,) for url in urls]))
