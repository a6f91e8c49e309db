"""Test physical plans for pruning, predicate pushdown, shuffle counts and skew handling."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from listingflow.jobs import snapshots
from listingflow.operators import cleaning as cleaning_steps
from listingflow.operators.keyed import null_safe_join
from listingflow.operators.ordered import OrderedGroups, nearest
from listingflow.plans import cleaning, daily, harvest, history, inventory
from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED
from tests.support import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, settings):
        yield


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def columns_read(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_type_casting_uses_no_shuffle_or_python_udf(spark, small_dir, plan_of):
    plan = plan_of(cleaning.typed_listings(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cleaning.parse_prices, {"run_id", "row_no", "price"}),
        (history.price_changes, {"run_id", "row_no", "price", "url", "scraped_at"}),
        (harvest.harvest_links, {"page_id", "html"}),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, plan_of, query, columns):
    assert columns_read(plan_of(query(spark, small_dir))) == columns


def test_cleaning_does_not_read_or_materialise_unused_columns(
    spark, small_dir, plan_of, monkeypatch
):
    materialised_dfs = []
    monkeypatch.setattr(
        cleaning_steps, "materialise", lambda df: materialised_dfs.append(df) or df
    )
    cleaning.clean_listings(spark, small_dir)
    [df] = materialised_dfs
    used_columns = {*df.columns, *columns_read(plan_of(df))}
    assert used_columns.isdisjoint({"description", "condition", "landed_at"})


def test_raw_prefix_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(inventory.raw_retention_job(spark, small_dir))
    assert "StringStartsWith(object_key,raw/)" in plan


def test_keyword_merge_parses_pages_once_and_shuffles_each_input_once(
    spark, small_dir, plan_of
):
    plan = plan_of(harvest.merge_keyword_results(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert count_shuffles(plan) == 2


def test_change_log_windows_share_one_shuffle_after_join(spark, small_dir, plan_of):
    plan = plan_of(daily.daily_change_log(spark, small_dir))
    assert count_shuffles(plan.partition("SortMergeJoin")[0]) == 1


def test_daily_and_hourly_reads_prune_partitions(spark, warehouse, odd_dir):
    snapshots.daily(spark, odd_dir, warehouse.folder)
    snapshots.hourly(spark, odd_dir, warehouse.folder)
    hour = datetime(2025, 3, 16, 8)
    for df in (
        UPSERTED.read(warehouse, [date(2025, 3, 16)]),
        hourly.read(warehouse, hour, hour),
    ):
        assert {path.split("/")[-2] for path in df.inputFiles()} == {"part=20250316"}


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(600_000).selectExpr("if(id % 4 > 0, -1, id % 1000) AS key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with_previous = OrderedGroups.of(df, ["key"], ["id"]).before(
            previous=nearest(F.col("id"))
        )
        partition_counts = (
            with_previous.rows.groupBy(F.spark_partition_id())
            .agg(F.count("previous"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 600_000 - 251
    assert max(count for _, count in partition_counts) < 300_000


@pytest.mark.parametrize("ties", [[], ["copy"]], ids=["unique", "tied"])
@pytest.mark.parametrize("key", ["id % 2000", "0"], ids=["ordinary", "oversized"])
def test_rows_per_task_stay_bounded_for_large_inputs(spark, key, ties):
    df = spark.range(40_000).selectExpr(f"{key} AS key", "id", "0 AS copy")
    limits = {
        "spark.listingflow.maxTaskRows": "1000",
        "spark.listingflow.maxGroupRows": "1000",
    }
    with session_settings(spark, limits):
        groups = OrderedGroups.of(df, ["key"], ["id"], ties)
        with_previous = groups.before(previous=nearest(F.col("id")))
        partition_counts = (
            with_previous.rows.groupBy(F.spark_partition_id())
            .agg(F.count("previous"))
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts)
        == 40_000 - df.select("key").distinct().count()
    )
    assert max(count for _, count in partition_counts) < 4000


def test_skew_join_is_applied_before_aggregation_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    labels_df = spark.range(90_000).selectExpr("id AS key", "string(id) AS label")
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        totals_df = (
            null_safe_join(skewed_df, labels_df, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("label"))
        )
        totals_df.collect()
    assert "skew=true" in plan_of(totals_df)
