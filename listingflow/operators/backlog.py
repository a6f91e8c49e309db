"""Track the crawl status of planned searches and requested detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.harvest import SEARCH_KEY, detect_transfer_error
from listingflow.operators.ordered import OrderedGroups, greatest

# The crawler stops at either limit: consecutive scrolls without a listing, or total scrolls.
MAX_IDLE_SCROLLS = 5
MAX_SCROLLS = 100
# Statuses of URLs that still need to be fetched.
PENDING_STATUSES = ("unfinished", "failed", "never_fetched")


def get_search_status(
    planned_searches: DataFrame, pages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the crawl status of each planned search. ``listings`` are parsed from ``pages``."""
    scroll_key = [*SEARCH_KEY, "scroll_no"]
    item_counts = listings.groupBy(*scroll_key).agg(F.count("*").alias("items"))
    scrolls = _count_pages(pages, scroll_key, "page_id").join(
        item_counts, scroll_key, "left"
    )
    last_nonempty = greatest(F.when(F.col("items") > 0, F.col("scroll_no")))
    ordered = OrderedGroups.of_result(scrolls, SEARCH_KEY, ["scroll_no"]).before(
        last_fruitful=last_nonempty
    )
    streaks = ordered.rows.groupBy(*SEARCH_KEY, "last_fruitful").agg(
        F.expr("count_if(usable AND items IS NULL) AS idle"),
        F.count_if("usable").alias("scrolls"),
        *(F.sum(name).alias(name) for name in ("items", "page_count")),
    )
    totals = (F.sum(name).alias(name) for name in ("items", "page_count", "scrolls"))
    progress = streaks.groupBy(*SEARCH_KEY).agg(F.max("idle").alias("idle"), *totals)
    status = (
        F.when(F.col("items") >= F.col("max_items"), "full")
        .when(F.col("idle") >= MAX_IDLE_SCROLLS, "exhausted")
        .when(F.col("scrolls") >= MAX_SCROLLS, "scroll_limit")
        .when(F.col("scrolls") > 0, "unfinished")
    )
    searches = planned_searches.selectExpr(
        *SEARCH_KEY, "search_url AS url", "max_items"
    ).distinct()
    return _build_status_report(
        searches.join(progress, [*SEARCH_KEY], "left").withColumn("status", status),
        "search",
    )


def get_detail_status(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the detail page status per run and listing URL, for runs with ``fetch_details``."""
    join_keys = ["run_id", "url"]
    requested_urls = listings.where("fetch_details").select(*join_keys).distinct()
    joined_df = requested_urls.join(
        _count_pages(pages, join_keys, "fetch_id"), join_keys, "left"
    )
    return _build_status_report(
        joined_df.withColumn("status", F.when(F.col("usable"), "fetched")), "detail"
    )


def _count_pages(pages: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    flagged_df = pages.select(
        *keys, id_col, detect_transfer_error(F.col("html")).isNull().alias("usable")
    )
    page_count = F.count_distinct(id_col).alias("page_count")
    return flagged_df.groupBy(*keys).agg(
        page_count, F.bool_or("usable").alias("usable")
    )


def _build_status_report(urls: DataFrame, page_kind: str) -> DataFrame:
    """Build the status report. A null input ``status`` means the URL has no usable page."""
    status = F.coalesce(
        "status", F.expr("if(page_count > 0, 'failed', 'never_fetched')")
    )
    return urls.select(
        "run_id",
        F.lit(page_kind).alias("page_kind"),
        "url",
        status.alias("status"),
        F.zeroifnull("page_count").alias("page_count"),
        status.isin(*PENDING_STATUSES).alias("pending"),
    )
