"""Listing history across all sightings: latest state, price changes, versions and lifetimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.functions.prices import percent
from listingflow.operators.cleaning import with_numeric_price
from listingflow.operators.daily import (
    RUN_ORDER,
    TRACKED_FIELDS,
    any_tracked_field_changed,
    last_known_aggregates,
)
from listingflow.operators.keyed import first_per_key, last_per_key, top_per_key
from listingflow.operators.ordered import OrderedGroups, nearest, total

SCRAPE_ORDER = ("scraped_at", "run_id", "row_no")


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest row for each URL, treating a null scrape time as oldest."""
    return last_per_key(sightings.dropna(subset="url"), ["url"], SCRAPE_ORDER)


def get_latest_state(sightings: DataFrame) -> DataFrame:
    """Return :func:`get_latest_sightings` with the count of distinct ``sightings`` per URL."""
    counts = sightings.groupBy("url").agg(
        F.count_distinct("run_id", "row_no").alias("sightings")
    )
    return get_latest_sightings(sightings).join(counts, "url")


def find_price_changes(sightings: DataFrame) -> DataFrame:
    """Return sightings whose numeric price differs from the listing's previous priced sighting.

    Rows with a null time or price are skipped within the scan; a filter would parse both twice.
    """
    df = with_numeric_price(sightings.dropna(subset="url")).select(
        "url", *SCRAPE_ORDER, "price_numeric"
    )
    is_valid = F.isnotnull("scraped_at") & F.isnotnull("price_numeric")
    price_point = F.when(is_valid, F.struct("scraped_at", "price_numeric"))
    series = OrderedGroups.of(df, ["url"], SCRAPE_ORDER, ties=["row_no"])
    old_price = F.col("previous.price_numeric")
    new_price = F.col("price_numeric")
    changes = (
        series.before(previous=nearest(price_point)).where(new_price != old_price).rows
    )
    return changes.select(
        "url",
        "run_id",
        "row_no",
        F.col("previous.scraped_at").alias("previous_at"),
        F.col("scraped_at").alias("changed_at"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        percent(new_price - old_price, old_price).alias("change_pct"),
    )


def build_version_history(sightings: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 history from sightings with their run's ``started_at``.

    A run's first sighting starts a new version if a tracked field has a new non-null value, and
    otherwise counts towards the current one. Null fields are forward-filled. A version is valid
    from its run's start until the next version begins; the latest version is open-ended.
    """
    is_new = F.isnull("earlier_run") | any_tracked_field_changed(old="known_")
    scanned = (
        OrderedGroups.of(sightings, ["url"], RUN_ORDER, ties=["row_no"])
        .before(earlier_run=nearest(F.col("run_id")), **last_known_aggregates())
        .before(opened=total(is_new.cast("int")))
        .after(valid_to=nearest(F.when(is_new, F.col("started_at"))))
    )
    fields = (
        F.coalesce(field, f"known_{field}").alias(field) for field in TRACKED_FIELDS
    )
    version_row = F.struct(
        "run_id", F.col("started_at").alias("valid_from"), "valid_to", *fields
    )
    version_no = (F.col("opened") + is_new.cast("int")).cast("int").alias("version_no")
    versions = scanned.agg(
        F.max(F.when(is_new, version_row)).alias("opening"),
        F.count("*").alias("sightings"),
        F.max("started_at").alias("last_seen"),
        by=[version_no],
    )
    return versions.select("url", "version_no", "opening.*", "sightings", "last_seen")


def compute_lifetimes(sightings: DataFrame) -> DataFrame:
    """Compute when and how often each URL was seen, and its first, last and lowest price."""
    df = with_numeric_price(sightings.dropna(subset=["url", "scraped_at"]))
    priced_sort_key = F.when(F.isnotnull("price_numeric"), F.struct(*SCRAPE_ORDER))
    first_seen = F.min("scraped_at")
    last_seen = F.max("scraped_at")
    return df.groupBy("url").agg(
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        times.periods_between(first_seen, last_seen, times.HOUR).alias("hours_listed"),
        F.count_distinct("run_id").alias("runs_seen"),
        F.count_distinct(F.col("scraped_at").cast("date")).alias("days_seen"),
        F.min_by("price_numeric", priced_sort_key).alias("first_price"),
        F.max_by("price_numeric", priced_sort_key).alias("last_price"),
        F.min("price_numeric").alias("lowest_price"),
    )


def get_newest_listings(sightings: DataFrame, limit: int) -> DataFrame:
    """Return each keyword's ``limit`` newest listings by first-seen time, ranked in ``place``."""
    valid = sightings.dropna(subset=["keyword", "url", "scraped_at"])
    first_seen = first_per_key(valid, ["keyword", "url"], SCRAPE_ORDER)
    newest = top_per_key(
        first_seen, ["keyword"], [F.desc("scraped_at"), "url"], limit, "place"
    )
    return newest.withColumnRenamed("scraped_at", "first_seen")
