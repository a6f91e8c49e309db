"""Match listing links with their detail pages as both arrive on separate streams.

Spark's stream-stream outer join emits unmatched links only after the watermark passes, and drops
late data. This job instead stores each link immediately and upserts it when either stream has new
data for it. Both tables are bucketed by run, so a micro-batch reads only the buckets for its runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.details import extract_page_details
from listingflow.operators.harvest import extract_links
from listingflow.operators.keyed import null_safe_join, last_per_key, semi_join
from listingflow.schemas import DETAILS, RUN_ID
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_bucket
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob

# Maximum time between a link's first sighting and a matching detail page fetch.
MATCH_WINDOW = "INTERVAL 1 HOUR"

_LINK = RUN_ID | {"url": "string"}
_FETCH = {"fetch_id": "bigint"} | DETAILS

_RUN_PARTITIONING = {"partition": by_bucket("run_id"), "sort_by": ("run_id",)}
MATCHES = Table(
    "detail_matches",
    _LINK | {"first_seen": "timestamp_ntz"} | _FETCH,
    **_RUN_PARTITIONING,
)
FETCHES = Table(
    "detail_fetches",
    _LINK | {"fetched_at": "timestamp_ntz"} | _FETCH,
    **_RUN_PARTITIONING,
)


def match_details(
    search_pages: DataFrame, detail_pages: DataFrame, site: Site = DEFAULT_SITE
) -> StreamJob:
    """Maintain one row per run and link, with the latest complete page in the match window."""

    def process_batch(update: Update, batch: DataFrame) -> None:
        search_df = batch.where("fetch_id IS NULL").select(
            "run_id", "fetched_at", "html"
        )
        detail_df = batch.where("fetch_id IS NOT NULL").select(*detail_pages.columns)
        update.append(FETCHES, extract_page_details(detail_df, site))
        links_df = extract_links(search_df, site).selectExpr(
            *_LINK, "fetched_at AS first_seen"
        )
        _revise(update, materialise(links_df), update.written(FETCHES))

    pages_df = detail_pages.unionByName(search_pages, allowMissingColumns=True)
    return StreamJob("match_details", pages_df, process_batch)


def _revise(update: Update, new_links: DataFrame, new_fetches: DataFrame) -> None:
    changed_keys_df = materialise(
        new_links.select(*_LINK).union(new_fetches.select(*_LINK)).distinct()
    )
    buckets = MATCHES.partitions_of(changed_keys_df)
    matches_df, fetches_df = (
        semi_join(update.warehouse.read(table, buckets), changed_keys_df, [*_LINK])
        for table in (MATCHES, FETCHES)
    )
    sightings_df = matches_df.select(*new_links.columns).union(new_links)
    links_df = sightings_df.groupBy(*_LINK).agg(F.min("first_seen").alias("first_seen"))
    candidates_df = null_safe_join(
        fetches_df.unionByName(new_fetches), links_df, [*_LINK]
    )
    in_window_df = candidates_df.where(
        f"fetched_at BETWEEN first_seen AND first_seen + {MATCH_WINDOW}"
    )
    latest_df = last_per_key(in_window_df, [*_LINK], ["fetched_at", "fetch_id"]).select(
        *_LINK, *_FETCH
    )
    update.merge(
        MATCHES,
        links_df.join(latest_df, [*_LINK], "left"),
        [*_LINK],
        replacing=changed_keys_df,
    )
