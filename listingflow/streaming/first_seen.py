"""Deduplicate sightings by URL to announce each listing once, on first arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import prepend_key_hash
from listingflow.schemas import ROW_ID
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob

ARRIVAL_ORDER = ("landed_at", "run_id", "row_no")

ANNOUNCEMENTS = Table(
    "announcements",
    {"url": "string"}
    | ROW_ID
    | dict.fromkeys(["landed_at", "scraped_at"], "timestamp_ntz")
    | dict.fromkeys(["title", "price", "keyword"], "string"),
)


def announce(sightings: DataFrame) -> StreamJob:
    """Append each URL's first sighting with a non-null title to the announcements table.

    Seen URLs are kept in Spark's state store, so micro-batch cost does not grow with history.
    ``dropDuplicates`` would keep an arbitrary row and cause skew by sending every sighting of a
    promoted listing to one task. Partial aggregation selects the first row before the shuffle;
    a URL is new if its earliest and latest batch timestamps are equal. There is no watermark,
    because a listing that reappears after any gap must not be announced again.
    """
    valid_df = sightings.dropna(subset=["title", "url"]).withColumn(
        "batch", F.current_timestamp()
    )
    first_seen_df = valid_df.groupBy(*prepend_key_hash(["url"])).agg(
        F.min(
            F.struct(*ARRIVAL_ORDER, "scraped_at", "title", "price", "keyword")
        ).alias("first"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    announcements = first_seen_df.where("is_new").select("url", "first.*")
    return StreamJob(
        "first_seen", announcements, _append_announcements, output_mode="update"
    )


def _append_announcements(update: Update, announcements: DataFrame) -> None:
    update.append(ANNOUNCEMENTS, announcements)
