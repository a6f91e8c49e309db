"""Alerts for listings whose price drops below their last known price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.cleaning import with_numeric_price
from listingflow.operators.keyed import first_per_key, semi_join
from listingflow.operators.ordered import OrderedGroups, greatest, nearest
from listingflow.schemas import ROW_ID
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_bucket
from listingflow.storage.warehouse import Update
from listingflow.streaming.first_seen import ARRIVAL_ORDER
from listingflow.streaming.runner import StreamJob

_SIGHTING = {"url": "string", "scraped_at": "timestamp_ntz"}

ALERTS = Table(
    "price_drops", ROW_ID | _SIGHTING | {"old_price": "double", "new_price": "double"}
)
KNOWN_PRICES = Table(
    "known_prices", _SIGHTING | {"price_numeric": "double"}, partition=by_bucket("url")
)


def alert_on_drops(sightings: DataFrame) -> StreamJob:
    """Append an alert for each accepted sighting priced below the previous accepted sighting.

    A sighting is accepted if it was scraped later than all earlier arrivals for its URL. Last known
    prices are kept in a table, and each micro-batch reads only the buckets for its URLs. Per-key
    streaming state would cause skew by sending every sighting of a promoted listing to one task,
    whereas the running maximum used here can be split across tasks.
    """
    prices_df = with_numeric_price(sightings).select(
        *ARRIVAL_ORDER, *KNOWN_PRICES.columns
    )
    return StreamJob("price_drops", prices_df, _track_prices)


def _track_prices(update: Update, batch: DataFrame) -> None:
    valid_df = materialise(batch.dropna())
    stored_df = materialise(
        semi_join(
            update.warehouse.read_beside(KNOWN_PRICES, valid_df), valid_df, ["url"]
        )
    )
    # Stored prices have null arrival columns, so they sort first in each listing's history.
    history_df = valid_df.unionByName(stored_df, allowMissingColumns=True)
    latest_df = first_per_key(
        history_df, ["url"], [F.desc("scraped_at"), *ARRIVAL_ORDER]
    )
    update.merge(KNOWN_PRICES, latest_df.dropna(subset="landed_at"), ["url"])

    is_accepted = F.expr("latest_before IS NULL OR scraped_at > latest_before")
    ordered_groups = (
        OrderedGroups.of(history_df, ["url"], ARRIVAL_ORDER, ties=["scraped_at"])
        .before(latest_before=greatest(F.col("scraped_at")))
        .before(old_price=nearest(F.when(is_accepted, F.col("price_numeric"))))
    )
    accepted_df = ordered_groups.rows.where(is_accepted).withColumnRenamed(
        "price_numeric", "new_price"
    )
    update.append(ALERTS, accepted_df.where("new_price < old_price"))
