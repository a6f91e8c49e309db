"""Queries that build daily snapshots and track changes within and between days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.jobs import daily_csv, snapshots
from listingflow.operators import daily
from listingflow.operators.keyed import null_safe_join
from listingflow.plans.cleaning import SIGHTINGS_SQL
from listingflow.schemas import LISTING, RUN
from listingflow.sinks.daily import DAILY_ROW, UPSERTED
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.scratch import new_scratch_path
from listingflow.storage.warehouse import Warehouse

DATED_SIGHTINGS_SQL = f"""
SELECT sighting.*, started_at, started_at::DATE AS snapshot_day
FROM ({SIGHTINGS_SQL}) sighting JOIN scrape_runs USING (run_id) WHERE url IS NOT NULL
"""


def _replay_sql(predicate: str = "true", keep_known: bool = False) -> str:
    """Build SQL that replays the upsert run by run and labels each batch row with its outcome."""
    return f"""
    WITH RECURSIVE batches AS MATERIALIZED (
        SELECT *, [title, price, location, condition, description, image_url] AS fields,
               row_number() OVER (PARTITION BY snapshot_day, url ORDER BY started_at, run_id)
                   AS turn
        FROM (FROM ({DATED_SIGHTINGS_SQL}) WHERE {predicate}
              QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY row_no) = 1)
    ), states AS (
        SELECT snapshot_day, url, turn, 'new' AS outcome, NULL::VARCHAR[] AS held, fields AS holds
        FROM batches WHERE turn = 1
        UNION ALL
        SELECT snapshot_day, url, turn, if(merged IS DISTINCT FROM holds, 'updated', 'unchanged'),
               holds,
               if(merged IS DISTINCT FROM holds, {"merged" if keep_known else "fields"}, holds)
        FROM (SELECT b.*, holds, [coalesce(fields[i], holds[i]) FOR i IN range(1, 7)] AS merged
              FROM states s JOIN batches b
                ON b.snapshot_day = s.snapshot_day AND b.url = s.url AND b.turn = s.turn + 1)
    )
    FROM batches JOIN states USING (snapshot_day, url, turn)
    """


def _stored_rows_sql(predicate: str = "true") -> str:
    return f"""
    FROM ({_replay_sql(predicate)}) WHERE outcome <> 'unchanged'
    QUALIFY turn = max(turn) OVER (PARTITION BY snapshot_day, url)
    """


def dated_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input sightings for the daily snapshots, each with its ``snapshot_day``."""
    return daily.assign_snapshot_days(
        read_sightings(spark, data_dir), read_runs(spark, data_dir)
    )


def daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots: insert new listings, replace changed ones and skip the rest."""
    return snapshots.daily(spark, data_dir, new_scratch_path(spark, "daily"))


DAILY_UPSERT_SQL = f"SELECT {', '.join(DAILY_ROW)} FROM ({_stored_rows_sql()})"


def publish_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily snapshots as one CSV per day and read them back."""
    snapshot_dir = new_scratch_path(spark, "daily")
    snapshots.daily(spark, data_dir, snapshot_dir)
    return daily_csv.run(spark, snapshot_dir, new_scratch_path(spark, "daily-csv"))


PUBLISH_DAILY_CSV_SQL = f"""
SELECT strftime(snapshot_day, 'daily/marketplace_%Y%m%d.csv') AS object_key, * EXCLUDE (run_id)
FROM ({DAILY_UPSERT_SQL})
"""


def daily_upsert_keep_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots without overwriting existing values with nulls."""
    return snapshots.daily(
        spark, data_dir, new_scratch_path(spark, "daily"), rule="keep-known"
    )


DAILY_UPSERT_KEEP_KNOWN_SQL = f"""
SELECT snapshot_day, arg_max(run_id, turn) AS run_id,
       {", ".join(f"arg_max({name}, turn) AS {name}" for name in LISTING)}
FROM ({_replay_sql(keep_known=True)}) batch WHERE outcome <> 'unchanged'
GROUP BY snapshot_day, batch.url
"""


def daily_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily snapshots, keeping only the latest row per listing and day."""
    return snapshots.daily(
        spark, data_dir, new_scratch_path(spark, "daily"), rule="keep-last"
    )


DAILY_KEEP_LAST_SQL = f"""
SELECT {", ".join(DAILY_ROW)}, count(*) OVER (PARTITION BY snapshot_day, url) - 1 AS rows_replaced
FROM (SELECT DISTINCT * FROM ({DATED_SIGHTINGS_SQL}))
QUALIFY row_number() OVER (PARTITION BY snapshot_day, url
                           ORDER BY started_at DESC, run_id DESC, row_no DESC) = 1
"""


def daily_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings inserted, updated and skipped by the daily upsert for each run."""
    dated_df = dated_sightings(spark, data_dir)
    sightings = read_sightings(spark, data_dir)
    return daily.compute_merge_stats(
        daily.classify_upsert_outcomes(dated_df, measured=sightings)
    )


DAILY_MERGE_STATS_SQL = f"""
SELECT run_id, snapshot_day, count(*) AS total_scraped,
       count(*) FILTER (outcome = 'new') AS new_items,
       count(*) FILTER (outcome = 'updated') AS updated_items,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_items,
       (sum(new_items) OVER (PARTITION BY snapshot_day ORDER BY started_at, run_id))::BIGINT
           AS daily_total
FROM ({_replay_sql()}) GROUP BY run_id, snapshot_day, started_at
"""


def daily_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily upsert's audit log, with the changed fields per run and listing."""
    dated_df = dated_sightings(spark, data_dir)
    sightings = read_sightings(spark, data_dir)
    return daily.build_change_log(dated_df, measured=sightings)


DAILY_CHANGE_LOG_SQL = f"""
SELECT snapshot_day, run_id, url,
       [names[i] FOR i IN range(1, 7)
        IF fields[i] IS NOT NULL AND fields[i] IS DISTINCT FROM held[i]] AS changed_fields,
       [names[i] FOR i IN range(1, 7)
        IF fields[i] IS NULL AND held[i] IS NOT NULL] AS erased_fields,
       held[2] AS old_price, price AS new_price
FROM (SELECT *, ['title', 'price', 'location', 'condition', 'description', 'image_url'] AS names
      FROM ({_replay_sql()}) WHERE outcome = 'updated')
"""


def repair_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots from on-time rows, merge late-arriving rows and return the corrections."""
    runs = read_runs(spark, data_dir)
    df = null_safe_join(read_sightings(spark, data_dir), runs.select(*RUN), ["run_id"])
    is_late = F.expr("date(landed_at) > date(started_at)")
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        UPSERTED.merge(update, df.where(~is_late), runs)
    return UPSERTED.repair(warehouse, df.where(is_late), runs)


REPAIR_LATE_RUNS_SQL = f"""
SELECT snapshot_day, url, if(closed.run_id IS NULL, 'added', 'replaced') AS correction,
       closed.run_id AS old_run_id, repaired.run_id AS new_run_id,
       closed.price AS old_price, repaired.price AS new_price
FROM ({_stored_rows_sql()}) repaired
LEFT JOIN ({_stored_rows_sql("landed_at::DATE <= snapshot_day")}) closed USING (snapshot_day, url)
WHERE (closed.run_id, closed.row_no) IS DISTINCT FROM (repaired.run_id, repaired.row_no)
"""


def new_since_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings in each daily snapshot that were absent the previous day."""
    dated_df = dated_sightings(spark, data_dir)
    sightings = read_sightings(spark, data_dir)
    new_listings = daily.find_new_listings(daily.upsert(dated_df, measured=sightings))
    return new_listings.select(
        "snapshot_day", "url", "title", "price", "keyword", "last_seen_day"
    )


NEW_SINCE_YESTERDAY_SQL = f"""
WITH days AS MATERIALIZED ({DAILY_UPSERT_SQL})
FROM (SELECT snapshot_day, url, title, price, keyword,
             (SELECT max(snapshot_day) FROM days earlier
              WHERE earlier.url = today.url AND earlier.snapshot_day < today.snapshot_day)
                 AS last_seen_day
      FROM days today)
WHERE last_seen_day IS DISTINCT FROM snapshot_day - 1
"""


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings added, retained and removed between consecutive calendar days."""
    return daily.compute_turnover(
        dated_sightings(spark, data_dir).select(*daily.DAILY_KEY).distinct()
    )


DAILY_TURNOVER_SQL = f"""
WITH days AS (
    SELECT snapshot_day AS day, list(DISTINCT url) AS urls FROM ({DATED_SIGHTINGS_SQL}) GROUP BY ALL
), counts AS (
    SELECT snapshot_day, coalesce(len(today.urls), 0) AS listings,
           coalesce(len(yesterday.urls), 0) AS earlier,
           coalesce(len(list_intersect(today.urls, yesterday.urls)), 0) AS stayed
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_day
          FROM days)
    LEFT JOIN days today ON today.day = snapshot_day
    LEFT JOIN days yesterday ON yesterday.day = snapshot_day - 1
)
SELECT snapshot_day, listings, listings - stayed AS arrived, stayed, earlier - stayed AS departed
FROM counts
"""
