"""Daily snapshot tables, partitioned by day.

A day's contents depend on run order, and runs can arrive late, duplicated, or partially. Every
accepted row is therefore also stored in a journal, and a listing with new rows is rebuilt from its
journal rows for that day. The rebuilt row is appended as a revision and readers select the latest
one, so a merge writes no more rows than it receives. Revisions are compacted periodically.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators import daily
from listingflow.operators.keyed import last_per_key, anti_join
from listingflow.schemas import LISTING, ROW_ID, RUN, RUN_ID, Columns
from listingflow.sinks.journal import append_to_journal
from listingflow.storage.table import Table, by_day, label_of
from listingflow.storage.warehouse import Update, Warehouse

DAILY_ROW = {"snapshot_day": "date"} | RUN_ID | LISTING
# A partition that has accumulated this many writes is compacted by its next merge.
WRITES_PER_DAY = 32

# Builds daily tables from journal rows. The second argument is used to detect promoted listings.
Rule = Callable[[DataFrame, DataFrame], DataFrame]


class DailyTables:
    """The daily tables built by one merge rule from :mod:`listingflow.operators.daily`."""

    def __init__(self, name: str, rule: Rule, extra_columns: Columns | None = None):
        self._build = rule
        self._columns = DAILY_ROW | (extra_columns or {})
        day_partition = by_day("snapshot_day")
        lineage_columns = RUN | ROW_ID
        self.table = Table(
            name,
            self._columns | lineage_columns | {"revision": "bigint"},
            partition=day_partition,
        )
        # Sightings of a listing repeat its text, so sorting by URL improves shuffle compression.
        self.journal = Table(
            f"{name}_journal",
            DAILY_ROW | lineage_columns,
            partition=day_partition,
            sort_by=("url",),
        )

    def merge(self, update: Update, sightings: DataFrame, runs: DataFrame) -> None:
        """Merge new rows. Partitions without new rows are neither read nor written."""
        incoming = daily.assign_snapshot_days(sightings, runs)
        days, journal_rows, measured = append_to_journal(
            update, self.journal, incoming, daily.DAILY_KEY
        )
        revisions = self._revise(update, journal_rows, measured)
        write_counts = self._writes(update.warehouse, days)
        days_to_compact = [day for day in days if write_counts[day] >= WRITES_PER_DAY]
        if days_to_compact:
            unchanged = anti_join(
                self.current(update.warehouse, days_to_compact),
                journal_rows,
                daily.DAILY_KEY,
            )
            revisions = revisions.unionByName(unchanged)
        update.replace(self.table, revisions, days_to_compact)

    def replace_runs(
        self, update: Update, sightings: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Replace all rows of ``runs`` with ``sightings`` and rebuild the affected days.

        Returns all journal rows for those days.
        """
        runs_with_day = runs.withColumn(
            "snapshot_day", F.col("started_at").cast("date")
        )
        days = self.journal.partitions_of(runs_with_day)
        update.merge(
            self.journal,
            daily.assign_snapshot_days(sightings, runs),
            ["run_id"],
            runs_with_day,
        )
        other_run_rows = anti_join(
            update.warehouse.read(self.journal, days), runs, ["run_id"]
        )
        journal_rows = other_run_rows.unionByName(update.written(self.journal))
        update.replace(
            self.table, self._revise(update, journal_rows, measured=journal_rows), days
        )
        return journal_rows

    def read(
        self, warehouse: Warehouse, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the current rows for the given days, or for all days by default."""
        partitions = None if days is None else [f"{day:%Y%m%d}" for day in days]
        return self.current(warehouse, partitions).select(*self._columns)

    def current(
        self, warehouse: Warehouse, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the latest revisions with lineage. Single-write partitions skip the shuffle."""
        write_counts = self._writes(warehouse, partitions)
        revised_days = {day for day, count in write_counts.items() if count > 1}
        latest = last_per_key(
            warehouse.read(self.table, revised_days), daily.DAILY_KEY, ["revision"]
        )
        return warehouse.read(
            self.table, write_counts.keys() - revised_days
        ).unionByName(latest)

    def repair(
        self, warehouse: Warehouse, late: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Merge late-arriving rows into closed days and return the corrections."""
        days = self.table.partitions_of(daily.assign_snapshot_days(late, runs))
        before_merge = self.current(warehouse, days)
        with warehouse.update() as update:
            self.merge(update, late, runs)
        return daily.find_corrections(before_merge, self.current(warehouse, days))

    def _revise(
        self, update: Update, journal_rows: DataFrame, measured: DataFrame
    ) -> DataFrame:
        return self._build(journal_rows, measured).withColumn(
            "revision", F.lit(update.warehouse.version())
        )

    def _writes(
        self, warehouse: Warehouse, partitions: Iterable[str] | None
    ) -> Counter[str]:
        return Counter(map(label_of, warehouse.folders(self.table, partitions)))


UPSERTED = DailyTables("daily", daily.upsert)
KEEP_KNOWN = DailyTables("daily_keep_known", daily.upsert_keep_known)
KEEP_LAST = DailyTables(
    "daily_keep_last", lambda df, _: daily.keep_last(df), {"rows_replaced": "bigint"}
)
BY_RULE = {"upsert": UPSERTED, "keep-known": KEEP_KNOWN, "keep-last": KEEP_LAST}
