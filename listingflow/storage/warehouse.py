"""Manifest-based table storage with atomic multi-table commits.

Overwriting files in place loses data if a job fails midway or reads the data it is replacing.
Instead, each write goes to a new folder and is committed by a small versioned manifest, written
last, that lists the folders in each table::

    _manifests/0000000007.json
    daily/5f0c.../part=20250301/part-00000....parquet

Readers use the latest manifest. Committed files are never modified or deleted, so a DataFrame
read before an update remains valid afterwards. A warehouse supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import date
from functools import reduce
from operator import or_
from pathlib import PurePosixPath
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.keyed import semi_join, anti_join
from listingflow.storage.folder import Folder
from listingflow.storage.formats import read_files
from listingflow.storage.scratch import new_scratch_path, temporary_tables
from listingflow.storage.table import Table, label_of, get_subfolder_name

logger = logging.getLogger(__name__)

_MANIFEST_NAME_FORMAT = "{:010d}.json"
_CONCURRENT_WRITES = 8


class Warehouse:
    """The committed tables under one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._manifests = Folder(spark, f"{self.folder}/_manifests")
        stems = (name.partition(".")[0] for name in self._manifests.names())
        self._version = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Self:
        """Open the warehouse in ``folder``, or create a scratch warehouse if none is given."""
        return cls(spark, folder) if folder else cls.scratch(spark)

    def version(self) -> int:
        """Return the current version, which is the number of committed updates."""
        return self._manifest()["version"]

    def counter(self, name: str) -> int:
        """Return a counter committed alongside the tables, or 0 if it has never been set."""
        return self._manifest()["counters"].get(name, 0)

    def partitions(self, table: Table) -> list[str]:
        """Return a table's sorted partition labels, or an empty list if it was never written."""
        return sorted({label_of(path) for path in self._paths(table)})

    def days(
        self, table: Table, first: date = date.min, last: date = date.max
    ) -> list[str]:
        """Return a day-partitioned table's partitions from ``first`` to ``last``, inclusive."""
        return [
            day
            for day in self.partitions(table)
            if first <= date.fromisoformat(day) <= last
        ]

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return a table's active data folders, optionally limited to the given partitions.

        If a merge has replaced some files in a folder, the remaining files are listed instead.
        """
        return self._addresses(table, self._paths(table, partitions))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current table, or only the given partitions. A missing table reads as empty."""
        return self._load(table, self._paths(table, partitions))

    def read_beside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows in ``df`` map to."""
        return self.read(
            table, table.partitions_of(df) if self.partitions(table) else ()
        )

    def read_files(self, table: Table, files: Iterable[str]) -> DataFrame:
        """Read the active files among ``files``, given in the format of :meth:`Table.path_of`."""
        active_paths = set(self._paths(table))
        return self._load(
            table, [file for file in files if _is_under_any(file, active_paths)]
        )

    def file_is_in_use(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> Column:
        """Build a filter for :meth:`Table.file_of_row` paths active in the table or partitions."""
        paths = self._paths(table, partitions)
        depths = sorted({path.count("/") + 1 for path in paths})
        conditions = (
            F.substring_index("file", "/", depth).isin(paths) for depth in depths
        )
        return reduce(or_, conditions, F.lit(False))

    def read_subfolder(self, table: Table, label: str) -> DataFrame:
        """Read the subfolders with the given label, without listing any others."""
        name = get_subfolder_name(label)
        paths = self._paths(table)
        files = [path for path in paths if PurePosixPath(path).parent.name == name]
        folders = [f"{path}/{name}" for path in paths if not PurePosixPath(path).suffix]
        return self._load(
            table, files + [f for f in folders if self._folder(table, f).exists()]
        )

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the files added after ``version``. The result is a superset of the changed rows."""
        old_paths = set(self._manifest(version)["tables"].get(table.name, []))
        return self._load(
            table, [p for p in self._paths(table) if not _is_under_any(p, old_paths)]
        )

    def read_copies(self, tables: Iterable[Table]) -> DataFrame:
        """Union copies of a table in different formats, prepending a ``file_format`` column."""
        dfs = (
            self.read(table).selectExpr(f"'{table.file_format}' AS file_format", "*")
            for table in tables
        )
        return reduce(DataFrame.unionByName, dfs)

    def unused_paths(self, table: Table) -> list[str]:
        """Return a table's folders and files that were logically deleted or never committed.

        They are safe to delete when no job is running and no reader is using an older version.
        """
        active_paths = set(self._paths(table))
        ancestors = {
            str(parent)
            for path in active_paths
            for parent in PurePosixPath(path).parents
        }
        entries = (
            str(PurePosixPath(parent, name))
            for parent in ancestors | {"."}
            for name in self._folder(table, parent).names()
            if not name.startswith("_")
        )
        return self._addresses(table, sorted(set(entries) - active_paths - ancestors))

    def last_batch(self, stream: str) -> int:
        """Return the ID of a stream's last committed micro-batch, or -1 if there is none."""
        return self._manifest()["streams"].get(stream, -1)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage changes and commit them atomically when the context exits without an error.

        Tables materialised within the context are deleted on exit. Raises ``FileExistsError``
        and commits nothing if a concurrent writer committed first.
        """
        manifest = self._manifest()
        with temporary_tables(self.spark), ThreadPoolExecutor(
            _CONCURRENT_WRITES
        ) as pool:
            update = Update(self, pool)
            yield update
            changes = update.changes()
            counters = {
                name: get_value() for name, get_value in update.counters.items()
            }
        if not changes:
            return
        for name, change in changes.items():
            active_paths = set(manifest["tables"].get(name, [])).difference(
                change.retired
            )
            active_paths.update(change.written, change.moved, change.spared)
            manifest["tables"][name] = sorted(active_paths)
        manifest["streams"].update(update.stream_batches)
        manifest["counters"].update(counters)
        manifest["version"] += 1
        self._manifests.create_text(
            _MANIFEST_NAME_FORMAT.format(manifest["version"]), json.dumps(manifest)
        )
        logger.info("Published %s in %s.", ", ".join(changes), self.folder)

    def _manifest(self, version: int | None = None) -> dict:
        """Load the given or latest manifest. Avoids listing them, as streams write thousands."""
        if version is None:
            version = self._version
            while self._manifests.holds(_MANIFEST_NAME_FORMAT.format(version + 1)):
                version += 1
            self._version = version
        manifest = (
            json.loads(self._manifests.read_text(_MANIFEST_NAME_FORMAT.format(version)))
            if version
            else {}
        )
        return {"version": 0, "tables": {}, "streams": {}, "counters": {}} | manifest

    def _paths(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the active paths, relative to the table root so the warehouse can be moved."""
        paths = self._manifest()["tables"].get(table.name, [])
        labels = None if partitions is None else set(partitions)
        return [path for path in paths if labels is None or label_of(path) in labels]

    def _addresses(self, table: Table, paths: Iterable[str]) -> list[str]:
        return [f"{self.folder}/{table.name}/{path}" for path in paths]

    def _folder(self, table: Table, path: str) -> Folder:
        return Folder(self.spark, *self._addresses(table, [path]))

    def _load(self, table: Table, paths: Iterable[str]) -> DataFrame:
        full_paths = self._addresses(table, paths)
        nested = table.subfolder is not None
        return read_files(
            self.spark, full_paths, table.file_format, table.columns, nested
        )


def collect_file_paths(df: DataFrame) -> set[str]:
    """Collect the distinct paths in the column produced by :meth:`Table.file_of_row`."""
    return {row.file for row in df.select("file").distinct().collect()}


def _is_under_any(path: str, paths: set[str]) -> bool:
    return path in paths or any(
        str(parent) in paths for parent in PurePosixPath(path).parents
    )


class _Change(NamedTuple):
    """The paths in a table change: removed data, new rows, rewritten rows and unchanged files."""

    retired: Sequence[str] = ()
    written: Sequence[str] = ()
    moved: Sequence[str] = ()
    spared: Sequence[str] = ()


class Update:
    """A warehouse transaction with at most one change per table. Changes run concurrently."""

    def __init__(self, warehouse: Warehouse, pool: ThreadPoolExecutor):
        self.warehouse = warehouse
        self.stream_batches: dict[str, int] = {}
        # Callbacks that compute each counter's new value after all tables are written.
        self.counters: dict[str, Callable[[], int]] = {}
        self._pool = pool
        self._pending: dict[str, Future[_Change]] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self.replace(table, df, partitions=())

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        removed_paths = self.warehouse._paths(table, partitions)
        self._start(table, lambda: _Change(removed_paths, self._write(table, df)))

    def retire(self, table: Table, partitions: Iterable[str]) -> None:
        """Logically delete partitions. Their files remain on disk but are hidden from readers."""
        removed_paths = self.warehouse._paths(table, partitions)
        self._start(table, lambda: _Change(removed_paths))

    def merge(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        files: Iterable[str] | None = None,
    ) -> None:
        """Upsert ``df`` into a table on ``key``.

        If ``replacing`` is given, its keys select the rows to delete instead, and it must map to
        the partitions containing them. Those partitions are scanned for matching files unless the
        caller supplies ``files``. Only matching files are rewritten, separately from the new rows,
        so that frequently updated rows end up in their own small files.
        """
        self._start(table, lambda: self._merge(table, df, key, replacing, files))

    def written(self, table: Table) -> DataFrame:
        """Wait for the table's pending write and read back the new rows."""
        return self.warehouse._load(table, self._pending[table.name].result().written)

    def written_to(self, table: Table, partitions: Iterable[str]) -> DataFrame:
        """Read the :meth:`written` rows in the given partitions, without scanning any others."""
        paths = self._pending[table.name].result().written
        labels = set(partitions)
        return self.warehouse._load(
            table, [path for path in paths if label_of(path) in labels]
        )

    def new_files(self, table: Table) -> DataFrame:
        """Read the :meth:`written` rows plus any existing rows rewritten by a merge."""
        change = self._pending[table.name].result()
        return self.warehouse._load(table, [*change.written, *change.moved])

    def written_folders(self, table: Table) -> dict[str, str]:
        """Return the folders containing the :meth:`written` rows, keyed by partition label."""
        paths = self._pending[table.name].result().written
        return dict(zip(map(label_of, paths), self.warehouse._addresses(table, paths)))

    def changes(self) -> dict[str, _Change]:
        """Wait for all writes and return the changes by table, re-raising the first failure."""
        return {name: future.result() for name, future in self._pending.items()}

    def _start(self, table: Table, task: Callable[[], _Change]) -> None:
        if table.name in self._pending:
            raise ValueError(f"This update already changes the table {table.name!r}.")
        thread_target = inheritable_thread_target(self.warehouse.spark)(task)
        self._pending[table.name] = self._pool.submit(copy_context().run, thread_target)

    def _merge(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None,
        files: Iterable[str] | None,
    ) -> _Change:
        warehouse = self.warehouse
        written_paths = self._write(table, df)
        active_paths = set(warehouse._paths(table))
        if not active_paths:
            return _Change(written=written_paths)
        if replacing is None:
            replacing = warehouse._load(table, written_paths)
        if files is None:
            target_df = warehouse.read_beside(table, replacing).select(
                *key, table.file_of_row()
            )
            files = collect_file_paths(semi_join(target_df, replacing, key))
        matched_files = {file for file in files if _is_under_any(file, active_paths)}
        if not matched_files:
            return _Change(written=written_paths)

        affected_paths = matched_files | {
            str(parent)
            for file in matched_files
            for parent in PurePosixPath(file).parents
        }
        removed_paths = sorted(active_paths & affected_paths)
        unchanged_files = (
            set(map(table.path_of, warehouse._load(table, removed_paths).inputFiles()))
            - matched_files
        )
        rewritten_paths = self._write(
            table, anti_join(warehouse._load(table, matched_files), replacing, key)
        )
        return _Change(
            removed_paths, written_paths, rewritten_paths, sorted(unchanged_files)
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        [folder] = self.warehouse._addresses(table, [write_id])
        table.write(df, folder)
        if table.partition is None:
            return [write_id]
        entries = Folder(self.warehouse.spark, folder).names()
        return [f"{write_id}/{entry}" for entry in entries if "=" in entry]
