"""Output table definition and common partitioning strategies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.schemas import Columns
from listingflow.storage.formats import TABLE_FORMATS, check_format, write_files

# Builds the partition label expression. Labels are short ASCII strings, safe as folder names.
Partitioner = Callable[[], Column]

WHOLE_TABLE = "all"
_PARTITION_COLUMN = "part"
_SUBFOLDER_COLUMN = "set"


@dataclass(frozen=True)
class Table:
    """An output table definition. Data files contain every column, so each is self-contained."""

    name: str
    columns: Columns
    file_format: str = "parquet"
    partition: Partitioner | None = None
    sort_by: tuple[str, ...] = ()
    # Shuffle before writing so that small partitions produce one file and large ones are split
    # across tasks. Can be disabled if the input is already clustered by partition.
    rebalance: bool = True
    # Splits each write into subfolders. The manifest does not list them, so any number is allowed.
    subfolder: Partitioner | None = None

    def __post_init__(self):
        check_format(self.file_format, TABLE_FORMATS)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition labels in ``df`` (one short string per partition)."""
        if self.partition is None:
            return {WHOLE_TABLE}
        return {row[0] for row in df.select(self.partition()).distinct().collect()}

    def write(self, df: DataFrame, folder: str) -> None:
        """Project and cast ``df`` to the table schema, then write it to a new folder."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        df = df.selectExpr(*casts)
        partitioners = self._levels()
        df = df.withColumns(
            {name: partitioner() for name, partitioner in partitioners.items()}
        )
        if partitioners and self.rebalance:
            df = df.hint("rebalance", *partitioners)
        if partitioners or self.sort_by:
            df = df.sortWithinPartitions(*partitioners, *self.sort_by)
        write_files(df, folder, self.file_format, list(partitioners))

    def path_of(self, file_uri: str) -> str:
        """Return a data file's path relative to the table root."""
        return "/".join(file_uri.split("/")[-len(self._levels()) - 2 :])

    def file_of_row(self) -> Column:
        """Return a column with each row's input file path, in the format of :meth:`path_of`."""
        return F.substring_index(
            F.input_file_name(), "/", -len(self._levels()) - 2
        ).alias("file")

    def _levels(self) -> dict[str, Partitioner]:
        partitioners = {
            _PARTITION_COLUMN: self.partition,
            _SUBFOLDER_COLUMN: self.subfolder,
        }
        return {
            name: partitioner
            for name, partitioner in partitioners.items()
            if partitioner
        }


def get_subfolder_name(label: str) -> str:
    """Return the Hive-style subfolder name for ``label``."""
    return f"{_SUBFOLDER_COLUMN}={label}"


def label_of(path: str) -> str:
    """Extract the partition label from a path relative to the table root."""
    return path.partition(f"/{_PARTITION_COLUMN}=")[2].partition("/")[0] or WHOLE_TABLE


def by_day(column: str) -> Partitioner:
    """Partition by day, with labels formatted as ``yyyyMMdd``."""
    return lambda: times.format_day_stamp(F.col(column))


def by_hour(column: str) -> Partitioner:
    """Partition by hour, with labels formatted as ``yyyyMMdd_HH``."""
    return lambda: times.format_hour_stamp(F.col(column))


def by_second(column: str) -> Partitioner:
    """Partition by second, with labels formatted as ``yyyyMMdd_HHmmss``."""
    return lambda: times.format_second_stamp(F.col(column))


def by_bucket(column: str, buckets: int = 32) -> Partitioner:
    """Hash-partition a high-cardinality key into a fixed number of buckets."""
    return lambda: F.pmod(F.xxhash64(column), F.lit(buckets)).cast("string")


def by_name(column: str) -> Partitioner:
    """Partition by the value of a string column.

    Values that are unsafe as folder names are sanitised and suffixed with their hash.
    """

    def build_label() -> Column:
        value = F.col(column)
        sanitised = F.substring(F.regexp_replace(value, r"[^\w.-]+", "_"), 1, 60)
        hashed = F.concat_ws("-", sanitised, F.hex(F.xxhash64(value)))
        return F.when(value.rlike(r"\A[a-z0-9][a-z0-9_.-]{0,79}\z"), value).otherwise(
            hashed
        )

    return build_label
