"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from listingflow.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_folder: ContextVar[str | None] = ContextVar("tables_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to avoid recomputation and allow column pruning."""
    spark = df.sparkSession
    folder = (
        f"{_tables_folder.get() or _checkpoint_folder(spark)}/table-{uuid.uuid4().hex}"
    )
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a folder shared by all executors and deleted on exit."""
    return Folder.temporary(spark, _checkpoint_folder(spark))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised within this context when it exits.

    Without this, a long-running stream would accumulate scratch tables from every micro-batch.
    """
    with temporary_folder(spark) as folder:
        token = _tables_folder.set(folder)
        try:
            yield
        finally:
            _tables_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for narrow results read in full."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it if needed.

    Only local mode may fall back to a temporary directory, since other nodes cannot access it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="listingflow-"))
    return sc.getCheckpointDir()
