"""A journal of sightings, used to rebuild tables whose rows depend on run order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from listingflow.operators.keyed import semi_join, anti_join
from listingflow.schemas import ROW_ID
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Update


class JournalChanges(NamedTuple):
    """The partitions that received new rows, and all existing and new rows of the affected keys.

    ``measured`` is a superset of ``rows`` that needs no join, so skewed keys are cheap to detect.
    """

    partitions: list[str]
    rows: DataFrame
    measured: DataFrame


def append_to_journal(
    update: Update, journal: Table, incoming: DataFrame, key: Sequence[str]
) -> JournalChanges:
    """Append sightings not yet in the journal. Only their partitions are read, in a single scan.

    The journal is partitioned by part of ``key``, so only keys in existing partitions have history.
    """
    existing_partitions = update.warehouse.partitions(journal)
    if not existing_partitions:
        update.append(journal, incoming)
        new_rows = update.written(journal)
        return JournalChanges(list(update.written_folders(journal)), new_rows, new_rows)

    incoming_keys = materialise(
        incoming.select(*key)
        .where(journal.partition().isin(existing_partitions))
        .distinct()
    )
    partition_rows = update.warehouse.read_beside(journal, incoming_keys)
    existing_rows = materialise(semi_join(partition_rows, incoming_keys, key))
    update.append(journal, anti_join(incoming, existing_rows, [*ROW_ID]))
    new_rows = update.written(journal)
    affected_rows = semi_join(
        existing_rows, update.written_to(journal, existing_partitions), key
    ).unionByName(new_rows)
    return JournalChanges(
        list(update.written_folders(journal)),
        affected_rows,
        existing_rows.unionByName(new_rows),
    )
