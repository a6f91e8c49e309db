"""Publish each micro-batch of a stream exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listingflow.storage.warehouse import Update, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``rows`` and the changes that each of its micro-batches makes to a warehouse."""

    name: str
    rows: DataFrame
    apply: Callable[[Update, DataFrame], object]
    output_mode: str = "append"

    def start(self, output_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Its progress is kept beside its tables in ``output_dir``.

        It looks for new files at the interval ``every``, such as ``"5 minutes"``. Without one, it
        processes what has landed and stops.
        """
        warehouse = Warehouse(self.rows.sparkSession, output_dir)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse.folder}/_streams/{self.name}")
            .foreachBatch(
                lambda batch, batch_id: self.publish(warehouse, batch, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, output_dir: str) -> None:
        """Process everything that has landed since the last time, and wait until that is done."""
        self.start(output_dir).awaitTermination()

    def publish(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it was published before the stream was stopped.

        The batch's number is published together with its changes. A skipped batch is still
        evaluated, because that is what commits the stream's state.
        """
        if batch_id <= warehouse.last_batch(self.name):
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.update() as update:
            self.apply(update, batch)
            update.stream_batches[self.name] = batch_id
