"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.runtime.scratch import scratch_scope, staged
from tenderhouse.runtime.session import write_defaults
from tenderhouse.sources.store import TableStore, Update

LAST_BATCH = "last_batch"


def start_stream(
    stream_df: DataFrame,
    location: str,
    apply_batch: Callable[[Update, DataFrame], None],
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Call ``apply_batch`` for each micro-batch and commit its changes in one snapshot.

    The snapshot also records the batch ID, so a committed batch that Spark replays after a restart
    is skipped. The checkpoint is inside the store, and the two must be kept or deleted together.
    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"5 minutes"``. ``prepare`` parses or reduces a batch before it is staged. Scratch
    tables are cleaned up after each batch.
    """
    spark = stream_df.sparkSession
    uri = TableStore(spark, location).uri

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, uri)
        # Staging evaluates the batch once and moves it to a session with AQE enabled.
        with scratch_scope(), staged(prepare(batch_df), spark) as staged_df:
            if batch_id > store.note(LAST_BATCH, -1):
                with store.update() as update:
                    apply_batch(update, staged_df)
                    update.note(LAST_BATCH, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with write_defaults(spark):
        return writer.option("checkpointLocation", f"{uri}/checkpoint").start()
