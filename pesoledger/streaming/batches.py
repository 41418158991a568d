"""Exactly-once streaming writes to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pesoledger.sources.tables import Batch, StoredTable


def process_available_batches(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on every available micro-batch, blocking until all are processed.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID.
    ``process_batch`` commits under that ID, so a table skips batches it has already committed. The
    checkpoint and any state tables are stored in the table's directory, so deleting that directory
    resets the stream.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch("stream", batch_id)
            )
        )
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
