"""Apply micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.errors import MissingInputError
from quarterbook.sources.store import Transaction, TableStore


def process_available(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, Transaction], None],
    output_mode: str = "append",
) -> None:
    """Apply all unprocessed micro-batches that are currently available, then stop.

    A batch's writes are committed atomically with its id. If the job fails before the commit, the
    batch is replayed and its earlier writes are never visible; if it fails after, the replayed
    batch is skipped. The stream's checkpoint lives in the store, so use one store per job.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        # Batch ids restart with every new checkpoint, so they are only comparable per query id.
        stream_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if txn.notes.get("stream_id", stream_id) != stream_id:
            raise MissingInputError(
                f"The checkpoint of the stream that fed {store.root} is gone."
            )
        if batch_id > txn.notes.get("batch_id", -1):
            apply_batch(batch_df, txn)
            txn.commit(stream_id=stream_id, batch_id=batch_id)
        else:
            # A stateful query only commits its state when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
