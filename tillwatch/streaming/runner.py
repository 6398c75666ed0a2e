"""Helpers for running streaming queries and writing their micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.sources.store import STREAM_BATCH_PREFIX, TableStore


def for_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    handler: Callable[[DataFrame, str], None],
    cache: bool = True,
) -> DataStreamWriter:
    """Call `handler` with each micro-batch's new or updated rows and the batch name.

    Spark may replay the last batch after a restart. `handler` must either be idempotent or commit
    with the batch name as its `delivery`, in which case the replay is skipped. Disable `cache` only
    for stateless queries whose batches are cheaper to re-read than to persist.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{STREAM_BATCH_PREFIX}{batch_id}"
        if store.has_applied(batch_name):
            return
        if cache:
            # Spark commits a partition's state only once it is fully read, which a join may skip.
            batch_df.persist().count()
        try:
            handler(batch_df, batch_name)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run(
    writer: DataStreamWriter, store: TableStore, trigger_interval: str | None = None
) -> None:
    """Process all available input, or keep running at a `trigger_interval` such as "5 minutes".

    The checkpoint is kept in the store's folder, so each folder supports only one streaming query.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{store.folder}/_stream").trigger(
        **trigger
    )
    writer.start().awaitTermination()
