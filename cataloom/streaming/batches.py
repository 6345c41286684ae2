"""A ``foreachBatch`` helper for exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cataloom.plans.staging import staging_scope


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that calls ``write_batch(batch_df, label)`` per micro-batch.

    On restart, Spark replays the uncommitted batch with the same rows and label. Writes are
    idempotent because tables skip labels they have already committed. With an ``interval`` such as
    ``"1 minute"`` the query runs until stopped; otherwise it processes available data and exits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with staging_scope(spark):
            write_batch(batch_df, f"batch-{batch_id}-of-{query_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
