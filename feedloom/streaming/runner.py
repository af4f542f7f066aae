"""Run a streaming query over all available input, checkpoint it, and stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.sources.topics import DataLossError


def drain_batches(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch of the available input.

    A run with the same ``checkpoint`` resumes where this one stopped and may replay the last
    batch. With a trigger ``interval``, such as ``"1 minute"``, the query keeps polling for new
    input instead of stopping.
    """
    data_loss_errors: list[DataLossError] = []

    def process_and_record_loss(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except DataLossError as error:
            data_loss_errors.append(error)
            raise

    writer = df.writeStream.outputMode("update").foreachBatch(process_and_record_loss)
    try:
        return _run_query(writer, checkpoint, interval)
    except StreamingQueryException as query_error:
        # Data loss needs intervention rather than a retry, so preserve its exception type.
        if data_loss_errors:
            raise data_loss_errors[0] from query_error
        raise


def drain_to_parquet(
    df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`drain_batches`, but write each row exactly once through Spark's file sink."""
    return _run_query(
        df.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


def _run_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
