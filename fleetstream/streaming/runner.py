"""Starting streaming queries and running them to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ONE_SECOND = "1 second"


class BatchId(int):
    """A micro-batch's number, with the identity of the query whose checkpoint counts it."""

    run: str

    def __new__(cls, number: int, run: str) -> BatchId:
        self = super().__new__(cls, number)
        self.run = run
        return self


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    trigger: str | None = ONE_SECOND,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query; `trigger=None` processes what is available, then stops."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint: a restart has the same, a new checkpoint another.
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        process_batch(batch, BatchId(batch_id, run))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an `availableNow` query to finish; re-raise its failure."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
