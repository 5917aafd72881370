"""Running streams to completion and collecting their results."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def finish(query: StreamingQuery, stop_after_batches: int | None = None,
           poll_seconds: float = 0.2, wait_seconds: float | None = None) -> None:
    """Wait for the query to end, stop it once enough batches have run, or stop it after
    ``wait_seconds`` (for a query on an unbounded source)."""
    if wait_seconds is not None:
        query.awaitTermination(wait_seconds)
        if query.isActive:
            query.stop()
        return
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        done = {p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0}
        if len(done) >= stop_after_batches:
            query.stop()
            break
        time.sleep(poll_seconds)
    query.awaitTermination()


def complete_to_table(result: DataFrame, path: str, checkpoint: str,
                      stop_after_batches: int | None = None, wait_seconds: float | None = None,
                      console: bool = False) -> DataFrame:
    """Run an aggregating stream in complete mode; after every batch the whole result
    replaces the parquet table at ``path``. Returns that table.

    The result is written by the executors, so it never has to fit on the Spark driver.
    Replaying a batch after a failure rewrites the same result, so the table ends right.
    ``console`` also prints the first rows of every updated result.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
        if console:
            print(f"Batch {batch_id}")
            batch.sparkSession.read.schema(result.schema).parquet(path).show(truncate=False)

    writer = (result.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if wait_seconds is None else writer
    query = writer.start()
    finish(query, stop_after_batches, wait_seconds=wait_seconds)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def append_files(result: DataFrame, fmt: str, path: str, checkpoint: str,
                 partition_by: list[str] | None = None, options: dict[str, str] | None = None,
                 stop_after_batches: int | None = None) -> None:
    """Append a stream to files. The sink's log makes each batch all-or-nothing."""
    writer = (result.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    finish(writer.trigger(availableNow=True).start(), stop_after_batches)


def scratch(spark: SparkSession, name: str) -> str:
    from rivulet.session import scratch_path
    return scratch_path(spark, name)
