"""Keyed tables: an append-only store addressed by a key, in any Spark data source.

The default format is parquet on shared storage. A wide-column store is reached the
same way by naming its connector format and options, e.g.
``fmt="org.apache.spark.sql.cassandra", options={"keyspace": ks, "table": t}``;
its primary key then lives in the store's own table definition. Within each written
file rows are sorted by the key, so parquet row-group statistics let a lookup of one
key skip most of the data.

Batch loads and streams can share one parquet table: a batch load adds files, a stream
adds a folder per micro-batch, and a read takes all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.common import finish


def append_keyed(df: DataFrame, target: str | None, keys: Sequence[str],
                 fmt: str = "parquet", options: Mapping[str, str] | None = None,
                 files: int | None = None) -> None:
    """Append ``df`` to the keyed table; ``files`` spreads rows evenly over that many files."""
    if files:
        df = df.repartition(files)
    if fmt == "parquet":
        df = df.sortWithinPartitions(*keys)
    writer = df.write.format(fmt).mode("append").options(**dict(options or {}))
    if target is None:
        writer.save()
    else:
        writer.save(target)


def append_stream_keyed(stream: DataFrame, target: str, keys: Sequence[str], checkpoint: str,
                        stop_after_batches: int | None = None) -> None:
    """Append what has arrived on ``stream`` to a parquet keyed table, every row once.

    Each micro-batch is written to a folder named for the stream and the batch. A batch
    repeated after a failure has the same name, so it replaces its own unfinished attempt.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{target}/stream-{query}/batch-{batch_id}")

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finish(query, stop_after_batches)


def read_keyed(spark: SparkSession, target: str | None, ddl: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a keyed table back with its fixed schema."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if fmt == "parquet":
        reader = reader.schema(ddl).option("recursiveFileLookup", "true")
    return reader.load(target) if target is not None else reader.load()
