"""Streaming forms of the batch jobs; each final result equals its batch counterpart.

Every job reads its table as a file stream; ``max_files`` caps the files per micro-batch
(all available files by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.broadcast import materialize
from rivulet.operators.moments import pearson
from rivulet.plans import comments, logs, pageviews, weather
from rivulet.plans.text import word_counts
from rivulet.sources.keyed import append_stream_keyed
from rivulet.sources.replaceable import create_replaceable, is_replaceable, read_replaceable, replace_by_key
from rivulet.sources.tables import stream_table
from rivulet.streaming.common import append_files, complete_to_table, finish, scratch


def stream_word_count(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Word counts kept in checkpointed state while documents arrive."""
    out = output or scratch(spark, "stream-word-count")
    docs = stream_table(spark, tables, "documents", max_files).select("text")
    return complete_to_table(word_counts(docs), f"{out}/counts", f"{out}/_checkpoint")


def stream_group_average(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Per-group mean scores kept up to date as comments arrive."""
    out = output or scratch(spark, "stream-group-average")
    stream = stream_table(spark, tables, "comments", max_files)
    return complete_to_table(comments.group_average(stream), f"{out}/means", f"{out}/_checkpoint")


def stream_split_by_score(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Bucketed comments appended as JSON to one folder per bucket; returns what was written."""
    out = output or scratch(spark, "stream-split-by-score")
    rows = comments.split_by_score(stream_table(spark, tables, "comments", max_files))
    append_files(rows, "json", f"{out}/buckets", f"{out}/_checkpoint", partition_by=["bucket"])
    back = spark.read.schema(comments.BUCKETED_SCHEMA).json(f"{out}/buckets")
    return back.select("subreddit", "score", "author", "bucket")


def stream_weather_etl(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Cleaned readings appended as gzip JSON files as observations arrive."""
    out = output or scratch(spark, "stream-weather-etl")
    rows = weather.weather_etl(stream_table(spark, tables, "observations", max_files))
    append_files(rows, "json", f"{out}/readings", f"{out}/_checkpoint",
                 options={"compression": "gzip"})
    return spark.read.schema(weather.ETL_SCHEMA).json(f"{out}/readings")


def stream_load_logs(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Parse arriving lines, give ids, append to the stored log table (exactly once)."""
    out = output or scratch(spark, "stream-load-logs")
    rows = logs.with_ids(logs.parse_access_log(stream_table(spark, tables, "access_lines", max_files)))
    append_stream_keyed(rows, f"{out}/stored", logs.STORED_KEYS, f"{out}/_checkpoint")
    return logs.read_stored_logs(spark, f"{out}/stored")


def stream_total_bytes(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Running sum of bytes over all parsed lines."""
    out = output or scratch(spark, "stream-total-bytes")
    parsed = logs.parse_access_log(stream_table(spark, tables, "access_lines", max_files))
    total = parsed.agg(F.sum("bytes").alias("total_bytes"))
    table = complete_to_table(total, f"{out}/total", f"{out}/_checkpoint")
    return table.select(F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"))


def stream_log_correlation(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Per-host totals in checkpointed state; after each batch the correlation is recomputed.

    Spark cannot chain two streaming aggregations, so the stream keeps the per-host
    totals (complete mode) and each batch hands the full totals table to a batch
    correlation, whose one-row result replaces the previous one.
    """
    out = output or scratch(spark, "stream-log-correlation")
    parsed = logs.parse_access_log(stream_table(spark, tables, "access_lines", max_files))
    per_host = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("x"), F.sum("bytes").alias("y"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        pearson(batch, "x", "y").write.mode("overwrite").parquet(f"{out}/result")

    query = (per_host.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("n BIGINT, r DOUBLE, r2 DOUBLE").parquet(f"{out}/result")


def stream_hourly_max_views(spark: SparkSession, tables: str, output: str | None = None,
        max_files: int | None = None) -> DataFrame:
    """Hourly maxima over arriving page views. There is no watermark, so a late row still
    updates its hour; the state holds one row per hour."""
    out = output or scratch(spark, "stream-hourly-max")
    stream = stream_table(spark, tables, "pagecounts", max_files)
    return complete_to_table(pageviews.hourly_max_views(stream), f"{out}/maxima", f"{out}/_checkpoint")


# Reference SQL (DuckDB) for the traffic of each clock hour.
TRAFFIC_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', datetime) AS hour, count(*) AS requests, count(DISTINCT host) AS hosts, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({logs.PARSED_LOG_ROWS_SQL}) WHERE datetime IS NOT NULL GROUP BY ALL
"""


def hourly_traffic(per_host: DataFrame) -> DataFrame:
    """(hour, requests, hosts, total_bytes) from the totals of each hour and host."""
    return per_host.groupBy("hour").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("hosts"),
                                        F.sum("total_bytes").alias("total_bytes"))


def stream_hourly_traffic(spark: SparkSession, tables: str, output: str | None = None, max_files: int | None = None,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Requests, different hosts and bytes of every hour while log lines arrive, however late.

    The stream keeps one row for each hour and host, so hosts are counted exactly and a busy host is one row. Each batch
    sends on only the rows it changed; they replace the stored ones of the same hour and host, and the hours are added up from the table.
    Started again with the same ``output``, the job goes on where it stopped.
    """
    out = output or scratch(spark, "stream-hourly-traffic")
    target, keys = f"{out}/hosts", ["hour", "host"]
    parsed = logs.parse_access_log(stream_table(spark, tables, "access_lines", max_files)).where(F.col("datetime").isNotNull())
    per_host = parsed.groupBy(F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour"), "host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    if not is_replaceable(spark, target):
        create_replaceable(spark.createDataFrame([], per_host.schema), target, keys)
    query = (per_host.writeStream.outputMode("update").foreachBatch(lambda batch, _: replace_by_key(materialize(batch), target))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    finish(query, stop_after_batches)
    return hourly_traffic(read_replaceable(spark, target))
