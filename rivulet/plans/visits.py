"""Visits: the requests of one host, cut where it was idle for long enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.plans.logs import PARSED_LOG_ROWS_SQL, parse_access_log, read_lines

IDLE_SECONDS = 30 * 60

# Reference SQL (DuckDB) for visits half an hour apart.
VISITS_PER_HOST_SQL = f"""
WITH r AS (SELECT * FROM ({PARSED_LOG_ROWS_SQL}) WHERE datetime IS NOT NULL),
s AS (SELECT *, CASE WHEN datetime < lag(datetime) OVER w + INTERVAL {IDLE_SECONDS} SECOND THEN 0 ELSE 1 END AS first
      FROM r WINDOW w AS (PARTITION BY host ORDER BY datetime)),
v AS (SELECT *, sum(first) OVER (PARTITION BY host ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT host, min(datetime) AS visit_start, max(datetime) AS visit_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM v GROUP BY host, visit
"""


def _seconds(t: Column) -> Column:
    """Whole seconds since 1970 on the clock that wrote ``t``, whatever the session's time zone."""
    return F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t).cast("long")


def host_visits(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """(host, visit_start, visit_end, requests, total_bytes) from rows of host, datetime and bytes.

    A request ``idle_seconds`` or more after the host's last one starts a new visit. Rows without a time are left out.

    Requests in one stretch of ``idle_seconds`` always belong together, so they are first added up by host
    and stretch, inside the tasks that read them. What a host has left to put in order then depends on the length of the
    log, 48 rows a day at half an hour, not on its number of requests.
    """
    timed = requests.where(F.col("datetime").isNotNull())
    stretch = F.floor(_seconds(F.col("datetime")) / idle_seconds)
    parts = timed.groupBy("host", stretch.alias("stretch")).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    by_time = Window.partitionBy("host").orderBy("stretch")
    idle = F.col("first") >= F.lag("last").over(by_time) + F.make_dt_interval(secs=F.lit(idle_seconds))
    cut = parts.withColumn("new", F.coalesce(idle, F.lit(True)).cast("int"))
    numbered = cut.withColumn("visit", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("host", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").alias("requests"),
                 F.sum("bytes").alias("total_bytes")).drop("visit"))


def host_visits_job(spark: SparkSession, tables: str, output: str | None = None, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Visits in the access log; written as Parquet when ``output`` is given."""
    visits = host_visits(parse_access_log(read_lines(spark, tables)), idle_seconds)
    if output:
        visits.write.parquet(output)
        return spark.read.schema(visits.schema).parquet(output)
    return visits
