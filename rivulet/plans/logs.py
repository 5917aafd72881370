"""Web access logs: parsing, loading into a keyed store, per-host totals and correlation.

The stored log table is keyed by (host, id), where id is a random UUID given to each
loaded line. Lines that do not match the expected layout are dropped at parse time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.logs import log_matches, log_tokens, wall_clock
from rivulet.operators.moments import pearson
from rivulet.session import scratch_path
from rivulet.sources import replaceable
from rivulet.sources.files import write_parallelism
from rivulet.sources.keyed import append_keyed, append_stream_keyed, read_keyed
from rivulet.sources.tables import read_table, stream_parquet

STORED_KEYS = ["host", "id"]

_PARSE_SQL = r"""
  SELECT regexp_extract(line, '{p}', 1) AS host,
         try_strptime(regexp_extract(line, '{p}', 2), '%d/%b/%Y:%H:%M:%S') AS datetime,
         regexp_extract(line, '{p}', 4) AS path,
         TRY_CAST(regexp_extract(line, '{p}', 5) AS BIGINT) AS bytes
  FROM access_lines WHERE regexp_matches(line, '{p}')
""".format(p=r'^([^ \t\n\x0B\f\r]+) - - \[([^ \t\n\x0B\f\r]+) [+-]\d+\] "([A-Z]+) ([^ \t\n\x0B\f\r]+) HTTP/\d\.\d" \d+ (\d+)$')

# Reference SQL (DuckDB) over the raw access_lines table.
PARSED_LOG_ROWS_SQL = _PARSE_SQL

REQUESTS_AND_BYTES_PER_HOST_SQL = f"""
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({_PARSE_SQL}) GROUP BY host
"""

TOTAL_BYTES_SQL = f"""
SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM ({_PARSE_SQL})
"""

BUSIEST_HOST = "crawl7.indexbot.example"

ROWS_OF_BUSIEST_HOST_SQL = f"""
SELECT * FROM ({_PARSE_SQL}) WHERE host = '{BUSIEST_HOST}'
"""

REQUEST_BYTES_CORRELATION_SQL = f"""
WITH h AS (SELECT host, CAST(count(*) AS DOUBLE) AS x, CAST(sum(bytes) AS DOUBLE) AS y
           FROM ({_PARSE_SQL}) GROUP BY host),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM h)
SELECT n, CASE WHEN n >= 2 AND sx * sy <> 0 THEN c / (sx * sy) END AS r,
       CASE WHEN n >= 2 AND sx * sy <> 0 THEN (c / (sx * sy)) * (c / (sx * sy)) END AS r2
FROM s
"""

# The stored log table after one batch of writes: the latest write of a key replaces its row.
STORED_LOGS_AFTER_UPDATES_SQL = """
WITH latest AS (SELECT host, id, unnest(arg_max({'datetime': datetime, 'path': path, 'bytes': bytes}, written))
                FROM log_updates GROUP BY host, id)
SELECT host, id, datetime, path, bytes FROM latest
UNION ALL SELECT host, id, datetime, path, bytes FROM stored_logs s ANTI JOIN latest l ON s.host = l.host AND s.id = l.id
"""


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_lines")


# ---------------------------------------------------------------- transforms

def parse_access_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """(host, datetime, path, bytes) for every line of the expected layout."""
    line = F.col(col)
    tokens = lines.where(log_matches(line)).select(log_tokens(line).alias("t"))
    t = F.col("t")
    return tokens.select(t[0].alias("host"),
                         wall_clock(F.substring(t[3], 2, 1 << 20)).alias("datetime"),
                         t[6].alias("path"),
                         t[9].try_cast("bigint").alias("bytes"))


def with_ids(parsed: DataFrame) -> DataFrame:
    """Add ``id``, a random UUID string per row."""
    return parsed.select("host", "datetime", "path", "bytes", F.expr("uuid()").alias("id"))


def host_request_stats(parsed: DataFrame) -> DataFrame:
    """(host, requests, total_bytes); a partial aggregate, so a busy host is summed map-side."""
    return parsed.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                      F.sum("bytes").alias("total_bytes"))


def log_correlation(rows: DataFrame) -> DataFrame:
    """(n, r, r2): Pearson r across hosts between request count and byte total."""
    per_host = rows.groupBy("host").agg(F.count(F.lit(1)).alias("x"), F.sum("bytes").alias("y"))
    return pearson(per_host, "x", "y")


def total_bytes(rows: DataFrame) -> DataFrame:
    """One row: the sum of bytes, 0 when there are no rows."""
    return rows.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def logs_for_host(lines: DataFrame, host: str, col: str = "line") -> DataFrame:
    """Parsed rows of one host.

    A line of host h starts with 'h ', so the prefix test runs first: it is pushed to
    the parquet scan and most lines are never parsed.
    """
    candidates = lines.where(F.col(col).startswith(host + " "))
    return parse_access_log(candidates, col).where(F.col("host") == host)


def load_logs(lines: DataFrame, target: str | None, files: int | None = None, fmt: str = "parquet",
              options: Mapping[str, str] | None = None) -> None:
    """Parse, give ids, append to the keyed table, with the rows spread evenly over its files.

    There is one file per core or split of the input, whichever are more, or ``files``.

    Ids are drawn after any redistribution, in the writing stage, so a retried task
    simply writes a fresh attempt that the commit protocol keeps or discards whole.
    """
    parsed = parse_access_log(lines).repartition(files or write_parallelism(lines))
    append_keyed(with_ids(parsed), target, STORED_KEYS, fmt=fmt, options=options)


def read_stored_logs(spark: SparkSession, target: str | None, fmt: str = "parquet",
                     options: Mapping[str, str] | None = None) -> DataFrame:
    return read_keyed(spark, target, schemas.STORED_LOG, fmt=fmt, options=options)


def stored_rows_for_host(spark: SparkSession, target: str, host: str) -> DataFrame:
    """One host's rows read from the stored table.

    Each stored file is sorted by (host, id), so the equality filter, pushed to the
    parquet reader, skips every row group whose host range excludes ``host``.
    """
    stored = read_stored_logs(spark, target)
    return stored.where(F.col("host") == host)


def load_logs_resumable(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int = 1, stop_after_batches: int | None = None) -> None:
    """Load a folder of line files so that a stopped load, started again, stores each line once.

    The load runs as a stream over the source files. Progress (which files are done) is
    kept in the checkpoint folder, so a restart skips finished files and repeats at most the
    batch that was cut off. Other loads may add to the same table.
    ``stop_after_batches`` stops the load once that many batches have finished.
    """
    stream = stream_parquet(spark, source, schemas.ACCESS_LINES, files_per_batch)
    append_stream_keyed(with_ids(parse_access_log(stream)), target, STORED_KEYS, checkpoint, stop_after_batches)


# ---------------------------------------------------------------- jobs

def parse_access_log_job(spark: SparkSession, tables: str) -> DataFrame:
    return parse_access_log(read_lines(spark, tables))


def load_logs_job(spark: SparkSession, tables: str, output: str | None = None,
                  files: int | None = None) -> DataFrame:
    """Load every line once into an empty keyed table and read the table back."""
    out = output or scratch_path(spark, "stored-logs")
    load_logs(read_lines(spark, tables), out, files=files)
    return read_stored_logs(spark, out)


def log_correlation_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Correlation from the raw lines; written as JSON when ``output`` is given."""
    result = log_correlation(parse_access_log(read_lines(spark, tables)))
    if output:
        result.write.json(output)
    return result


def stored_log_correlation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation from the stored table after one load of the lines."""
    stored = load_logs_job(spark, tables)
    return log_correlation(stored.select("host", "bytes"))


def total_bytes_job(spark: SparkSession, tables: str) -> DataFrame:
    return total_bytes(parse_access_log(read_lines(spark, tables)))


def host_request_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    return host_request_stats(parse_access_log(read_lines(spark, tables)))


def logs_for_host_job(spark: SparkSession, tables: str, host: str = BUSIEST_HOST) -> DataFrame:
    return logs_for_host(read_lines(spark, tables), host)


def stored_logs_for_host_job(spark: SparkSession, tables: str, output: str | None = None,
                             host: str = BUSIEST_HOST) -> DataFrame:
    """Load the lines once into the keyed table, then look one host up in it."""
    out = output or scratch_path(spark, "stored-logs")
    load_logs(read_lines(spark, tables), out)
    return stored_rows_for_host(spark, out, host).drop("id")


def update_stored_logs_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Apply ``log_updates`` to the stored log table and read it back.

    The table lies at ``output/stored``. It is first filled from ``stored_logs`` if it isn't there yet, so later
    batches change the same table.
    """
    target = f"{output or scratch_path(spark, 'updated-logs')}/stored"
    columns = ["host", "id", "datetime", "path", "bytes"]
    if not replaceable.is_replaceable(spark, target):
        replaceable.create_replaceable(read_table(spark, tables, "stored_logs").select(*columns), target, STORED_KEYS)
    replaceable.replace_by_key(read_table(spark, tables, "log_updates"), target, ["written"])
    return replaceable.read_replaceable(spark, target)
