"""Least-squares line over a stream of 'x y' text messages.

The stream keeps five sums (n, Sx, Sy, Sxx, Sxy) in checkpointed state and, after every
batch, emits the line through all points received so far. Messages that are not two
numbers are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.moments import line_from_sums, regression_sums
from rivulet.sources.tables import stream_table
from rivulet.streaming.common import complete_to_table, scratch


def parse_points(messages: DataFrame, col: str = "value") -> DataFrame:
    """(x, y) doubles from messages of exactly two numbers separated by white space."""
    parts = F.split(F.trim(F.col(col).cast("string")), r"\s+")
    pts = messages.select(F.get(parts, 0).try_cast("double").alias("x"),
                          F.get(parts, 1).try_cast("double").alias("y"),
                          F.size(parts).alias("k"))
    return pts.where((F.col("k") == 2) & F.col("x").isNotNull() & F.col("y").isNotNull()) \
              .select("x", "y")


def regression_line(points: DataFrame) -> DataFrame:
    """(alpha, beta) through all points; also valid on a stream in complete mode."""
    return line_from_sums(points.agg(*regression_sums(F.col("x"), F.col("y"))))


def file_messages(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages from text files in ``source``, one message per line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(source)


def broker_messages(spark: SparkSession, servers: str, topics: Sequence[str],
                    starting_offsets: str = "earliest") -> DataFrame:
    """A stream of (topic, value) from Kafka topics (needs Spark's Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load()
            .select("topic", F.col("value").cast("string").alias("value")))


DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Reference SQL (DuckDB) for the line of every topic.
LINE_PER_TOPIC_SQL = r"""
WITH m AS (SELECT topic, split_part(value, ' ', 1) AS a, split_part(value, ' ', 2) AS b FROM point_messages),
p AS (SELECT topic, CASE WHEN regexp_full_match(a, '{d}') AND regexp_full_match(b, '{d}') THEN TRY_CAST(a AS DOUBLE) END AS x,
             TRY_CAST(b AS DOUBLE) AS y FROM m),
s AS (SELECT topic, count(x) AS n, regr_slope(y, x) AS slope, avg(x) FILTER (x IS NOT NULL) AS mx, avg(y) FILTER (x IS NOT NULL) AS my,
             min(x) < max(x) AS spread FROM p GROUP BY topic)
SELECT topic, n, CASE WHEN spread THEN my - slope * mx END AS alpha, CASE WHEN spread THEN slope END AS beta FROM s
""".replace("{d}", DECIMAL[2:-2])


def topic_points(messages: DataFrame) -> DataFrame:
    """(topic, x, y) for each message; x and y are NULL unless the first two pieces are finite decimal numbers.

    A message is cut at every single space.
    """
    pieces = F.split("value", " ")
    number = lambda i: F.when(F.get(pieces, F.lit(i)).rlike(DECIMAL), F.get(pieces, F.lit(i)).try_cast("double"))
    read = messages.select("topic", number(0).alias("x"), number(1).alias("y"))
    point = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    return read.select("topic", *[F.when(point, F.col(c)).alias(c) for c in ("x", "y")])


def topic_lines(messages: DataFrame) -> DataFrame:
    """(topic, n, alpha, beta): the least-squares line through the points of each topic, also on a stream.

    Means and central moments are kept and merged, not plain sums, which cancel out where nearly all x are equal. Topics
    without points, or with equal x only, keep their row, with alpha and beta NULL.
    """
    x, y = F.col("x"), F.col("y")
    sums = topic_points(messages).groupBy("topic").agg(
        F.count("x").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.covar_pop(x, y).alias("cov"),
        F.var_pop("x").alias("var"), (F.min("x") < F.max("x")).alias("spread"))
    beta = F.when(F.col("spread"), F.try_divide("cov", "var"))
    return sums.select("topic", "n", (F.col("my") - beta * F.col("mx")).alias("alpha"), beta.alias("beta"))


def topic_regression_job(spark: SparkSession, tables: str, output: str | None = None, servers: str | None = None,
                         topics: Sequence[str] = (), max_files: int | None = None, stop_after_batches: int | None = None,
                         wait_seconds: float | None = None, console: bool = False) -> DataFrame:
    """The line of every topic, rewritten at ``output/lines`` after each batch of messages.

    Messages come from the table ``point_messages``, or from ``topics`` of the broker at ``servers`` when
    given; there, ``wait_seconds`` says how long to listen. Started again with the same ``output``, the job goes on where it stopped.
    """
    out = output or scratch(spark, "topic-regression")
    messages = broker_messages(spark, servers, topics) if servers else stream_table(spark, tables, "point_messages", max_files)
    return complete_to_table(topic_lines(messages), f"{out}/lines", f"{out}/_checkpoint", stop_after_batches, wait_seconds, console)


def running_line(messages: DataFrame, checkpoint: str, stop_after_batches: int | None = None,
                 wait_seconds: float | None = None, console: bool = False,
                 output: str | None = None) -> DataFrame:
    """Run the regression over any message stream; returns the result table (one row),
    rewritten after every batch at ``output`` (default: beside the checkpoint)."""
    line = regression_line(parse_points(messages))
    return complete_to_table(line, output or f"{checkpoint}-line", checkpoint,
                             stop_after_batches, wait_seconds, console)


def running_regression(spark: SparkSession, source: str, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Run the stream over the message files in ``source`` (text, one message per line).

    Restarting with the same ``checkpoint`` resumes from the saved sums and reads only
    files that arrived since. Returns the result table (one row).
    """
    return running_line(file_messages(spark, source, max_files_per_trigger),
                        checkpoint or scratch(spark, "running-regression"), stop_after_batches)


def regression_batch(spark: SparkSession, source: str) -> DataFrame:
    """The same line computed once over all message files in ``source``."""
    return regression_line(parse_points(spark.read.text(source)))
