"""Forum-comment jobs: group means, score buckets, relative scores, validation, dedupe.

A group is an exact ``subreddit`` value (case matters). Means are over non-NULL scores
with every row counted, exact repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.broadcast import broadcast_if_small
from rivulet.operators.salting import salted_join
from rivulet.session import scratch_path
from rivulet.sources import files
from rivulet.sources.tables import read_table

GROUP_AVERAGE_SCHEMA = "subreddit STRING, avg_score DOUBLE"
BUCKETED_SCHEMA = "subreddit STRING, score BIGINT, author STRING, bucket STRING"
RELATIVE_SCHEMA = "rel_score DOUBLE, author STRING"

# Reference SQL (DuckDB) over the raw comments table, used by the tests.
MEAN_SCORE_PER_GROUP_SQL = """
SELECT subreddit, CAST(avg(score) AS DOUBLE) AS avg_score
FROM comments GROUP BY subreddit
"""

SCORE_BUCKETS_SQL = """
SELECT subreddit, score, author,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS bucket
FROM comments
WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""

SCORE_OVER_GROUP_MEAN_SQL = """
WITH means AS (
  SELECT subreddit, avg(score) AS mean FROM comments
  GROUP BY subreddit HAVING avg(score) > 0)
SELECT CAST(c.score AS DOUBLE) / m.mean AS rel_score, c.author
FROM comments c JOIN means m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL
ORDER BY rel_score DESC
"""

QUARANTINED_COMMENTS_SQL = """
SELECT id, subreddit, author, score,
       CASE WHEN subreddit IS NULL THEN 'subreddit' ELSE 'score' END AS reason
FROM comments WHERE subreddit IS NULL OR score IS NULL
"""

DISTINCT_COMMENTS_SQL = "SELECT DISTINCT * FROM comments"


def read_comments(spark: SparkSession, tables: str) -> DataFrame:
    """The comments table with its fixed schema."""
    return read_table(spark, tables, "comments")


# ---------------------------------------------------------------- transforms

def group_average(comments: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """Mean of ``value`` per ``key`` as a double (partial then final aggregate)."""
    return comments.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias("avg_score"))


def split_by_score(comments: DataFrame, contains: str = "e") -> DataFrame:
    """Rows of groups whose name contains ``contains``, tagged positive (> 0) or negative."""
    kept = comments.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
    bucket = F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative"))
    return kept.select("subreddit", "score", "author", bucket.alias("bucket"))


def positive_group_means(comments: DataFrame) -> DataFrame:
    """(subreddit, mean) for groups whose mean score is above zero."""
    means = comments.groupBy("subreddit").agg(F.avg(F.col("score").cast("double")).alias("mean"))
    return means.where(F.col("mean") > 0)


def _relative(comments: DataFrame, means: DataFrame, salted: bool) -> DataFrame:
    scored = comments.where(F.col("score").isNotNull()).select("subreddit", "score", "author")
    joined = (salted_join(scored, means, ["subreddit"]) if salted
              else scored.join(means, on="subreddit", how="inner"))
    return joined.select((F.col("score").cast("double") / F.col("mean")).alias("rel_score"),
                         "author")


def _order_relative(df: DataFrame) -> DataFrame:
    # The row position only breaks ties; it lets the range partitioner split a run of
    # equal scores (even exact copies) across tasks instead of sending them all to one.
    return df.orderBy(F.col("rel_score").desc(), F.monotonically_increasing_id())


def relative_score(comments: DataFrame) -> DataFrame:
    """score / group mean for groups with a positive mean, highest first.

    The join back to the means is a salted shuffle join, so a group holding a large
    share of the comments is split over several partitions.
    """
    return _order_relative(_relative(comments, positive_group_means(comments), salted=True))


def relative_score_broadcast(comments: DataFrame, max_groups: int = 2_000_000) -> DataFrame:
    """As :func:`relative_score`, but the table of means is computed once and broadcast.

    The means are materialised and counted first; above ``max_groups`` rows the join
    falls back to a salted shuffle join so the broadcast can never outgrow executor memory.
    """
    means, broadcast = broadcast_if_small(positive_group_means(comments), max_groups)
    return _order_relative(_relative(comments, means, salted=not broadcast))


def quarantine_reason(comments: DataFrame) -> DataFrame:
    """Every comment with ``reason``: 'subreddit' or 'score' when that field is missing."""
    reason = (F.when(F.col("subreddit").isNull(), F.lit("subreddit"))
               .when(F.col("score").isNull(), F.lit("score")))
    return comments.select("*", reason.alias("reason"))


def dedupe_comments(comments: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all columns compared, NULL equal to NULL)."""
    return comments.distinct()


# ---------------------------------------------------------------- jobs

def group_average_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Group means written as JSON lines (``json/``) and headerless CSV (``csv/``)."""
    out = output or scratch_path(spark, "group-average")
    files.write_json(group_average(read_comments(spark, tables)), f"{out}/json")
    written = files.read_json(spark, f"{out}/json", GROUP_AVERAGE_SCHEMA)
    files.write_csv(written, f"{out}/csv")
    return written


def split_by_score_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One pass over the comments, one JSON folder per bucket (``bucket=positive`` ...)."""
    out = output or scratch_path(spark, "split-by-score")
    files.write_json(split_by_score(read_comments(spark, tables)), out, partition_by=["bucket"])
    back = spark.read.schema(BUCKETED_SCHEMA).json(out)
    return back.select("subreddit", "score", "author", "bucket")


def relative_score_job(spark: SparkSession, tables: str, output: str | None = None,
                       broadcast: bool = False) -> DataFrame:
    """Relative scores written as JSON lines in descending order."""
    out = output or scratch_path(spark, "relative-score")
    comments = read_comments(spark, tables)
    result = relative_score_broadcast(comments) if broadcast else relative_score(comments)
    files.write_json(result, out)
    return _order_relative(files.read_json(spark, out, RELATIVE_SCHEMA))


def relative_score_broadcast_job(spark: SparkSession, tables: str,
                                 output: str | None = None) -> DataFrame:
    """:func:`relative_score_job` with broadcast group means."""
    return relative_score_job(spark, tables, output, broadcast=True)


QUARANTINE_SCHEMA = "id STRING, subreddit STRING, author STRING, score BIGINT, reason STRING"


def validate_comments_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Split comments in one pass: good rows form the clean table (``table=clean``), bad
    rows with their reason the quarantine table (``table=quarantine``). Returns the bad rows.

    One partitioned write produces both folders, so the input is read once.
    """
    out = output or scratch_path(spark, "validate-comments")
    tagged = quarantine_reason(read_comments(spark, tables))
    which = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged.select("*", which.alias("table")).write.partitionBy("table").parquet(out)
    return _read_side(spark, out, QUARANTINE_SCHEMA, "quarantine")


def _read_side(spark: SparkSession, output: str, ddl: str, table: str) -> DataFrame:
    """One side of a validated load, also when it has no rows and so no folder of its own."""
    both = spark.read.schema(f"{ddl}, table STRING").parquet(output)
    return both.where(F.col("table") == table).drop("table")


def dedupe_comments_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct comment rows."""
    return dedupe_comments(read_comments(spark, tables))


def read_clean_comments(spark: SparkSession, output: str) -> DataFrame:
    """The clean table written by :func:`validate_comments_job` to ``output``."""
    return _read_side(spark, output, schemas.COMMENTS, "clean")
