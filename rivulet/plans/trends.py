"""What is gaining or typical: articles whose views grew, and words that set a forum group apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.broadcast import materialize
from rivulet.plans.comments import read_comments
from rivulet.plans.pageviews import ENGLISH_ARTICLE_ROWS_SQL, english_article_views, read_pagecounts
from rivulet.functions.text import words
from rivulet.session import scratch_path

# Reference SQL (DuckDB).
GROWING_ARTICLES_PER_DAY_SQL = f"""
WITH r AS (SELECT strptime(substr(hour, 1, 8), '%Y%m%d')::DATE AS day, title, views FROM ({ENGLISH_ARTICLE_ROWS_SQL}) WHERE views IS NOT NULL),
d AS (SELECT day, title, sum(views) AS views FROM r GROUP BY ALL),
g AS (SELECT a.day, a.title, a.views, a.views - coalesce(b.views, 0) AS growth
      FROM d a LEFT JOIN d b ON b.title = a.title AND b.day = a.day - 1 WHERE a.day - 1 IN (SELECT day FROM r)),
p AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, views DESC, title) AS position FROM g WHERE growth > 0)
SELECT strftime(day, '%Y%m%d') AS day, CAST(position AS INTEGER) AS position, title, CAST(views AS BIGINT) AS views, CAST(growth AS BIGINT) AS growth
FROM p WHERE position <= 10
"""

TELLING_WORDS_PER_GROUP_SQL = r"""
WITH w AS (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[!-/:-@\[-`{-~\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS word FROM comments),
c AS (SELECT subreddit, word, CAST(count(*) AS DOUBLE) AS a FROM w WHERE word <> '' GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY subreddit) AS na, sum(a) OVER () AS n FROM c),
s AS (SELECT *, 2 * (a * ln(a / (na * (a + b) / n)) + CASE WHEN b > 0 THEN b * ln(b / ((n - na) * (a + b) / n)) ELSE 0 END) AS score
      FROM t WHERE a * (n - na) > b * na),
p AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word) AS position FROM s)
SELECT subreddit, CAST(position AS INTEGER) AS position, word, CAST(a AS BIGINT) AS count, score FROM p WHERE position <= 10
"""


def trending_articles(pagecounts: DataFrame, k: int = 10) -> DataFrame:
    """(day, position, title, views, growth): per day the ``k`` English articles that gained most views since the day before.

    Each row counts on its own day and, as the day before, on the next, so one grouping finds both sums. A day
    counts only if the day before has rows.
    """
    day = F.to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    rows = english_article_views(pagecounts).where(F.col("views").isNotNull()).groupBy(day.alias("day"), "title").agg(F.sum("views").alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(F.struct(F.col("day"), F.col("n").alias("views"), none.alias("before")),
                    F.struct(F.date_add("day", 1).alias("day"), none.alias("views"), F.col("n").alias("before")))
    both = rows.select("title", F.inline(sides)).groupBy("day", "title").agg(F.sum("views").alias("views"), F.sum("before").alias("before"))
    followed = rows.select(F.date_add("day", 1).alias("day")).distinct()
    gained = both.withColumn("growth", F.col("views") - F.col("before")).where(F.col("growth") > 0).join(followed, "day", "left_semi")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("growth").desc(), F.col("views").desc(), "title"))
    return (gained.withColumn("position", place).where(F.col("position") <= k)
            .select(F.date_format("day", "yyyyMMdd").alias("day"), "position", "title", "views", "growth"))


def group_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """(subreddit, position, word, count, score): the ``k`` words that a group uses most beyond what all groups do.

    The score is the log-likelihood ratio of the word's counts in the group and in all others. Words are counted by group
    once; everything after works on these counts.
    """
    tokens = comments.select("subreddit", F.explode(words(F.col("body"))).alias("word")).where(F.col("word") != "")
    counted = materialize(tokens.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count")), "group-words")
    everywhere = counted.groupBy("word").agg(F.sum("count").cast("double").alias("both"))
    sizes = counted.groupBy("subreddit").agg(F.sum("count").cast("double").alias("own"))
    total = float(counted.agg(F.sum("count")).first()[0] or 0)
    a, both, own, all_words = F.col("count").cast("double"), F.col("both"), F.col("own"), F.lit(total)
    b, others = both - a, all_words - own
    score = 2 * (a * F.ln(a / (own * both / all_words)) + F.when(b > 0, b * F.ln(b / (others * both / all_words))).otherwise(0.0))
    scored = (counted.join(everywhere, "word").join(sizes, "subreddit").where(a * others > b * own)
              .select("subreddit", "word", "count", score.alias("score")))
    place = F.row_number().over(Window.partitionBy("subreddit").orderBy(F.col("score").desc(), "word"))
    return (scored.withColumn("position", place).where(F.col("position") <= k)
            .select("subreddit", "position", "word", "count", "score"))


def _written(result: DataFrame, output: str | None, name: str) -> DataFrame:
    out = output or scratch_path(result.sparkSession, name)
    result.write.parquet(out)
    return result.sparkSession.read.schema(result.schema).parquet(out)


def trending_articles_job(spark: SparkSession, tables: str, output: str | None = None, k: int = 10) -> DataFrame:
    """Trending articles of every day, written as Parquet."""
    return _written(trending_articles(read_pagecounts(spark, tables), k), output, "trending-articles")


def group_keywords_job(spark: SparkSession, tables: str, output: str | None = None, k: int = 10) -> DataFrame:
    """Keywords of every forum group, written as Parquet."""
    return _written(group_keywords(read_comments(spark, tables), k), output, "group-keywords")
