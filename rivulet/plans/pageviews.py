"""Hourly page-view leaders.

An English article is a row with language exactly 'en' whose title is neither
'Main_Page' nor starts with 'Special:' (all case-sensitive). NULL view counts never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.broadcast import materialize
from rivulet.operators.ranking import top_one, top_ties
from rivulet.session import scratch_path
from rivulet.sources import files
from rivulet.sources.tables import read_table

TOP_PAGES_SCHEMA = "hour STRING, title STRING, views BIGINT"
FILE_NAME_HOUR = r"^pagecounts-(\d{8}-\d{2})"

_ENGLISH_SQL = ("language = 'en' AND title <> 'Main_Page' "
                "AND NOT starts_with(title, 'Special:')")

# Reference SQL (DuckDB) over the raw pagecounts table.
ENGLISH_ARTICLE_ROWS_SQL = f"""
SELECT hour, title, views, bytes FROM pagecounts WHERE {_ENGLISH_SQL}
"""

MAX_VIEWS_PER_HOUR_SQL = f"""
SELECT hour, max(views) AS views FROM pagecounts
WHERE {_ENGLISH_SQL} AND views IS NOT NULL GROUP BY hour
"""

TOP_PAGE_PER_HOUR_SQL = f"""
SELECT hour, max(views) AS views,
       max(title) FILTER (WHERE views = mx) AS title
FROM (SELECT *, max(views) OVER (PARTITION BY hour) AS mx FROM pagecounts
      WHERE {_ENGLISH_SQL} AND views IS NOT NULL)
GROUP BY hour ORDER BY hour
"""

TIED_TOP_PAGES_PER_HOUR_SQL = f"""
WITH e AS (SELECT substr(hour, 1, 11) AS hour, title, views FROM pagecounts
           WHERE {_ENGLISH_SQL} AND views IS NOT NULL),
m AS (SELECT hour, max(views) AS views FROM e GROUP BY hour)
SELECT DISTINCT e.hour, e.title, e.views FROM e JOIN m ON e.hour = m.hour AND e.views = m.views
ORDER BY hour, title
"""

PAGEVIEW_ROWS_BY_FILE_HOUR_SQL = """
SELECT substr(hour, 1, 11) AS hour, language, title, views, bytes FROM pagecounts
"""


def read_pagecounts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pagecounts")


def english_articles(pagecounts: DataFrame) -> DataFrame:
    """Rows of English articles; every column kept, repeats kept."""
    return pagecounts.where((F.col("language") == "en") & (F.col("title") != "Main_Page")
                            & ~F.col("title").startswith("Special:"))


def english_article_views(pagecounts: DataFrame) -> DataFrame:
    """The shared filter, projected to hour, title, views, bytes."""
    return english_articles(pagecounts).select("hour", "title", "views", "bytes")


def hourly_max_views(pagecounts: DataFrame) -> DataFrame:
    """(hour, views): the largest English-article count per stored hour value."""
    counted = english_articles(pagecounts).where(F.col("views").isNotNull())
    return counted.groupBy("hour").agg(F.max("views").alias("views"))


def hourly_top_page(pagecounts: DataFrame) -> DataFrame:
    """(hour, views, title): one leader per hour; a tie goes to the greatest title."""
    counted = english_articles(pagecounts).where(F.col("views").isNotNull())
    return top_one(counted, ["hour"], ["views", "title"], []).orderBy("hour")


def _short_hour_titles(pagecounts: DataFrame) -> DataFrame:
    # One row per (short hour, title) with its best count: repeats collapse map-side
    # before anything is joined.
    counted = english_articles(pagecounts).where(F.col("views").isNotNull())
    short = counted.select(F.substring("hour", 1, 11).alias("hour"), "title", "views")
    return short.groupBy("hour", "title").agg(F.max("views").alias("views"))


def hourly_top_pages(pagecounts: DataFrame, broadcast_maxima: bool = False) -> DataFrame:
    """(hour, title, views): every title tied for the top of its 'yyyyMMdd-HH' hour."""
    titles = _short_hour_titles(pagecounts)
    tied = top_ties(titles, ["hour"], "views", broadcast_maxima=broadcast_maxima)
    return tied.select("hour", "title", "views").orderBy("hour", "title")


# ---------------------------------------------------------------- jobs

def english_article_views_job(spark: SparkSession, tables: str) -> DataFrame:
    return english_article_views(read_pagecounts(spark, tables))


def hourly_max_views_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Hourly maxima written as tab-separated 'hour views' lines."""
    out = output or scratch_path(spark, "hourly-max-views")
    result = hourly_max_views(read_pagecounts(spark, tables))
    files.write_lines(result.select(F.concat_ws("\t", "hour", F.col("views").cast("string"))), out)
    return files.read_csv(spark, out, "hour STRING, views BIGINT", sep="\t", quote="")


def hourly_top_page_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Hourly leaders written as '(hour, (views, title))' lines sorted by hour."""
    out = output or scratch_path(spark, "hourly-top-page")
    result = materialize(hourly_top_page(read_pagecounts(spark, tables))).orderBy("hour")
    quoted = F.concat(F.lit("'"), F.replace(F.col("title"), F.lit("'"), F.lit("\\'")), F.lit("'"))
    line = F.format_string("('%s', (%d, %s))", F.col("hour"), F.col("views"), quoted)
    files.write_lines(result.select(line), out)
    return result


def hourly_top_pages_job(spark: SparkSession, tables: str, output: str | None = None,
                         broadcast_maxima: bool = False) -> DataFrame:
    """Tied hourly leaders written as JSON lines sorted by hour and title."""
    out = output or scratch_path(spark, "hourly-top-pages")
    files.write_json(hourly_top_pages(read_pagecounts(spark, tables), broadcast_maxima), out)
    return files.read_json(spark, out, TOP_PAGES_SCHEMA).orderBy("hour", "title")


def hourly_top_pages_broadcast_job(spark: SparkSession, tables: str,
                                   output: str | None = None) -> DataFrame:
    """:func:`hourly_top_pages_job` with the hourly maxima broadcast to every task."""
    return hourly_top_pages_job(spark, tables, output, broadcast_maxima=True)


# ---------------------------------------------------------------- hourly files

#: What stands in the files for a space in a title, an empty title and a missing one.
TITLE_SPACE, TITLE_EMPTY, TITLE_NULL = "\x1f", "\x1e", "\x1d"


def write_hourly_files(pagecounts: DataFrame, output: str, files_per_hour: int = 1) -> None:
    """Write rows as 'language title views bytes' lines, gzip, ``files_per_hour`` for every hour.

    Files are named ``pagecounts-<hour>.gz``, further ones ``pagecounts-<hour>-<k>.gz``. Raise
    ``files_per_hour`` where one task is too slow for an hour. Separator characters stand for
    spaces and for empty titles, so every title survives the space-delimited layout.
    """
    spark = pagecounts.sparkSession
    field = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    title = F.when(F.col("title").isNull(), TITLE_NULL).when(F.col("title") == "", TITLE_EMPTY) \
        .otherwise(F.translate("title", " ", TITLE_SPACE))
    line = F.concat_ws(" ", "language", title, field("views"), field("bytes")).alias("value")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_hour))
    staged = f"{output}/_staging"
    (pagecounts.repartition(files.write_parallelism(pagecounts), "hour", part).select("hour", line)
         .write.option("compression", "gzip")
         .partitionBy("hour").text(staged))
    _name_files_by_hour(spark, staged, output)


def _name_files_by_hour(spark: SparkSession, staged: str, output: str) -> None:
    # Moving finished files is a metadata operation on the file system; no data passes
    # through the driver.
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(staged)
    fs = root.getFileSystem(conf)
    for folder in fs.listStatus(root):
        name = folder.getPath().getName()
        if not folder.isDirectory() or not name.startswith("hour="):
            continue
        hour = name[len("hour="):]
        parts = sorted((f.getPath() for f in fs.listStatus(folder.getPath())
                        if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
        for k, src in enumerate(parts):
            suffix = "" if k == 0 else f"-{k}"
            target = f"{output}/pagecounts-{hour}{suffix}.gz"
            if not fs.rename(src, Path(target)):
                raise OSError(f"{src} can't be moved to {target}; the written files stay in {staged}")
    fs.delete(root, True)


def read_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``pagecounts-*`` files back; the hour ('yyyyMMdd-HH') comes from the file name."""
    df = files.read_delimited_with_file_name(spark, f"{path}/pagecounts-*",
                                             schemas.PAGEVIEW_FILE_FIELDS, sep=" ")
    hour = F.regexp_extract("file_name", FILE_NAME_HOUR, 1)
    title = F.when(F.col("title") == TITLE_EMPTY, "").when(F.col("title") != TITLE_NULL, F.translate("title", TITLE_SPACE, " "))
    return df.select(hour.alias("hour"), "language", title.alias("title"), "views", "bytes")


def pageviews_from_files_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Round trip: write hourly files, read them back with the hour from the file name."""
    out = output or scratch_path(spark, "pageview-files")
    write_hourly_files(read_pagecounts(spark, tables), out)
    return read_hourly_files(spark, out)


def hourly_top_pages_from_files_job(spark: SparkSession, tables: str,
                                    output: str | None = None) -> DataFrame:
    """Tied hourly leaders computed from the hourly files, the hour taken from file names.

    The English-article filter runs on the text scan next to the file-name column, so
    it is applied while the files are read. The rows equal :func:`hourly_top_pages_job`.
    """
    out = output or scratch_path(spark, "hourly-top-pages-files")
    write_hourly_files(read_pagecounts(spark, tables), f"{out}/files")
    result = hourly_top_pages(read_hourly_files(spark, f"{out}/files"))
    files.write_json(result, f"{out}/top")
    return files.read_json(spark, f"{out}/top", TOP_PAGES_SCHEMA).orderBy("hour", "title")
