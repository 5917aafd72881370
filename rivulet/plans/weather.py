"""Weather observations: cleaning, daily temperature ranges and the widest range per date.

Readings are in tenths of a degree. Only rows with no quality flag are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_ties
from rivulet.session import scratch_path
from rivulet.sources import files
from rivulet.sources.tables import read_table

ETL_SCHEMA = "station STRING, date STRING, tmax DOUBLE"
WIDEST_SCHEMA = "date STRING, station STRING, range DOUBLE"

# The same rules as SQL text over a named view of the observations. It runs as is on
# Spark and, as reference SQL, on DuckDB.
WIDEST_RANGE_SQL = """
WITH readings AS (
  SELECT station, date, observation, value FROM {view}
  WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')),
pairs AS (
  SELECT station, date,
         max(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
         min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
  FROM readings GROUP BY station, date),
ranges AS (
  SELECT station, date, tmax - tmin AS diff FROM pairs
  WHERE tmax IS NOT NULL AND tmin IS NOT NULL),
widest AS (SELECT date, max(diff) AS diff FROM ranges GROUP BY date)
SELECT r.date, r.station, CAST(r.diff AS DOUBLE) / 10 AS max_range
FROM ranges r JOIN widest w ON r.date = w.date AND r.diff = w.diff
ORDER BY r.date, r.station
"""

WIDEST_RANGE_PER_DATE_SQL = WIDEST_RANGE_SQL.format(view="observations").replace(
    "AS max_range", "AS range")

CANADIAN_TMAX_SQL = """
SELECT station, date, CAST(value AS DOUBLE) / 10 AS tmax FROM observations
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

STATION_DAY_RANGES_SQL = """
SELECT station, date, tmax, tmin, CAST(tmax - tmin AS DOUBLE) / 10 AS range FROM (
  SELECT station, date,
         max(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
         min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
  FROM observations WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
  GROUP BY station, date)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def read_observations(spark: SparkSession, tables: str) -> DataFrame:
    """The eight raw observation columns with a fixed schema."""
    return read_table(spark, tables, "observations")


def weather_etl(obs: DataFrame, prefix: str = "CA", observation: str = "TMAX") -> DataFrame:
    """(station, date, tmax in degrees) for unflagged readings of one measure and prefix."""
    kept = obs.where(F.col("qflag").isNull() & F.col("station").startswith(prefix)
                     & (F.col("observation") == observation))
    return kept.select("station", "date", (F.col("value").cast("double") / 10).alias("tmax"))


def daily_temp_range(obs: DataFrame) -> DataFrame:
    """(station, date, tmax, tmin, range): one conditional aggregate, no self-join.

    Repeated and re-issued readings collapse to the highest TMAX and the lowest TMIN.
    """
    unflagged = obs.where(F.col("qflag").isNull() & F.col("observation").isin("TMAX", "TMIN"))
    pairs = unflagged.groupBy("station", "date").agg(
        F.max(F.when(F.col("observation") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("observation") == "TMIN", F.col("value"))).alias("tmin"))
    both = pairs.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.select("station", "date", "tmax", "tmin",
                       ((F.col("tmax") - F.col("tmin")).cast("double") / 10).alias("range"))


def widest_temp_range(obs: DataFrame) -> DataFrame:
    """(date, station, range): every station tied for the date's widest integer range."""
    diffs = daily_temp_range(obs).select("date", "station",
                                         (F.col("tmax") - F.col("tmin")).alias("diff"))
    widest = top_ties(diffs, ["date"], "diff")
    return (widest.select("date", "station", (F.col("diff").cast("double") / 10).alias("range"))
                  .orderBy("date", "station"))


def widest_temp_range_sql(obs: DataFrame, view: str = "observations") -> DataFrame:
    """:func:`widest_temp_range` as SQL text over a temp view; the column is ``max_range``."""
    obs.createOrReplaceTempView(view)
    return obs.sparkSession.sql(WIDEST_RANGE_SQL.format(view=view))


# ---------------------------------------------------------------- jobs

def weather_etl_job(spark: SparkSession, tables: str, output: str | None = None,
                    prefix: str = "CA", observation: str = "TMAX") -> DataFrame:
    """Write the cleaned readings as gzip JSON lines, replacing the output folder."""
    out = output or scratch_path(spark, "weather-etl")
    files.write_json(weather_etl(read_observations(spark, tables), prefix, observation), out,
                     compression="gzip", mode="overwrite")
    return files.read_json(spark, out, ETL_SCHEMA)


def daily_temp_range_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_temp_range(read_observations(spark, tables))


def widest_temp_range_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Widest ranges written as headerless CSV sorted by date and station."""
    out = output or scratch_path(spark, "widest-temp-range")
    files.write_csv(widest_temp_range(read_observations(spark, tables)), out)
    return files.read_csv(spark, out, WIDEST_SCHEMA).orderBy("date", "station")


def widest_temp_range_sql_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The SQL-text version, written as headerless CSV sorted by date and station."""
    out = output or scratch_path(spark, "widest-temp-range-sql")
    files.write_csv(widest_temp_range_sql(read_observations(spark, tables)), out)
    return (files.read_csv(spark, out, "date STRING, station STRING, max_range DOUBLE")
                 .orderBy("date", "station"))
