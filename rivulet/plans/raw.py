"""Raw comment, weather and log files loaded into typed stored tables, with a report of what each column holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.plans.warehouse import load_table, warehouse_database
from rivulet.session import scratch_path
from rivulet.sources.files import read_json

RAW_DATABASE = "rivulet_raw"
RAW_TABLES = ["comments", "observations", "access_lines"]
LONGEST_KEY = 48

# Reference SQL (DuckDB) over the tables that the files were written from.
COLUMN_CONTENT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(nullif(CAST({c} AS VARCHAR), '')) AS filled, count(DISTINCT nullif(CAST({c} AS VARCHAR), '')) AS distinct_values FROM {t}"
    for t in RAW_TABLES for c in (f.split()[0] for f in schemas.TABLES[t].split(", ")))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw source: comments as JSON lines, observations as CSV without a header, log lines as text, gzip or not.

    Only a line feed ends a log line, so other control characters stay in it.
    """
    ddl = schemas.TABLES[name]
    if name == "comments":
        return read_json(spark, f"{folder}/{name}", ddl)
    if name == "observations":
        return spark.read.schema(ddl).csv(f"{folder}/{name}")
    return spark.read.option("lineSep", "\n").text(f"{folder}/{name}").select(F.col("value").alias("line"))


def column_content(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, filled, distinct_values) for every column of the tables.

    ``filled`` counts values that are neither NULL nor empty text, ``distinct_values`` the different ones
    among them. Each table is read once: its values are counted by column and value, in the tasks that read them first,
    and only the counts are added up by column. Long values travel as 256-bit digests.
    """
    parts = []
    for name, df in tables.items():
        texts = [F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c).cast("string"), F.lit("")).alias("value")) for c in df.columns]
        value = F.when(F.length("value") > LONGEST_KEY, F.sha2("value", 256)).otherwise(F.col("value"))
        counted = df.select(F.inline(F.array(*texts))).groupBy("column_name", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        held = counted.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                                  F.count("value").alias("distinct_values"))
        every = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        parts.append(every.join(held, "column_name", "left"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    zero = F.lit(0).cast("bigint")
    return result.select("table_name", "column_name", *[F.coalesce(c, zero).alias(c) for c in ("rows", "filled", "distinct_values")])


def load_raw_files_job(spark: SparkSession, folder: str, output: str | None = None, database: str = RAW_DATABASE) -> DataFrame:
    """Load the raw files below ``folder`` into the tables of ``database``, replacing earlier ones; what they hold.

    A database that doesn't exist yet is created below ``output``. The report is also written there as CSV.
    """
    out = output or scratch_path(spark, "raw")
    warehouse_database(spark, database, f"{out}/db")
    stored = {t: spark.table(load_table(spark, database, t, read_raw(spark, folder, t), schemas.TABLES[t])) for t in RAW_TABLES}
    report = column_content(stored)
    report.write.option("header", "true").csv(f"{out}/report")
    return spark.read.schema(report.schema).option("header", "true").csv(f"{out}/report")
