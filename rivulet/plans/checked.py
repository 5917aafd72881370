"""A warehouse load that keeps every declared key: rows that break a rule go to quarantine tables, with the rule.

Tables are loaded in the order of their references, and a reference counts only if the row it names was stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.broadcast import broadcast_if_small, materialize
from rivulet.operators.salting import salted_join
from rivulet.plans.warehouse import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, load_table, read, warehouse_database
from rivulet.session import scratch_path

CHECKED_DATABASE = "rivulet_checked"
LOAD_ORDER = ["amenities", "customers", "paymentmethods", "purchases"]

# Reference SQL (DuckDB): the rows set aside, one per row and with the first rule broken.
ROWS_SET_ASIDE_SQL = """
WITH a AS (SELECT amenid AS k, CASE WHEN amenity IS NULL THEN 'nn_amenities_amenity' END AS rule FROM amenities),
c AS (SELECT custid AS k, CAST(NULL AS VARCHAR) AS rule FROM customers),
m AS (SELECT pmid AS k, CASE WHEN custid IS NOT NULL AND custid NOT IN (SELECT k FROM c) THEN 'fk_paymentmethods_custid' END AS rule
      FROM paymentmethods),
p AS (SELECT purchid AS k, CASE
        WHEN custid IS NOT NULL AND custid NOT IN (SELECT k FROM c) THEN 'fk_purchases_custid'
        WHEN pmid IS NOT NULL AND pmid NOT IN (SELECT k FROM m WHERE rule IS NULL) THEN 'fk_purchases_pmid'
        WHEN amenid IS NOT NULL AND amenid NOT IN (SELECT k FROM a WHERE rule IS NULL) THEN 'fk_purchases_amenid' END AS rule
      FROM purchases),
every AS (SELECT 'amenities' AS t, * FROM a UNION ALL SELECT 'customers', * FROM c UNION ALL SELECT 'paymentmethods', * FROM m
          UNION ALL SELECT 'purchases', * FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY t, k, rule IS NULL) AS nth FROM every)
SELECT t AS table_name, k AS row_key, coalesce(rule, 'pk_' || t) AS "constraint" FROM n WHERE rule IS NOT NULL OR nth > 1
"""


def with_missing_references(rows: DataFrame, column: str, stored: DataFrame, key: str, rule: str) -> DataFrame:
    """``rows`` with a column named ``rule``, true where ``column`` names no row of ``stored``.

    Only the distinct values are looked up. Those without a target are few in most loads and joined back by broadcast; many are
    joined in salted parts, so that a frequent value isn't one task.
    """
    values = rows.where(F.col(column).isNotNull()).select(column).distinct()
    missing = values.join(stored.select(F.col(key).alias(column)), column, "left_anti").withColumn(rule, F.lit(True))
    missing, small = broadcast_if_small(missing)
    return rows.join(missing, column, "left") if small else salted_join(rows, missing, [column], how="left")


def check_rows(name: str, rows: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``constraint``, the first rule that each breaks, or NULL for rows to store.

    Of rows with one key that break no other rule, the first keeps the key. It is found by a partial minimum,
    so copies of one row are reduced inside each task.
    """
    placed = materialize(rows.withColumn("__row", F.monotonically_increasing_id()), "checked")
    rules: list[tuple[str, Column]] = [(rule, F.col(c).isNull()) for rule, table, c in NOT_NULL if table == name]
    for rule, table, column, target, key in FOREIGN_KEYS:
        if table == name:
            placed = with_missing_references(placed, column, stored[target], key, rule)
            rules.append((rule, F.col(rule)))
    first = F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in rules], F.lit(None).cast("string"))
    judged = placed.select(*rows.columns, "__row", first.alias("constraint"))
    rule, key = next((rule, key) for rule, table, key in PRIMARY_KEYS if table == name)
    keepers = judged.where(F.col("constraint").isNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min("__row").alias("__row"))
    marked = judged.join(keepers.select("__row", F.lit(True).alias("__kept")), "__row", "left")
    broken = F.coalesce("constraint", F.when(F.col("__kept").isNull(), F.lit(rule)))
    return marked.select(*rows.columns, broken.alias("constraint"))


def load_checked_warehouse(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Store the rows that keep all keys in ``database``, and the others whole in ``<table>_quarantine``.

    Earlier tables of these names are replaced. Returns (table_name, row_key, constraint), one row for each row set aside.
    """
    stored, reports = {}, []
    for name in LOAD_ORDER:
        checked = materialize(check_rows(name, tables[name], stored), f"checked-{name}")
        ddl, key = schemas.TABLES[name], next(key for _, table, key in PRIMARY_KEYS if table == name)
        stored[name] = spark.table(load_table(spark, database, name, checked.where(F.col("constraint").isNull()), ddl))
        aside = load_table(spark, database, f"{name}_quarantine", checked.where(F.col("constraint").isNotNull()), f"{ddl}, constraint STRING")
        reports.append(spark.table(aside).select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "constraint"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report


def load_checked_warehouse_job(spark: SparkSession, tables: str, output: str | None = None, database: str = CHECKED_DATABASE) -> DataFrame:
    """Checked load into ``database``; one that doesn't exist yet is created below ``output``."""
    location = f"{output or scratch_path(spark, 'checked-warehouse')}/db"
    return load_checked_warehouse(spark, {t: read(spark, tables, t) for t in LOAD_ORDER}, warehouse_database(spark, database, location))
