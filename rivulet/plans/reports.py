"""Spending by month, buyer's province and kind of amenity, with subtotals for every combination."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.money import cents, rounded_half
from rivulet.operators.broadcast import broadcast_if_small, materialize
from rivulet.operators.quantiles import middle_values
from rivulet.operators.salting import salted_join
from rivulet.plans.warehouse import read

DIMENSIONS = ["month", "province", "amenity"]
SUBSETS = [list(some) for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]

# Reference SQL (DuckDB).
SPEND_WITH_SUBTOTALS_SQL = """
WITH p AS (SELECT DISTINCT ON (purchid) * FROM purchases),
r AS (SELECT CAST(date_trunc('month', p.pdate) AS DATE) AS month, c.province, a.amenity, p.custid, CAST(p.amount * 100 AS BIGINT) AS cents
      FROM p LEFT JOIN customers c ON p.custid = c.custid LEFT JOIN amenities a ON p.amenid = a.amenid),
g AS (SELECT grouping(month) AS m, grouping(province) AS pr, grouping(amenity) AS am, month, province, amenity, count(*) AS purchases,
             count(DISTINCT custid) AS buyers, sum(cents) AS total, list(cents ORDER BY cents) FILTER (WHERE cents IS NOT NULL) AS l
      FROM r GROUP BY CUBE (month, province, amenity)),
h AS (SELECT *, l[(len(l) + 1) // 2] + l[len(l) // 2 + 1] AS twice FROM g)
SELECT CASE WHEN m + pr + am = 3 THEN 'total'
            ELSE concat_ws(',', CASE WHEN m = 0 THEN 'month' END, CASE WHEN pr = 0 THEN 'province' END, CASE WHEN am = 0 THEN 'amenity' END) END AS grouped_by,
       month, province, amenity, purchases, buyers, CAST(CAST(total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(17,2)) AS total,
       CAST(CAST(sign(twice) * ((abs(twice) + 1) // 2) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS median
FROM h WHERE purchases > 0
"""


def _looked_up(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``side``, or NULL where ``key`` is missing or unknown.

    A busy key is split over several tasks when the side is too large to broadcast.
    """
    side, small = broadcast_if_small(side)
    return rows.join(side, key, "left") if small else salted_join(rows, side, [key], how="left")


def _grouped(cells: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``column`` and each subset of DIMENSIONS; dimensions outside the subset are ''."""
    keys = [F.col(d) for d in DIMENSIONS]
    sets = [[*map(F.col, some), F.col(column)] for some in SUBSETS]
    found = cells.groupingSets(sets, *keys, F.col(column)).agg(*aggregates)
    return found.withColumns({d: F.coalesce(d, F.lit("")) for d in DIMENSIONS})


def spend_report(purchases: DataFrame, customers: DataFrame, amenities: DataFrame) -> DataFrame:
    """(grouped_by, month, province, amenity, purchases, buyers, total, median) for every subset of the dimensions.

    Rows with the same ``purchid`` are one purchase. A missing or unknown month, province or amenity is a group of its
    own, so each subset's purchases add up to all. Without purchases there are no rows.

    Purchases are folded to counts of equal amounts before they are multiplied by the eight subsets. Medians are exact and
    buyers are counted from distinct (group, buyer) rows, so the grand total is never the work of one task.
    """
    folded = purchases.dropDuplicates(["purchid"]).groupBy(
        F.trunc("pdate", "month").alias("month"), "custid", "amenid", cents(F.col("amount")).cast("bigint").alias("c")).agg(F.count("*").alias("k"))
    known = _looked_up(_looked_up(folded, customers.select("custid", "province"), "custid"), amenities.select("amenid", "amenity"), "amenid")
    # Marked values let a missing one ('?') differ from a dimension that is not grouped by.
    marked = {d: F.coalesce(F.concat(F.lit("="), F.col(d).cast("string")), F.lit("?")) for d in DIMENSIONS}
    cells = materialize(known.withColumns(marked).select(*DIMENSIONS, "custid", "c", "k"), "spend-cells")
    amounts = materialize(_grouped(cells, "c", F.sum("k").alias("k")), "spend-amounts")
    totals = amounts.groupBy(*DIMENSIONS).agg(F.sum("k").alias("purchases"), F.sum(F.col("c").cast("decimal(38,0)") * F.col("k")).alias("cents"))
    buyers = _grouped(cells.where(F.col("custid").isNotNull()), "custid", F.lit(1).alias("one")).groupBy(*DIMENSIONS).agg(F.count("*").alias("buyers"))
    middle = middle_values(amounts, DIMENSIONS, "c", "k")
    names = F.concat_ws(",", *(F.when(F.col(d) != "", F.lit(d)) for d in DIMENSIONS))
    values = {d: F.when(F.col(d).startswith("="), F.expr(f"substring({d}, 2)")) for d in DIMENSIONS}
    return totals.join(buyers, DIMENSIONS, "left").join(middle, DIMENSIONS, "left").select(
        F.when(names == "", "total").otherwise(names).alias("grouped_by"),
        values["month"].cast("date").alias("month"), values["province"].alias("province"), values["amenity"].alias("amenity"),
        "purchases", F.coalesce("buyers", F.lit(0).cast("bigint")).alias("buyers"),
        (F.col("cents") / 100).cast("decimal(17,2)").alias("total"), rounded_half(F.col("lo") + F.col("hi")).alias("median"))


def spend_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return spend_report(read(spark, tables, "purchases"), read(spark, tables, "customers"), read(spark, tables, "amenities"))
