"""Correlation and least squares from aggregate moments.

Both are single-pass partial aggregates. Divisions go through ``try_divide`` so a zero
variance yields NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, Pearson r with population moments, and r squared (NULL when undefined)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.covar_pop(xd, yd).alias("cov"),
                   F.stddev_pop(xd).alias("sx"),
                   F.stddev_pop(yd).alias("sy"))
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return (stats.select("n", r.alias("r"))
                 .select(F.col("n").cast("bigint").alias("n"), "r",
                         (F.col("r") * F.col("r")).alias("r2")))


def regression_sums(x: Column, y: Column) -> list[Column]:
    """The five running sums of a least-squares fit."""
    return [F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")]


def line_from_sums(sums: DataFrame) -> DataFrame:
    """alpha and beta from the five sums; NULL while no points exist or x never varies."""
    n = F.col("n").cast("double")
    num = F.col("sxy") - F.col("sx") * F.col("sy") / n
    den = F.col("sxx") - F.col("sx") * F.col("sx") / n
    beta = F.when((F.col("n") > 0) & (den != 0), F.try_divide(num, den))
    with_beta = sums.select("*", beta.alias("beta"))
    alpha = F.when(F.col("beta").isNotNull(),
                   F.col("sy") / n - F.col("beta") * F.col("sx") / n)
    return with_beta.select(alpha.alias("alpha"), F.col("beta").alias("beta"))


def least_squares(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: alpha and beta of the least-squares line through (x, y)."""
    return line_from_sums(df.agg(*regression_sums(F.col(x), F.col(y))))
