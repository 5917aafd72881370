"""Per-group maxima: every tied row, or exactly one row.

``top_ties`` finds each group's maximum with a partial (map-side) aggregate and joins
back on (group keys, value). Joining on the value as well as the keys spreads a hot
group over many partitions: only rows that carry the maximum meet on one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.broadcast import broadcast_if_small

_MAX = "__group_max"


def group_maxima(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group: the keys and the largest non-NULL ``value`` (as ``value``)."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys).agg(F.max(value).alias(value)))


def top_ties(df: DataFrame, keys: Sequence[str], value: str,
             broadcast_maxima: bool = False, max_broadcast_rows: int | None = None) -> DataFrame:
    """All rows of ``df`` whose ``value`` equals their group's maximum."""
    maxima = group_maxima(df, keys, value)
    if broadcast_maxima:
        kwargs = {} if max_broadcast_rows is None else {"max_rows": max_broadcast_rows}
        maxima, _ = broadcast_if_small(maxima, **kwargs)
    return df.join(maxima, on=[*keys, value], how="left_semi")


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            carry: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the greatest ``order`` tuple, with ``carry`` columns.

    Built on ``max(struct(...))``, which is a partial aggregate, so a hot group is
    reduced inside each task before the shuffle.
    """
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *carry]])).alias("__best")
    best = df.where(F.col(order[0]).isNotNull()).groupBy(*keys).agg(packed)
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in [*order, *carry]])
