"""Keyed upsert: rows of an update set replace stored rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(base: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ()) -> DataFrame:
    """Merge ``updates`` into ``base``; one row per key.

    An update always beats a stored row. Among several rows of the same side and key,
    the greatest ``order`` tuple wins (then the greatest whole row, so the result is
    deterministic). The winner is chosen with ``max_by``, a partial aggregate, so a key
    that holds a large share of the rows is reduced map-side rather than in one task.
    """
    cols = base.columns
    stamped = (base.select(*cols, F.lit(0).alias("__side"))
                   .unionByName(updates.select(*cols, F.lit(1).alias("__side"))))
    rank = F.struct(F.col("__side"), *[F.col(c) for c in order],
                    F.struct(*[F.col(c) for c in cols]))
    row = F.struct(*[F.col(c) for c in cols])
    merged = stamped.groupBy(*keys).agg(F.max_by(row, rank).alias("__row"))
    return merged.select(*[F.col("__row")[c].alias(c) for c in cols])


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of one row per key: the greatest by ``order``, then by the row itself.

    A partial aggregate, so a key with many rows is reduced inside each task.
    """
    row = F.struct(*columns)
    latest = rows.groupBy(*keys).agg(F.max_by(row, F.struct(*order, row.alias("__row"))).alias("__latest"))
    return latest.select(*[F.col("__latest")[c].alias(c) for c in columns])
