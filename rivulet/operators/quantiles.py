"""Exact medians without gathering a group into one task.

The input is a histogram (group keys, value, weight). It is range-partitioned on
(keys, value) and written once to the checkpoint folder, so every later step sees the
same partitions. A tiny table of per-partition weights gives each partition's rank
offset within its group; the rows holding the middle ranks are then found inside
their own partition. The largest piece of work any task does is one range partition,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.broadcast import materialize
from rivulet.sources.files import write_parallelism


def middle_values(hist: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Per group: ``lo`` and ``hi``, the values at ranks ceil(n/2) and floor(n/2)+1.

    For odd n they are equal; the median is (lo + hi) / 2. Rows with a NULL value are
    ignored; groups with no values give no row.
    """
    keys = list(keys)
    kept = hist.where(F.col(value).isNotNull()).select(*keys, value, weight)
    ranged = materialize(kept.repartitionByRange(write_parallelism(kept, scan=False), *keys, value)
                             .select("*", F.spark_partition_id().alias("__part")))
    blocks = ranged.groupBy(*keys, "__part").agg(F.sum(weight).alias("__block"))
    by_part = Window.partitionBy(*keys).orderBy("__part")
    blocks = blocks.select(*keys, "__part",
                           (F.sum("__block").over(by_part) - F.col("__block")).alias("__before"),
                           F.sum("__block").over(Window.partitionBy(*keys)).alias("__n"))
    # blocks has one row per (group, partition); adaptive execution broadcasts it when
    # its measured size is small and keeps a shuffle join otherwise.
    within = Window.partitionBy(*keys, "__part").orderBy(value) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = ranged.join(blocks, [*keys, "__part"]).select(
        *keys, value, "__n", F.col(weight).alias("__w"),
        (F.col("__before") + F.sum(weight).over(within)).alias("__last"))
    ranks = ranks.select("*", (F.col("__last") - F.col("__w") + 1).alias("__first"))
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1
    hit = lambda r: (F.col("__first") <= r) & (r <= F.col("__last"))
    picked = ranks.where(hit(lo_rank) | hit(hi_rank)).groupBy(*keys).agg(
        F.max(F.when(hit(lo_rank), F.col(value))).alias("lo"),
        F.max(F.when(hit(hi_rank), F.col(value))).alias("hi"))
    return picked
