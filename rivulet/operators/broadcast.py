"""Broadcast a join side only after its size has been measured.

The side is first materialised as parquet in the shared checkpoint folder (so it is
computed once and survives executor loss), then counted from the file footers. Within the limit it is marked for broadcast;
beyond it the ordinary shuffle join is kept, so a side that grows with the data can
never blow up executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import scratch_path

DEFAULT_MAX_ROWS = 2_000_000


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once into a parquet folder under the checkpoint folder; read it back.

    One job writes it; the returned DataFrame has no lineage beyond the written files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(side, broadcast)``: the materialised side, hinted when it is small."""
    side = materialize(df)
    if side.count() <= max_rows:
        return F.broadcast(side), True
    return side, False
