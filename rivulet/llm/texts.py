"""Shared pieces of the text operators: reading tables and mapping texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import table_path


def read_documents(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """The table ``name`` below ``tables``, with the columns its files hold."""
    return spark.read.parquet(table_path(tables, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows out anew when the scan has fewer splits than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def map_rows(df: DataFrame, make: Callable[[], Callable[[list[dict]], list[dict]]], schema: str,
             rows_at_once: int = 256) -> DataFrame:
    """Run a Python function over small lists of rows, inside the tasks that hold them.

    ``make`` is called once per task and returns the function, so models and caches are
    set up once. Only ``rows_at_once`` rows are Python objects at any time, which bounds
    memory whatever the size of the Arrow batches.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                found = work(batch.slice(at, rows_at_once).to_pylist())
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=out)

    return df.mapInArrow(run, schema)


def whole_text(name: str = "text"):
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
