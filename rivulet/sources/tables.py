"""Parquet tables stored one per name under a folder: ``<folder>/<name>.parquet``.

A table path may be a single parquet file or a folder of part files; both read the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Batch read of any parquet path with an explicit schema."""
    return spark.read.schema(ddl).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a named table with its fixed schema."""
    return stream_parquet(spark, table_path(folder, name), schemas.TABLES[name],
                          max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, ddl: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a parquet folder, or of one parquet file.

    The file source watches folders, so a single file is watched through its parent
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        parent, leaf = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions``, or over the cluster's cores when the scan
    yields fewer splits than that (a table stored as one large row group, say).

    Meant for CPU-heavy per-row work such as parsing text. On large inputs the scan
    already has more splits than cores and the data is left where it is.
    """
    if partitions:
        return df.repartition(partitions)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
