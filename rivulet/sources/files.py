"""File readers and writers: text lines, JSON lines, CSV and space-delimited text.

All readers take an explicit schema. Writers refuse to touch an existing target unless
given ``mode="overwrite"`` (replace) or ``mode="append"``; compression is chosen per call.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, recursive: bool = False,
              partitions: int | None = None) -> DataFrame:
    """One row per line (column ``value``); gzip files are decompressed by extension.

    ``partitions`` spreads the lines evenly right after the read, which helps when the
    input is a few large unsplittable (gzip) files.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(path)
    return df.repartition(partitions) if partitions else df


def read_json(spark: SparkSession, path: str, ddl: str, recursive: bool = False) -> DataFrame:
    """JSON lines with a fixed schema; fields outside the schema are ignored."""
    reader = spark.read.schema(ddl)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, ddl: str, sep: str = ",",
             quote: str | None = None, header: bool = False) -> DataFrame:
    """Headerless (by default) CSV with a fixed schema. ``quote=''`` turns quoting off."""
    reader = spark.read.schema(ddl).option("sep", sep).option("header", str(header).lower())
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_delimited_with_file_name(spark: SparkSession, path: str, ddl: str,
                                  sep: str = " ") -> DataFrame:
    """Delimited text with no quote character, plus the source file name as ``file_name``.

    ``_metadata.file_name`` is a plain column, so filters on the data columns still reach
    the scan (``input_file_name()`` would block them).
    """
    df = read_csv(spark, path, ddl, sep=sep, quote="")
    return df.select("*", F.col("_metadata.file_name").alias("file_name"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None,
                mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text lines."""
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write JSON lines, one object per row."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              partition_by: Sequence[str] = ()) -> None:
    """Write CSV, headerless by default. White space around values is kept."""
    writer = (df.write.mode(mode).option("header", str(header).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def file_system(spark: SparkSession, path: str):
    """``path`` and its file system, which may be a local disk or any store that Spark reaches."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    where, store = file_system(spark, path)
    return store.exists(where)


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``, which changes when they do."""
    where, store = file_system(spark, path)
    found = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in store.listStatus(where))
    return md5(f"{path}|{'|'.join(found)}".encode()).hexdigest()[:16]


def write_parallelism(df: DataFrame, scan: bool = True) -> int:
    """Tasks for a range-partitioned step: at least one per core and at least the
    session's shuffle partitions; for a plain file scan (``scan=True``) also never fewer
    than its splits, so each task's share stays near one split as the data grows.

    Left to itself, adaptive execution may merge a small input into a single task, which
    then creates every folder's file one after another. Only pass ``scan=True`` for a
    DataFrame that reads files without a shuffle: asking a shuffled plan for its
    partitions would run the shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(n, df.rdd.getNumPartitions()) if scan else n
