"""Stored tables whose rows can be replaced by key.

A table is dealt into buckets by a hash of its key, and each write puts the buckets that it changes into
a folder of its own. A version file names the folder of every bucket. Readers follow the newest
version file, which appears in one step once all its data is there. A write that fails half way is
therefore never seen, and a reader keeps the version that it started with. Data of earlier versions stays on
disk. One writer at a time may change a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.merge import latest_by_key, upsert_by_key
from rivulet.sources.files import file_system

BUCKET = "__bucket"
_VERSIONS = "_versions"


def _publish(spark: SparkSession, target: str, number: int, version: dict) -> None:
    """Write the version file under another name, then give it its own."""
    draft, store = file_system(spark, f"{target}/{_VERSIONS}/.{uuid.uuid4().hex}")
    final, _ = file_system(spark, f"{target}/{_VERSIONS}/{number:09d}.json")
    out = store.create(draft, False)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"{target} was changed by another writer; apply the batch again")


def _current(spark: SparkSession, target: str) -> tuple[int, dict]:
    folder, store = file_system(spark, f"{target}/{_VERSIONS}")
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not numbers:
        raise FileNotFoundError(f"no replaceable table at {target}")
    text = "\n".join(r[0] for r in spark.read.text(f"{target}/{_VERSIONS}/{max(numbers):09d}.json").collect())
    return max(numbers), json.loads(text)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, target: str, keys: Sequence[str], buckets: int) -> str:
    """Write ``rows`` to a new folder below ``target``, one sorted file for each bucket."""
    folder = f"data/{uuid.uuid4().hex}"
    (rows.withColumn(BUCKET, _bucket(keys, buckets)).repartition(BUCKET).sortWithinPartitions(BUCKET, *keys)
         .write.partitionBy(BUCKET).parquet(f"{target}/{folder}"))
    return folder


def _read(spark: SparkSession, target: str, version: dict, only: Sequence[int] | None = None) -> DataFrame:
    folders = [f"{target}/{folder}/{BUCKET}={bucket}" for bucket, folder in version["folders"].items()
               if only is None or int(bucket) in only]
    reader = spark.read.schema(version["schema"])
    return reader.parquet(*folders) if folders else spark.createDataFrame([], version["schema"])


def _buckets_of(written: DataFrame) -> list[int]:
    return [r[0] for r in written.select(BUCKET).distinct().collect()]


def is_replaceable(spark: SparkSession, target: str) -> bool:
    """Whether a replaceable table lies at ``target``."""
    folder, store = file_system(spark, f"{target}/{_VERSIONS}")
    return store.exists(folder) and any(f.getPath().getName().endswith(".json") for f in store.listStatus(folder))


def create_replaceable(rows: DataFrame, target: str, keys: Sequence[str], buckets: int | None = None) -> None:
    """Store ``rows`` as the first version of a table at ``target``, which must not exist yet.

    ``buckets`` is the unit of later rewrites, by default one for each shuffle partition.
    """
    spark = rows.sparkSession
    if is_replaceable(spark, target):
        raise FileExistsError(target)
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    folder = _write(rows, target, keys, count)
    filled = _buckets_of(spark.read.schema(f"{ddl}, {BUCKET} int").parquet(f"{target}/{folder}")) if not rows.isEmpty() else []
    _publish(spark, target, 1, {"keys": list(keys), "buckets": count, "schema": ddl, "folders": {str(b): folder for b in filled}})


def read_replaceable(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the table at ``target``."""
    return _read(spark, target, _current(spark, target)[1])


def replace_by_key(updates: DataFrame, target: str, order: Sequence[str] = ()) -> None:
    """Write ``updates`` to the table at ``target``; a row whose key is stored replaces the stored row.

    Of several updates of one key the greatest by ``order`` counts. Only the buckets that hold one of the
    updated keys are read and written. Applying the same updates again leaves the same rows.
    """
    spark = updates.sparkSession
    number, version = _current(spark, target)
    keys, count = version["keys"], version["buckets"]
    columns = [f.name for f in _read(spark, target, version, []).schema]
    latest = latest_by_key(updates, keys, order, columns)
    touched = _buckets_of(latest.withColumn(BUCKET, _bucket(keys, count)))
    if not touched:
        return
    folder = _write(upsert_by_key(_read(spark, target, version, touched), latest, keys), target, keys, count)
    folders = version["folders"] | {str(b): folder for b in touched}
    _publish(spark, target, number + 1, version | {"folders": folders})
