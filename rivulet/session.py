"""Session defaults and the shared scratch area.

Jobs that need intermediate tables (search rounds, model folders, stream checkpoints)
write them below the folder the cluster names in ``spark.checkpoint.dir``. That folder
is expected to live on shared storage, so a lost executor never takes state with it.
Only when the session has no checkpoint folder at all (a laptop or a test) do we pick
one ourselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from rivulet.sources.files import path_exists

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "rivulet", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
                 max_partitions: int = 100_000) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a large cluster.

    Shuffles start with about one partition per ``target_partition_bytes`` of input and
    adaptive execution merges small ones; file splits and the advisory shuffle size use
    the same target, so a task's share of the data stays bounded as the input grows.
    Streaming state (word counts, per-host totals) lives in RocksDB rather than on the
    JVM heap. Pass the result as ``conf`` to :func:`build_session`.
    """
    partitions = max(200, min(max_partitions, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; one is created only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SAVED_MODELS: dict[tuple, str] = {}


def remember_model(spark: SparkSession, key: tuple, path: str) -> str:
    """Record where this session saved the model identified by ``key``."""
    _SAVED_MODELS[(spark.sparkContext.applicationId, *key)] = path
    return path


def saved_model(spark: SparkSession, key: tuple, train) -> str:
    """Path of the model this session saved under ``key``, if it is still there; otherwise
    ``train()`` is called, and must save a model and return its path."""
    path = _SAVED_MODELS.get((spark.sparkContext.applicationId, *key))
    if path is not None and path_exists(spark, path):
        return path
    return remember_model(spark, key, train())
