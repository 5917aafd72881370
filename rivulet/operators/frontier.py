"""Breadth-first search over an edge table, one join per hop.

Each round expands only the frontier (the nodes found in the previous round), removes
nodes already known with an anti-join, and writes the new rows to its own folder on
shared storage. Reading that folder back cuts the lineage, so round six costs the same
to plan as round one and a lost executor never forces earlier rounds to be replayed.

The edge table is stored once, bucketed by (source node, salt), where the salt is a
hash of the target node. Every round joins the frontier, replicated once per salt, to it
on those keys, so only the frontier is shuffled, the edges never move again, and a node
with a huge number of out-links is spread over ``EDGE_SALTS`` buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rivulet.session import checkpoint_root, scratch_path

KNOWN_SCHEMA = "node BIGINT, source BIGINT, distance INT"
PATH_SCHEMA = "node BIGINT, path ARRAY<BIGINT>"


@dataclass
class SearchResult:
    known: DataFrame          # (node, source, distance), every tied predecessor
    rounds_run: int           # rounds that were expanded
    reached_destination: bool


WORK_DATABASE = "rivulet_work"
EDGE_SALTS = 8


def store_edges(edges: DataFrame, workdir: str, buckets: int | None = None, name: str | None = None) -> DataFrame:
    """Write (src, dst, salt) once as a table bucketed by (src, salt); return that table.

    ``buckets`` defaults to the session's shuffle partitions, within Spark's limit for buckets,
    so a frontier shuffled for the join lines up with them. Rows are dealt out by bucket first,
    so each bucket is one file.
    """
    spark = edges.sparkSession
    n = min(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} "
              f"LOCATION '{checkpoint_root(spark)}/{WORK_DATABASE}'")
    name = name or f"{WORK_DATABASE}.edges_{uuid.uuid4().hex[:12]}"
    salt = F.pmod(F.xxhash64(F.col("dst")), F.lit(EDGE_SALTS)).cast("int").alias("salt")
    (edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"), salt)
          .repartition(n, "src", "salt").write.option("path", f"{workdir}/edges")
          .bucketBy(n, "src", "salt").sortBy("src", "salt").saveAsTable(name))
    return spark.table(name)


def expand(frontier: DataFrame, stored: DataFrame, carry: list) -> DataFrame:
    """Join frontier rows (``node`` plus ``carry``) to their out-edges.

    The frontier is always shuffled. Its copies for each salt compress so well that a frontier far too large
    for the driver would otherwise pass for one to broadcast.
    """
    salted = frontier.select("*", F.explode(F.sequence(F.lit(0), F.lit(EDGE_SALTS - 1))).alias("salt")).hint("merge")
    return salted.join(stored, (salted["node"] == stored["src"]) & (salted["salt"] == stored["salt"])) \
                 .select(stored["src"], stored["dst"], *[salted[c] for c in carry])


@contextmanager
def stored_edges(edges: DataFrame, workdir: str) -> Iterator[DataFrame]:
    """The table of :func:`store_edges`, taken out of the catalog again after use."""
    name = f"{WORK_DATABASE}.edges_{uuid.uuid4().hex[:12]}"
    try:
        yield store_edges(edges, workdir, name=name)
    finally:
        edges.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def bfs(edges: DataFrame, source: int, destination: int | None = None, max_hops: int = 6,
        workdir: str | None = None, snapshots: str | None = None,
        edges_stored: bool = False) -> SearchResult:
    """Hop distance from ``source`` with every predecessor on a shortest route.

    Stops after ``max_hops`` rounds, after a round that finds nothing new, or after the
    round that reaches ``destination``. With ``snapshots``, the known-node table after
    every round r in 1..max_hops is written as headerless CSV to ``snapshots/round=r``;
    rounds after the search stopped repeat the last table. ``edges_stored`` says that
    ``edges`` is already a table from :func:`store_edges`.
    """
    spark: SparkSession = edges.sparkSession
    work = workdir or scratch_path(spark, "bfs")
    if not edges_stored:
        with stored_edges(edges, work) as stored:
            return bfs(stored, source, destination, max_hops, work, snapshots, edges_stored=True)
    seed = spark.createDataFrame([(source, None, 0)], KNOWN_SCHEMA)
    seed.write.parquet(f"{work}/round-0")
    paths = [f"{work}/round-0"]
    read = lambda ps: spark.read.schema(KNOWN_SCHEMA).parquet(*ps)
    reached = destination == source
    rounds_run = 0
    for r in range(1, max_hops + 1):
        if reached:
            break
        frontier = read([paths[-1]]).select("node").distinct()
        visited = read(paths).select("node")
        step = expand(frontier, edges, []).select(F.col("dst").alias("node"),
                                                     F.col("src").alias("source"))
        new = step.join(visited, "node", "left_anti").select("node", "source",
                                                             F.lit(r).alias("distance"))
        new.write.parquet(f"{work}/round-{r}")
        added = read([f"{work}/round-{r}"])
        rounds_run = r
        if added.isEmpty():
            break
        paths.append(f"{work}/round-{r}")
        if snapshots:
            read(paths).write.csv(f"{snapshots}/round={r}")
        if destination is not None and not added.where(F.col("node") == destination).isEmpty():
            reached = True
    if snapshots:
        last = len(paths) - 1
        for r in range(max(last, 1), max_hops + 1):
            if r > last or last == 0:
                read(paths).write.csv(f"{snapshots}/round={r}")
    return SearchResult(read(paths), rounds_run, reached)


def read_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """(round, node, source, distance) from the per-round CSV folders."""
    df = spark.read.schema(KNOWN_SCHEMA + ", round INT").csv(snapshots)
    return df.select("round", "node", "source", "distance")


def least_path(edges: DataFrame, source: int, destination: int, max_hops: int = 6,
               workdir: str | None = None, edges_stored: bool = False) -> DataFrame | None:
    """The lexicographically least shortest path as (node, path), or None if unreachable.

    All shortest paths to a node have the same length, so the least one extends the
    least path of some predecessor: each round keeps ``min(path)`` per new node, a
    partial aggregate, and a node with many predecessors is reduced map-side.
    """
    spark: SparkSession = edges.sparkSession
    work = workdir or scratch_path(spark, "least-path")
    if not edges_stored:
        with stored_edges(edges, work) as stored:
            return least_path(stored, source, destination, max_hops, work, edges_stored=True)
    schema = StructType([StructField("node", LongType()),
                         StructField("path", ArrayType(LongType()))])
    spark.createDataFrame([(source, [source])], schema).write.parquet(f"{work}/round-0")
    paths = [f"{work}/round-0"]
    read = lambda ps: spark.read.schema(PATH_SCHEMA).parquet(*ps)
    if source == destination:
        return read(paths)
    for r in range(1, max_hops + 1):
        frontier = read([paths[-1]])
        visited = read(paths).select("node")
        step = expand(frontier, edges, ["path"]).select(
            F.col("dst").alias("node"), F.concat("path", F.array(F.col("dst"))).alias("path"))
        new = step.join(visited, "node", "left_anti").groupBy("node").agg(F.min("path").alias("path"))
        new.write.parquet(f"{work}/round-{r}")
        added = read([f"{work}/round-{r}"])
        if added.isEmpty():
            return None
        paths.append(f"{work}/round-{r}")
        hit = added.where(F.col("node") == destination)
        if not hit.isEmpty():
            return hit
    return None


def hop_counts(edges: DataFrame, sources: Sequence[int], destinations: Sequence[int], max_hops: int = 6,
               workdir: str | None = None) -> DataFrame:
    """(source, destination, hops) for every pair: the fewest links from one to the other.

    One search serves all sources: each row of a frontier carries the source that it came from. ``hops`` is 0 from a node
    to itself and NULL without a path of at most ``max_hops`` links. The last round keeps only destinations.
    """
    spark: SparkSession = edges.sparkSession
    work = workdir or scratch_path(spark, "hop-counts")
    schema = "source BIGINT, node BIGINT, hops INT"
    spark.createDataFrame([(s, s, 0) for s in dict.fromkeys(sources)], schema).write.parquet(f"{work}/hops-0")
    paths = [f"{work}/hops-0"]
    read = lambda ps: spark.read.schema(schema).parquet(*ps)
    wanted = spark.createDataFrame([(d, 1) for d in dict.fromkeys(destinations)], "node BIGINT, wanted INT")
    missing = len(set(sources)) * len(set(destinations)) - len(set(sources) & set(destinations))
    with stored_edges(edges, work) as stored:
        for r in range(1, max_hops + 1):
            if not missing:
                break
            step = expand(read([paths[-1]]), stored, ["source"]).select("source", F.col("dst").alias("node")).distinct()
            if r == max_hops:
                step = step.join(wanted, "node", "left_semi").select("source", "node")
            step.join(read(paths), ["source", "node"], "left_anti").withColumn("hops", F.lit(r)).write.parquet(f"{work}/hops-{r}")
            paths.append(f"{work}/hops-{r}")
            added, found = read(paths[-1:]).join(wanted, "node", "left").agg(F.count(F.lit(1)), F.count("wanted")).first()
            missing -= found
            if not added:
                break
    starts = spark.createDataFrame([(s,) for s in dict.fromkeys(sources)], "source BIGINT")
    every = starts.select("source", F.explode(F.array(*[F.lit(d).cast("bigint") for d in dict.fromkeys(destinations)])
                                              .cast("array<bigint>")).alias("destination"))
    return every.join(read(paths).withColumnRenamed("node", "destination"), ["source", "destination"], "left")
