"""Link graphs given as adjacency lines ('7: 2 9'): edges, hop distances, shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import frontier
from rivulet.operators.broadcast import materialize
from rivulet.operators.rank import node_ranks
from rivulet.session import scratch_path
from rivulet.sources import files
from rivulet.sources.tables import read_table

SOURCE = 0
MAX_HOPS = 6

_EDGES_SQL = r"""
SELECT DISTINCT CAST(trim(split_part(line, ':', 1)) AS BIGINT) AS src, CAST(d AS BIGINT) AS dst
FROM (SELECT line, unnest(regexp_extract_all(substr(line, strpos(line, ':') + 1), '\d+')) AS d
      FROM link_lines)
"""

# Reference SQL (DuckDB). Distances come from a bounded recursive walk with set
# semantics, which stays small because each (node, length) pair is kept once.
EDGE_LIST_SQL = _EDGES_SQL

_DISTANCES_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
walk(node, dist) AS (
  SELECT CAST({SOURCE} AS BIGINT), 0
  UNION
  SELECT e.dst, w.dist + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.dist < {MAX_HOPS}),
d AS (SELECT node, CAST(min(dist) AS INTEGER) AS dist FROM walk GROUP BY node)
"""

HOP_DISTANCES_WITH_PREDECESSORS_SQL = _DISTANCES_SQL + """
SELECT node, CAST(NULL AS BIGINT) AS source, dist AS distance FROM d WHERE dist = 0
UNION ALL
SELECT v.node, u.node AS source, v.dist AS distance
FROM d v JOIN edges e ON e.dst = v.node JOIN d u ON u.node = e.src AND u.dist = v.dist - 1
WHERE v.dist >= 1
"""

NODES_PER_HOP_DISTANCE_SQL = _DISTANCES_SQL + """
SELECT dist AS distance, count(*) AS nodes FROM d GROUP BY dist
"""

KNOWN_NODES_PER_ROUND_SQL = f"""
WITH known AS ({HOP_DISTANCES_WITH_PREDECESSORS_SQL.replace('WITH RECURSIVE', 'WITH RECURSIVE', 1)})
SELECT CAST(r AS INTEGER) AS round, node, source, distance
FROM (SELECT *, unnest(range(greatest(distance, 1), {MAX_HOPS} + 1)) AS r FROM known)
"""

HOPS_BETWEEN_MOST_LINKED_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
top AS (SELECT dst AS node FROM edges WHERE src <> dst GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 20),
walk(source, node, hops) AS (
  SELECT node, node, 0 FROM top
  UNION
  SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.hops < {MAX_HOPS})
SELECT s.node AS source, d.node AS destination, CAST(min(hops) AS INTEGER) AS hops
FROM top s CROSS JOIN top d LEFT JOIN walk w ON w.source = s.node AND w.node = d.node GROUP BY ALL
"""


def read_links(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "link_lines")


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """(src, dst), one row per distinct directed edge; lines without neighbours add none."""
    line = F.col(col)
    src = F.trim(F.substring_index(line, ":", 1)).try_cast("bigint")
    rest = F.regexp_extract(line, r"^[^:]*:(.*)$", 1)
    neighbours = F.regexp_extract_all(rest, F.lit(r"(\d+)"), 1)
    edges = lines.where(line.contains(":")).select(src.alias("src"),
                                                   F.explode(neighbours).alias("dst"))
    return edges.select("src", F.col("dst").try_cast("bigint").alias("dst")).distinct()


def all_nodes(lines: DataFrame, col: str = "line") -> DataFrame:
    """(node): every id on any line, with or without links."""
    line = F.col(col)
    ids = lines.where(line.contains(":")).select(F.explode(F.regexp_extract_all(line, F.lit(r"(\d+)"), 1)).alias("node"))
    return ids.select(F.col("node").try_cast("bigint").alias("node")).where(F.col("node").isNotNull()).distinct()


def most_linked_to(edges: DataFrame, k: int = 20) -> list[int]:
    """The ``k`` nodes with the most incoming links, self links aside; the smaller id first if equal."""
    linked = edges.where(F.col("src") != F.col("dst")).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return [r["dst"] for r in linked.orderBy(F.col("n").desc(), "dst").limit(k).collect()]


def bfs_distances(edges: DataFrame, source: int = SOURCE, destination: int | None = None,
                  max_hops: int = MAX_HOPS, workdir: str | None = None,
                  snapshots: str | None = None) -> DataFrame:
    """(node, source, distance): the source once with a NULL predecessor, then every
    (node, predecessor) pair on a shortest route within ``max_hops``."""
    return frontier.bfs(edges, source, destination, max_hops, workdir, snapshots).known


def reachable_within_hops(edges: DataFrame, source: int = SOURCE, max_hops: int = MAX_HOPS,
                          workdir: str | None = None) -> DataFrame:
    """(distance, nodes): how many distinct nodes lie at each hop distance."""
    known = bfs_distances(edges, source, None, max_hops, workdir)
    return known.select("node", "distance").distinct().groupBy("distance") \
                .agg(F.count(F.lit(1)).alias("nodes"))


def most_linked_node(edges: DataFrame) -> int | None:
    """The node with the most distinct neighbours, the smallest id on a tie."""
    top = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")) \
               .orderBy(F.col("n").desc(), F.col("src")).limit(1).collect()
    return top[0]["src"] if top else None


def shortest_path(edges: DataFrame, source: int, destination: int, max_hops: int = MAX_HOPS,
                  workdir: str | None = None, edges_stored: bool = False) -> DataFrame:
    """(step, node) along the least shortest path; no rows when out of reach."""
    spark = edges.sparkSession
    hit = frontier.least_path(edges, source, destination, max_hops, workdir, edges_stored)
    if hit is None:
        return spark.createDataFrame([], "step INT, node BIGINT")
    return hit.select(F.posexplode("path").alias("step", "node")) \
              .select(F.col("step").cast("int"), "node")


# ---------------------------------------------------------------- jobs

def parse_adjacency_job(spark: SparkSession, tables: str) -> DataFrame:
    return parse_adjacency(read_links(spark, tables))


def bfs_distances_job(spark: SparkSession, tables: str, output: str | None = None,
                      source: int = SOURCE, destination: int | None = None) -> DataFrame:
    """Search from ``source``; the final table is written as headerless CSV."""
    out = output or scratch_path(spark, "bfs-distances")
    known = bfs_distances(parse_adjacency(read_links(spark, tables)), source, destination,
                          workdir=f"{out}/_work")
    files.write_csv(known, f"{out}/distances")
    return spark.read.schema(frontier.KNOWN_SCHEMA).csv(f"{out}/distances")


def bfs_round_snapshots_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The search with its per-round CSV folders, read back as (round, node, source, distance)."""
    out = output or scratch_path(spark, "bfs-rounds")
    bfs_distances(parse_adjacency(read_links(spark, tables)), workdir=f"{out}/_work",
                  snapshots=f"{out}/rounds")
    return frontier.read_snapshots(spark, f"{out}/rounds")


def reachable_within_hops_job(spark: SparkSession, tables: str) -> DataFrame:
    return reachable_within_hops(parse_adjacency(read_links(spark, tables)))


def shortest_path_job(spark: SparkSession, tables: str, output: str | None = None,
                      destination: int = 0, source: int | None = None) -> DataFrame:
    """Least shortest path to ``destination``, one id per line; from the most-linked node if no
    ``source`` is given."""
    out = output or scratch_path(spark, "shortest-path")
    with frontier.stored_edges(parse_adjacency(read_links(spark, tables)), f"{out}/_work") as edges:
        source = most_linked_node(edges) if source is None else source
        if source is None:
            return spark.createDataFrame([], "step INT, node BIGINT")
        path = shortest_path(edges, source, destination, workdir=f"{out}/_work", edges_stored=True)
    files.write_lines(path.orderBy("step").select(F.col("node").cast("string")), f"{out}/path")
    return path


def link_rank_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Rank of every page in the link graph, written as Parquet."""
    out = output or scratch_path(spark, "link-rank")
    lines = read_links(spark, tables)
    ranks = node_ranks(parse_adjacency(lines), all_nodes(lines), workdir=f"{out}/_work")
    ranks.write.parquet(f"{out}/ranks")
    return spark.read.schema(ranks.schema).parquet(f"{out}/ranks")


def hop_counts_between_job(spark: SparkSession, tables: str, output: str | None = None, sources: Sequence[int] | None = None,
                           destinations: Sequence[int] | None = None, max_hops: int = MAX_HOPS) -> DataFrame:
    """Fewest links between each source and each destination, written as CSV with a header.

    Both lists default to the most linked pages.
    """
    out = output or scratch_path(spark, "hop-counts")
    edges = materialize(parse_adjacency(read_links(spark, tables)), "edges")
    usual = most_linked_to(edges) if sources is None or destinations is None else []
    hops = frontier.hop_counts(edges, usual if sources is None else sources, usual if destinations is None else destinations,
                               max_hops, f"{out}/_work")
    files.write_csv(hops, f"{out}/hops", header=True)
    return files.read_csv(spark, f"{out}/hops", "source BIGINT, destination BIGINT, hops INT", header=True)
