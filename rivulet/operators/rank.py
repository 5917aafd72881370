"""Ranks of the nodes of a graph: the share of visits of a reader who follows links at random.

Every round sends each node's rank along its links, in a join with the stored edges, and writes the new
ranks to shared storage, so a lost executor repeats one round at most. A round brings the ranks closer to the
solution by the factor ``follow`` at least. The change between two rounds therefore bounds the distance left, and the
search stops when even the least possible rank is within ``tolerance`` of its exact value.

Both sides of every join grow with the graph, so all joins are shuffled: no ranks pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.frontier import expand, stored_edges
from rivulet.session import scratch_path


def node_ranks(edges: DataFrame, nodes: DataFrame, follow: float = 0.85, tolerance: float = 1e-3,
               workdir: str | None = None) -> DataFrame:
    """(node, rank) for every row of ``nodes`` (node), over the distinct ``edges`` (src, dst).

    The reader follows a link with probability ``follow``, and otherwise, or where a node has no links, goes to
    any node. Ranks sum to 1. No nodes give no rows.
    """
    spark = edges.sparkSession
    work = workdir or scratch_path(spark, "ranks")
    out = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    nodes.join(out.hint("merge"), "node", "left").select("node", F.coalesce("links", F.lit(0)).alias("links")).write.parquet(f"{work}/nodes")
    known = spark.read.parquet(f"{work}/nodes")
    count, ends = known.agg(F.count(F.lit(1)), F.count(F.when(F.col("links") == 0, 1))).first()
    if not count:
        return known.select("node", F.lit(0.0).alias("rank"))
    ranks, at_ends, last, rounds = known.withColumn("rank", F.lit(1.0 / count)), ends / count, None, 0
    enough = tolerance * (1 - follow) / count * (1 - follow) / follow
    with stored_edges(edges, work) as stored:
        while True:
            rounds += 1
            sent = ranks.where(F.col("links") > 0).select("node", (F.col("rank") / F.col("links")).alias("share"))
            received = expand(sent, stored, ["share"]).groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("received"))
            rank = F.lit((1 - follow + follow * at_ends) / count) + F.coalesce("received", F.lit(0.0)) * follow
            new = ranks.join(received.hint("merge"), "node", "left").select("node", "links", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change"))
            new.write.parquet(f"{work}/round-{rounds}")
            ranks = spark.read.schema(new.schema).parquet(f"{work}/round-{rounds}")
            change, at_ends = ranks.agg(F.sum("change"), F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("rank"))), F.lit(0.0))).first()
            # Rounding keeps a change from falling for ever; from there on more rounds add nothing.
            if change <= enough or (last is not None and change >= last and change < 1e-12):
                return ranks.select("node", "rank")
            last = change
