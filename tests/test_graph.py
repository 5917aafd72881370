"""Search rounds and shortest paths: a hand-checked graph and brute force on random graphs."""

import itertools
import random
from collections import deque

from rivulet.operators.frontier import bfs, read_snapshots
from rivulet.plans import graph

# A six-node graph: 1->3, 1->5, 2->4, 3->2, 3->5, 4->3, 6->1, 6->5.
LINES = ["1: 3 5", "2: 4", "3: 2  5 ", "4: 3", "5:", "6: 1 5", "3: 2 5"]


def edges_of(spark, lines):
    return graph.parse_adjacency(spark.createDataFrame([(l,) for l in lines], "line string"))


def test_parse_adjacency_dedupes_and_skips_empty_lines(spark):
    got = sorted(tuple(r) for r in edges_of(spark, LINES + ["7: 7 7", "8: "]).collect())
    assert got == [(1, 3), (1, 5), (2, 4), (3, 2), (3, 5), (4, 3), (6, 1), (6, 5), (7, 7)]


def test_small_graph_distances_and_snapshots(spark, tmp_path):
    e = edges_of(spark, LINES)
    res = bfs(e, 1, snapshots=str(tmp_path / "rounds"), workdir=str(tmp_path / "w"))
    assert sorted(tuple(r) for r in res.known.collect()) == sorted(
        [(1, None, 0), (3, 1, 1), (5, 1, 1), (2, 3, 2), (4, 2, 3)], key=str)
    snaps = read_snapshots(spark, str(tmp_path / "rounds"))
    counts = {r["round"]: r["count"] for r in snaps.groupBy("round").count().collect()}
    assert counts == {1: 3, 2: 4, 3: 5, 4: 5, 5: 5, 6: 5}


def test_small_graph_paths(spark):
    e = edges_of(spark, LINES)
    path = lambda s, d, h=6: [r.node for r in graph.shortest_path(e, s, d, h).orderBy("step").collect()]
    assert path(1, 4) == [1, 3, 2, 4]
    assert path(1, 6) == []
    assert path(1, 1) == [1]
    assert path(1, 4, 2) == []


def _brute_paths(adj, s, d, hops):
    best = None
    for length in range(0, hops + 1):
        found = []
        for mid in itertools.product(sorted(adj), repeat=max(length - 1, 0)):
            p = (s, *mid, d) if length >= 1 else (s,)
            if length == 0 and s != d:
                continue
            if all(b in adj.get(a, ()) for a, b in zip(p, p[1:])):
                found.append(p)
        if found:
            best = min(found)
            break
    return list(best) if best else []


def test_random_graphs_against_brute_force(spark):
    rng = random.Random(7)
    for trial in range(3):
        nodes = list(range(7))
        adj = {n: sorted(set(rng.sample(nodes, rng.randint(0, 3)))) for n in nodes}
        lines = [f"{n}: " + " ".join(map(str, v)) for n, v in adj.items()]
        e = edges_of(spark, lines)
        # distances by plain BFS
        dist, q = {0: 0}, deque([0])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want = {(0, None, 0)} | {(v, u, dist[v]) for u in adj for v in adj[u]
                                 if v in dist and u in dist and dist[u] == dist[v] - 1 and 1 <= dist[v] <= 6}
        got = {tuple(r) for r in graph.bfs_distances(e, 0).collect()}
        assert got == want
        for d in (3, 5, 6):
            got_path = [r.node for r in graph.shortest_path(e, 0, d).orderBy("step").collect()]
            assert got_path == _brute_paths(adj, 0, d, 6)
