"""Replaceable tables, visits, link ranks and hop counts, on small invented rows and the smallest tables."""

import datetime
import random
from collections import deque

import numpy as np
import pytest

from rivulet.operators import merge
from rivulet.operators.frontier import hop_counts
from rivulet.operators.rank import node_ranks
from rivulet.plans import graph, logs, visits
from rivulet.sources import replaceable
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [(logs.update_stored_logs_job, logs.STORED_LOGS_AFTER_UPDATES_SQL),
                                     (visits.host_visits_job, visits.VISITS_PER_HOST_SQL),
                                     (graph.hop_counts_between_job, graph.HOPS_BETWEEN_MOST_LINKED_SQL)])
def test_job_equals_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


KEYED = "host string, id string, n int, written int"


@pytest.fixture
def stored(spark, tmp_path):
    target = str(tmp_path / "stored")
    rows = [(f"h{i % 7}", str(i), i, None) for i in range(100)]
    replaceable.create_replaceable(spark.createDataFrame(rows, KEYED).drop("written"), target, ["host", "id"], buckets=16)
    return target


def content(spark, target):
    return {(r.host, r.id): r.n for r in replaceable.read_replaceable(spark, target).collect()}


def test_updates_replace_rows_whole_and_only_their_buckets_move(spark, stored):
    before = replaceable._current(spark, stored)[1]["folders"]
    batch = spark.createDataFrame([("h1", "1", 5, 1), ("h1", "1", None, 2), ("h1", "1", 7, 0), ("H1", "1", 8, 1), ("h1", "1", None, 2)], KEYED)
    for _ in range(2):
        replaceable.replace_by_key(batch, stored, ["written"])
        now = content(spark, stored)
        assert now[("h1", "1")] is None and now[("H1", "1")] == 8 and len(now) == 101 and now[("h2", "2")] == 2
    after = replaceable._current(spark, stored)[1]["folders"]
    assert sum(after[b] != f for b, f in before.items()) <= 2
    replaceable.replace_by_key(batch.limit(0), stored, ["written"])
    assert content(spark, stored) == now


def test_a_write_that_fails_half_way_changes_nothing(spark, stored, monkeypatch):
    before, open_reader = content(spark, stored), replaceable.read_replaceable(spark, stored)
    batch = spark.createDataFrame([(f"h{i % 7}", str(i), -1, 1) for i in range(100)], KEYED)

    def fail(*args):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(replaceable, "_publish", fail)
        with pytest.raises(OSError):
            replaceable.replace_by_key(batch, stored, ["written"])
    assert content(spark, stored) == before
    replaceable.replace_by_key(batch, stored, ["written"])
    assert set(content(spark, stored).values()) == {-1}
    assert {(r.host, r.id): r.n for r in open_reader.collect()} == before


def test_two_writers_of_one_version_do_not_both_succeed(spark, stored, monkeypatch):
    version = replaceable._current(spark, stored)
    batch = spark.createDataFrame([("h1", "1", 5, 1)], KEYED)
    replaceable.replace_by_key(batch, stored)
    monkeypatch.setattr(replaceable, "_current", lambda *_: version)
    with pytest.raises(RuntimeError):
        replaceable.replace_by_key(batch, stored)


def test_empty_and_missing_tables(spark, tmp_path):
    target = str(tmp_path / "none")
    with pytest.raises(FileNotFoundError):
        replaceable.read_replaceable(spark, target)
    replaceable.create_replaceable(spark.createDataFrame([], KEYED), target, ["id"], 4)
    assert replaceable.read_replaceable(spark, target).count() == 0
    replaceable.replace_by_key(spark.createDataFrame([("a", None, 1, 1)], KEYED), target)
    assert content(spark, target) == {("a", None): 1}
    with pytest.raises(FileExistsError):
        replaceable.create_replaceable(spark.createDataFrame([], KEYED), target, ["id"], 4)


def test_visits_are_cut_at_exactly_the_idle_time(spark):
    start = datetime.datetime(2024, 3, 10, 1, 50)
    at = lambda *seconds: [(start + datetime.timedelta(seconds=s), 1) for s in seconds]
    rows = [("a", *r) for r in at(0, 1799, 3599, 3598)] + [("b", *r) for r in at(0, 1800)] + [("A", *r) for r in at(5)] + [("a", None, 9)]
    frame = spark.createDataFrame(rows, "host string, datetime timestamp_ntz, bytes bigint").repartition(3)
    got = sorted((r.host, (r.visit_start - start).seconds, (r.visit_end - start).seconds, r.requests, r.total_bytes)
                 for r in visits.host_visits(frame).collect())
    # From 1799 to 3598 it is one second less than half an hour; from 0 to 1800 exactly half an hour.
    assert got == [("A", 5, 5, 1, 1), ("a", 0, 3599, 4, 4), ("b", 0, 0, 1, 1), ("b", 1800, 1800, 1, 1)]


def test_a_hot_host_is_added_up_before_it_is_put_in_order(spark):
    start = "timestamp_ntz'2024-01-01 00:00:00'"
    busy = spark.range(200_000).selectExpr("'busy' AS host", f"{start} + make_dt_interval(0, 0, 0, id % 86400) AS datetime", "1L AS bytes")
    found = visits.host_visits(busy)
    assert [tuple(r)[3:] for r in found.collect()] == [(200_000, 200_000)]
    plan = found._jdf.queryExecution().toString()
    assert plan.rindex("Window") < plan.rindex("partial_min")


def exact_ranks(edges, nodes, follow=0.85):
    place = {n: i for i, n in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        links[place[b], place[a]] = 1
    out = links.sum(axis=0)
    links = np.where(out > 0, links / np.maximum(out, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - follow * links, np.full(len(nodes), (1 - follow) / len(nodes)))))


def test_ranks_are_close_to_the_exact_solution(spark):
    rng = random.Random(3)
    nodes = list(range(60))
    rings = {(n, (n + 1) % 20) for n in range(20)} | {(n, n) for n in range(20, 24)} | {(n, 0) for n in range(24, 50)}
    edges = rings | {(rng.randrange(50), rng.randrange(60)) for _ in range(40)}
    got = {r.node: r["rank"] for r in node_ranks(spark.createDataFrame(list(edges), "src bigint, dst bigint"),
                                                 spark.createDataFrame([(n,) for n in nodes], "node bigint")).collect()}
    want = exact_ranks(edges, nodes)
    assert set(got) == set(nodes) and all(abs(got[n] / want[n] - 1) < 1e-3 for n in nodes) and abs(sum(got.values()) - 1) < 1e-6


def test_no_ranks_are_gathered_on_the_driver(spark):
    edges = spark.range(300).selectExpr("id AS src", "(id * 7) % 300 AS dst")
    limit = "spark.sql.maxBroadcastTableSize"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        assert node_ranks(edges, edges.selectExpr("src AS node")).count() == 300
    finally:
        spark.conf.set(limit, usual)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_link_ranks_of_the_whole_graph(spark, folder):
    lines = graph.read_links(spark, data_dir(folder))
    edges = [tuple(r) for r in graph.parse_adjacency(lines).collect()]
    want = exact_ranks(edges, [r.node for r in graph.all_nodes(lines).collect()])
    got = {r.node: r["rank"] for r in graph.link_rank_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(want) and all(abs(got[n] / want[n] - 1) < 1e-3 for n in want)
    assert graph.node_ranks(graph.parse_adjacency(lines.limit(0)), graph.all_nodes(lines.limit(0))).count() == 0


def test_hop_counts_equal_a_search_from_each_source(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(70)}
    sources, destinations = [1, 2, 3, 99, 2], list(range(0, 40, 3)) + [99]
    got = {tuple(r) for r in hop_counts(spark.createDataFrame(list(edges), "src bigint, dst bigint"), sources, destinations, 3).collect()}
    want = set()
    for s in set(sources):
        far, queue = {s: 0}, deque([s])
        while queue:
            n = queue.popleft()
            for a, b in edges:
                if a == n and b not in far:
                    far[b] = far[n] + 1
                    queue.append(b)
        want |= {(s, d, far[d] if far.get(d, 9) <= 3 else None) for d in destinations}
    assert got == want


def test_latest_row_of_each_key(spark):
    rows = spark.createDataFrame([("a", "x", 1, 3), ("a", "x", 2, 3), ("a", "x", 9, 1), ("b", None, 4, None)], KEYED)
    assert {tuple(r) for r in merge.latest_by_key(rows, ["host"], ["written"], ["host", "n"]).collect()} == {("a", 2), ("b", 4)}
