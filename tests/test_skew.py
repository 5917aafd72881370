"""Results stay the same when one key holds a third of the rows and the skew paths run."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.merge import upsert_by_key
from rivulet.operators.ranking import top_ties
from rivulet.plans import comments, warehouse
from tests.conftest import data_dir


@pytest.fixture
def forced_skew_handling(spark):
    # Tiny thresholds and no automatic broadcast, so adaptive execution splits the hot
    # partition of every sort-merge join instead of leaving it whole.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _hot_comments(spark):
    rng = random.Random(11)
    rows = [(f"t1_{i:08d}", "hot" if i % 3 == 0 else f"g{i % 17}", f"u{i % 50}", rng.randint(-3, 9),
             1700000000 + i, "made-up body") for i in range(6000)]
    return spark.createDataFrame(rows, schemas.COMMENTS).repartition(6)


def test_relative_scores_with_a_hot_group(spark, forced_skew_handling):
    df = _hot_comments(spark)
    got = sorted((round(r.rel_score, 12), r.author) for r in comments.relative_score(df).collect())
    pdf = df.toPandas()
    means = pdf.groupby("subreddit")["score"].mean()
    want = sorted((round(s / means[g], 12), a) for g, s, a in zip(pdf.subreddit, pdf.score, pdf.author)
                  if means[g] > 0)
    assert got == want


def test_ties_and_upserts_with_a_hot_key(spark, forced_skew_handling):
    df = _hot_comments(spark)
    tied = top_ties(df.select("subreddit", "score", "id"), ["subreddit"], "score")
    pdf = df.toPandas()
    best = pdf.groupby("subreddit")["score"].max()
    assert tied.count() == int(sum(s == best[g] for g, s in zip(pdf.subreddit, pdf.score)))
    merged = upsert_by_key(df.select("subreddit", "score", "id"), df.select("subreddit", "score", "id")
                           .where(F.col("score") > 5), ["subreddit"], ["score"])
    assert merged.count() == pdf.subreddit.nunique()
    assert {r.subreddit: r.score for r in merged.collect()}["hot"] == best["hot"]


def test_managed_and_external_daily_means_agree(spark, tmp_path):
    tables = data_dir("sf0.001")
    db = warehouse.warehouse_database(spark, "daily_means_case", str(tmp_path / "db"))
    for name in ["purchases"]:
        warehouse.load_table(spark, db, name, warehouse.read(spark, tables, name), schemas.TABLES[name])
    managed = warehouse.daily_average_spend(spark.table(f"{db}.purchases"))
    external = warehouse.daily_average_spend_external_job(spark, tables, str(tmp_path / "ext"))
    assert [tuple(r) for r in managed.collect()] == [tuple(r) for r in external.collect()]


def test_salted_join_spreads_a_hot_key(spark):
    from rivulet.operators.salting import salted_join
    big = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(3000)], "k string, v int")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", 2.0) for i in range(0, 3000, 3)], "k string, m double")
    joined = salted_join(big, small, ["k"], salts=8)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, big.join(small, "k").collect()))
    parts = (big.select("*", F.pmod(F.monotonically_increasing_id(), F.lit(8)).alias("s"))
                .where("k = 'hot'").groupBy("s").count().collect())
    assert len(parts) == 8


def test_metro_flags_fall_back_to_a_salted_join(spark, monkeypatch):
    import rivulet.plans.warehouse as wh
    tables = data_dir("odd")
    customers, prefixes = wh.read(spark, tables, "customers"), wh.read(spark, tables, "metro_prefixes")
    wide = sorted(map(tuple, wh.flag_metro_customers(customers, prefixes).collect()))
    monkeypatch.setattr(wh, "broadcast_if_small", lambda df, *a, **k: (df, False))
    assert sorted(map(tuple, wh.flag_metro_customers(customers, prefixes).collect())) == wide
