"""Models beat simple baselines; streams end where batch jobs do, also across a restart."""

import pytest
from pyspark.sql import functions as F
from rivulet.streaming.regression import regression_batch, running_regression
from tests.conftest import data_dir


def test_stream_regression_matches_batch_across_restart(spark, tmp_path):
    src = tmp_path / "messages"
    src.mkdir()
    (src / "a.txt").write_text("1 3\n2 5\n")
    first = running_regression(spark, str(src), str(tmp_path / "ck")).collect()
    assert first == [(1.0, 2.0)]
    (src / "b.txt").write_text("3 7\nbad\n4 10\n")
    final = running_regression(spark, str(src), str(tmp_path / "ck")).collect()[0]
    batch = regression_batch(spark, str(src)).collect()[0]
    assert final.alpha == pytest.approx(batch.alpha) and final.beta == pytest.approx(batch.beta)
    assert batch.beta == pytest.approx(2.3)


def test_regression_is_null_until_x_varies(spark, tmp_path):
    src = tmp_path / "flat"
    src.mkdir()
    (src / "a.txt").write_text("2 3\n2 5\n")
    assert regression_batch(spark, str(src)).collect() == [(None, None)]


def test_streams_resume_from_checkpoint_without_repeats(spark, tmp_path):
    from rivulet import schemas
    from rivulet.plans import comments
    from rivulet.sources.tables import stream_parquet
    from rivulet.streaming.common import append_files, complete_to_table

    rows = [(f"t1_{i:08d}", g, f"u{i}", s, 1700000000 + i, "made-up body")
            for i, (g, s) in enumerate([("tea", 3), ("tea", -1), ("Elm", 4), ("tea", 0), ("ent", None)])]
    src = tmp_path / "in"
    spark.createDataFrame(rows[:3], schemas.COMMENTS).coalesce(1).write.parquet(str(src / "a"))
    staged = lambda: stream_parquet(spark, str(src) + "/*", schemas.COMMENTS)

    def run():
        append_files(comments.split_by_score(staged()), "json", str(tmp_path / "out"),
                     str(tmp_path / "ck1"), partition_by=["bucket"])
        return complete_to_table(comments.group_average(staged()), str(tmp_path / "means"),
                                 str(tmp_path / "ck2"))

    run()
    spark.createDataFrame(rows[3:], schemas.COMMENTS).coalesce(1).write.parquet(str(src / "b"))
    means = run()
    everything = spark.createDataFrame(rows, schemas.COMMENTS)
    written = spark.read.schema(comments.BUCKETED_SCHEMA).json(str(tmp_path / "out"))
    assert sorted(map(tuple, written.select("subreddit", "score", "author", "bucket").collect())) == \
        sorted(map(tuple, comments.split_by_score(everything).collect()))
    assert sorted(map(tuple, means.collect()), key=str) == \
        sorted(map(tuple, comments.group_average(everything).collect()), key=str)


def test_equivalent_jobs_agree(spark):
    from rivulet.plans import pageviews, weather
    tables = data_dir("sf0.01")
    pc = pageviews.read_pagecounts(spark, tables)
    one = {(r.hour[:11], r.title) for r in pageviews.hourly_top_page(pc).collect()}
    tied = {(r.hour, r.title) for r in pageviews.hourly_top_pages(pc).collect()}
    assert one <= tied
    obs = weather.read_observations(spark, tables)
    assert sorted(map(tuple, weather.widest_temp_range(obs).collect())) == \
        sorted(map(tuple, weather.widest_temp_range_sql(obs, "obs_equal").collect()))


def test_approximate_median_is_within_one_percent_of_the_middle_rank(spark):
    from rivulet.plans import warehouse
    tables = data_dir("sf0.01")
    read = lambda t: warehouse.read(spark, tables, t)
    approx = warehouse.approx_spend_by_residency(read("purchases"), read("customers"), read("metro_prefixes"))
    exact = warehouse.spend_by_residency(read("purchases"), read("customers"), read("metro_prefixes"))
    segs = warehouse._segments(read("customers"), read("metro_prefixes"), "BC")
    amounts = read("purchases").join(segs, "custid").where(F.col("amount").isNotNull())
    exact_rows = {(r.from_van, r.from_bc_non_van): r for r in exact.collect()}
    for r in approx.collect():
        key = (r.from_van, r.from_bc_non_van)
        assert (r.n, r.average) == (exact_rows[key].n, exact_rows[key].average)
        vals = sorted(x.amount for x in amounts.where((F.col("from_van") == key[0]) &
                                                      (F.col("from_bc_non_van") == key[1])).collect())
        middle = -(-len(vals) // 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.median]
        assert positions and min(abs(p - middle) for p in positions) <= 0.01 * len(vals)


def test_stream_jobs_over_many_small_batches(spark, tmp_path):
    from rivulet.plans import comments
    from rivulet.sources.tables import read_table
    from rivulet.streaming import jobs as streams
    tables = data_dir("odd")
    read_table(spark, tables, "comments").repartition(4).write.parquet(str(tmp_path / "t" / "comments.parquet"))
    streamed = streams.stream_group_average(spark, str(tmp_path / "t"), str(tmp_path / "out"), max_files=1)
    batch = comments.group_average(read_table(spark, tables, "comments"))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
