"""Valid but unusual inputs: odd titles, tags that aren't one JSON object, no bad rows."""

import glob

from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.tags import parse_tags
from rivulet.operators.frontier import store_edges
from rivulet.plans import comments, pageviews
from rivulet.session import cluster_conf, scratch_path


def test_titles_with_spaces_and_none_survive_hourly_files(spark, tmp_path):
    rows = [("20240801-000000", "en", t, 5, 7) for t in ("A B", "", None, '"quoted', "plain", " x ", "a\\b")]
    df = spark.createDataFrame(rows, "hour string, language string, title string, views long, bytes long")
    for n in (1, 3):
        out = str(tmp_path / str(n))
        pageviews.write_hourly_files(df.repartition(4), out, files_per_hour=n)
        back = pageviews.read_hourly_files(spark, out)
        assert sorted(map(str, back.select("title", "views", "bytes").collect())) == \
            sorted(map(str, df.select("title", "views", "bytes").collect()))
        assert 1 <= len(glob.glob(f"{out}/pagecounts-*.gz")) <= n


def test_only_whole_json_objects_are_tags(spark):
    texts = ['{"cuisine":"sushi"}', "{'cuisine':'sushi'}", '{"cuisine":"sushi"} x', '{"a":"b"},{"c":"d"}', "5", "", None, "{}", '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_tags(F.col("t"))).collect()] == \
        [{"cuisine": "sushi"}, None, None, None, None, None, None, {}, {"a": "1"}]


def test_validation_without_bad_rows(spark, tmp_path):
    good = spark.createDataFrame([], schemas.COMMENTS)
    values = {f.name: F.lit("1").cast(f.dataType) if f.dataType.simpleString() != "string" else F.lit("x") for f in good.schema}
    spark.range(3).select(*[v.alias(k) for k, v in values.items()]).write.parquet(str(tmp_path / "comments.parquet"))
    out = str(tmp_path / "out")
    bad = comments.validate_comments_job(spark, str(tmp_path), out).count()
    assert bad + comments.read_clean_comments(spark, out).count() == 3


def test_each_edge_bucket_is_one_file(spark):
    assert int(cluster_conf(100 * 2 ** 40)["spark.sql.shuffle.partitions"]) <= 100_000
    work = scratch_path(spark, "edge-test")
    edges = spark.range(5000).select((F.col("id") % 97).alias("src"), F.col("id").alias("dst")).repartition(16)
    store_edges(edges, work, buckets=6)
    assert len(glob.glob(f"{work.removeprefix('file:')}/edges/part-*")) <= 6
