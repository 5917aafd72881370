"""Raw files, lines per topic, backtests and dated purchases, on small invented input and the smallest tables."""

import gzip
import json
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rivulet import cli
from rivulet.functions.tags import parse_tags
from rivulet.plans import logs, raw, warehouse
from rivulet.sources.tables import read_table
from rivulet.streaming import regression
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def test_raw_files_are_loaded_and_described(spark, tmp_path):
    long = "x" * 100
    comments = [{"id": "1", "subreddit": "A", "score": 3, "created_utc": 5, "body": "line\nbreak \r é"}, {"id": "2", "subreddit": "a", "body": long + "a"},
                {"id": "2", "subreddit": "a ", "author": "", "body": long + "b"}]
    (tmp_path / "comments").mkdir()
    (tmp_path / "comments" / "a.json").write_text("\n".join(map(json.dumps, comments)))
    (tmp_path / "observations").mkdir()
    (tmp_path / "observations" / "a.csv").write_text('CA1,20220101,TMAX,5,,," q",\nCA1,20220101,TMAX,-5,"a,b",,,0700\n')
    (tmp_path / "access_lines").mkdir()
    with gzip.open(tmp_path / "access_lines" / "a.gz", "wt", newline="") as f:
        f.write("one\r\n\none\n")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in
           raw.load_raw_files_job(spark, str(tmp_path), str(tmp_path / "out"), "raw_files_test").collect()}
    assert len(got) == 15
    assert got["comments", "subreddit"] == (3, 3, 3) and got["comments", "body"] == (3, 3, 3) and got["comments", "id"] == (3, 3, 2)
    assert got["comments", "author"] == (3, 0, 0) and got["comments", "score"] == (3, 1, 1)
    assert got["observations", "value"] == (2, 2, 2) and got["observations", "sflag"] == (2, 1, 1)
    assert got["access_lines", "line"] == (3, 2, 2)
    assert spark.table("raw_files_test.observations").where("mflag = 'a,b' and obstime = '0700'").count() == 1


def test_columns_of_empty_tables_are_described(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert sorted(map(tuple, raw.column_content({"t": empty}).collect())) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_lines_per_topic_equal_sql(spark, folder):
    assert_same_rows(regression.topic_regression_job(spark, data_dir(folder)), data_dir(folder), regression.LINE_PER_TOPIC_SQL)


MESSAGES = [("flat", f"{1e6 + (i == 7) * 1e-3:.6f} {i == 7:d}") for i in range(5000)] + [
    ("t", m) for m in ("1 2", "2 4.5 rest", "+3. 6e0", ".4e1 8", "5  10", "NaN 1", "1e999 1", "1,5 2", " 1 2", "7", "", None, "1f 2", "1 2\n")] + [
    ("same", "2 1"), ("same", "2 5"), ("none", None)]


def test_only_pairs_of_numbers_are_points_and_flat_topics_stay_precise(spark):
    got = {r.topic: r for r in regression.topic_lines(spark.createDataFrame(MESSAGES, "topic string, value string").repartition(5)).collect()}
    assert got["t"].n == 4 and math.isclose(got["t"].beta, 1.95, rel_tol=1e-9)
    assert math.isclose(got["flat"].beta, 1000, rel_tol=1e-5)
    assert (got["same"].n, got["same"].alpha, got["same"].beta) == (2, None, None)
    assert (got["none"].n, got["none"].alpha, got["none"].beta) == (0, None, None)


def test_a_stopped_stream_goes_on_where_it_was(spark, tmp_path, capsys):
    rows = list(MESSAGES)
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "topic string, value string").repartition(4).write.parquet(str(tmp_path / "point_messages.parquet"))
    run = lambda **how: regression.topic_regression_job(spark, str(tmp_path), str(tmp_path / "out"), max_files=1, **how).collect()
    part = run(stop_after_batches=1, console=True)
    assert sum(r.n for r in part) < 5006 and "|topic|" in capsys.readouterr().out.replace(" ", "")
    final = {r.topic: r for r in run()}
    whole = {r.topic: r for r in regression.topic_lines(spark.createDataFrame(MESSAGES, "topic string, value string")).collect()}
    assert {t: r.n for t, r in final.items()} == {t: r.n for t, r in whole.items()}
    assert math.isclose(final["flat"].beta, whole["flat"].beta, rel_tol=1e-6)


class BrokerReader:
    """Stands in for the reader of a broker, which needs a connector, and serves its rows from files."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.asked = spark, folder, {}

    @property
    def readStream(self):
        return self

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, name, value):
        self.asked[name] = value
        return self

    def load(self):
        return self.spark.readStream.schema("key binary, value binary, topic string").parquet(self.folder)


def test_broker_topics_are_subscribed_to_for_a_bounded_time(spark, tmp_path):
    rows = spark.createDataFrame([("a", "1 2"), ("a", "2 4"), ("b", "x")], "topic string, value string")
    rows.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic").write.parquet(str(tmp_path / "in"))
    reader = BrokerReader(spark, str(tmp_path / "in"))
    got = regression.topic_regression_job(reader, "", str(tmp_path / "out"), servers="broker:9092", topics=["a", "b"], wait_seconds=15)
    assert {(r.topic, r.n, r.beta) for r in got.collect()} == {("a", 2, 2.0), ("b", 0, None)}
    assert reader.asked == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest"}


def test_only_the_days_of_a_load_are_replaced(spark, tmp_path):
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    old = [(f"p{i}", "c", "m", None, None, day(i % 5) if i % 7 else None) for i in range(50)]
    schema = "purchid string, custid string, pmid string, amenid string, amount decimal(7,2), pdate date"
    db = warehouse.warehouse_database(spark, "purchase_days_test", str(tmp_path / "db"))
    warehouse.partitioned_purchases(spark, spark.createDataFrame(old, schema), str(tmp_path / "days"), f"{db}.days")
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.csv")}
    before = files()
    new = [("n1", "c", "m", "a", None, day(3)), ("n1", "c", "m", "a", None, day(3)), ("n2", "c", None, "a", None, day(9))]
    for _ in range(2):
        warehouse.replace_purchase_days(spark.createDataFrame(new, schema), f"{db}.days")
        got = sorted(map(tuple, spark.table(f"{db}.days").collect()), key=str)
        assert got == sorted([r for r in old if r[5] != day(3)] + new, key=str)
    kept = {p: t for p, t in before.items() if f"pdate={day(3)}" not in p}
    assert kept.items() <= files().items()
    warehouse.replace_purchase_days(spark.createDataFrame([], schema), f"{db}.days")
    assert spark.table(f"{db}.days").count() == len(got)


def test_tags_are_exactly_one_json_object(spark):
    good = ['{"a":"b"}', ' {"a":"b"} ', "{}", '{"a":"]}"}']
    bad = ['{"a":"b"}] junk', '{"a":"b"}} junk', '{"a":"b"},"x":{}', '{"a":"b"},{}', '{"a":NaN}', '{"a":"b"', '"a"', "[{}]", "", "null", '{"a":"b"} x']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_tags(F.col("t")).alias("m")).collect()
    assert {r.t for r in rows if r.m is not None} == set(good)


def test_loaded_logs_are_spread_evenly(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "access_lines")
    logs.load_logs(lines, str(tmp_path / "stored"), files=6)
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "stored")).groupBy(F.col("_metadata.file_name")).count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 50


def test_jobs_take_further_arguments_from_the_command_line(tmp_path, capsys, spark):
    cli.main(["hop_counts_between", data_dir("odd"), str(tmp_path), "--set", "sources=[1,2]", "--set", "destinations=[3]", "--set", "max_hops=2"])
    assert "hop_counts_between: 2 rows" in capsys.readouterr().out
    assert cli.setting("a=b=c") == ("a", "b=c") and cli.setting("a=5") == ("a", 5)
