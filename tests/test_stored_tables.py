"""Tables that several loads share, and the catalog after a search."""

from pyspark.sql import functions as F

from rivulet.operators.frontier import WORK_DATABASE, bfs
from rivulet.plans import logs, warehouse
from tests.conftest import data_dir

# Log lines made up for the test.
LINE = 'host{} - - [01/Aug/1995:00:00:{:02d} -0400] "GET /a HTTP/1.0" 200 {}'


def test_batch_and_stream_loads_share_one_log_table(spark, tmp_path):
    lines = spark.createDataFrame([(LINE.format(k % 3, k, k),) for k in range(12)], "line STRING")
    source, target, checkpoint = (str(tmp_path / name) for name in ("lines", "stored", "checkpoint"))
    lines.repartition(6).write.parquet(source)
    logs.load_logs(lines, target)
    logs.load_logs_resumable(spark, source, target, checkpoint)
    logs.load_logs(lines, target)
    lines.withColumn("line", F.concat(F.lit("late"), "line")).write.mode("append").parquet(source)
    logs.load_logs_resumable(spark, source, target, checkpoint)
    stored = logs.read_stored_logs(spark, target)
    assert stored.count() == stored.select("id").distinct().count() == 48
    assert stored.where(F.col("host").startswith("late")).count() == 12


def test_a_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    lines = spark.createDataFrame([(LINE.format(k % 3, k, k),) for k in range(12)], "line STRING")
    source, target, checkpoint = (str(tmp_path / name) for name in ("lines", "stored", "checkpoint"))
    lines.coalesce(1).write.parquet(source)
    logs.load_logs_resumable(spark, source, target, checkpoint)
    # Without its commit the batch counts as cut off and runs once more.
    for name in ("0", ".0.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    logs.load_logs_resumable(spark, source, target, checkpoint)
    assert logs.read_stored_logs(spark, target).count() == 12


def test_a_search_leaves_no_table_behind(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src BIGINT, dst BIGINT")
    before = spark.sql(f"SHOW TABLES IN {WORK_DATABASE}").count() if spark.catalog.databaseExists(WORK_DATABASE) else 0
    assert bfs(edges, 1, workdir=str(tmp_path / "work")).known.count() == 3
    assert spark.sql(f"SHOW TABLES IN {WORK_DATABASE}").count() == before


def test_loading_the_warehouse_again_replaces_its_tables(spark, tmp_path):
    first = warehouse.load_warehouse_tables_job(spark, data_dir("sf0.001"), str(tmp_path), "loaded_twice").collect()
    again = warehouse.load_warehouse_tables_job(spark, data_dir("sf0.001"), str(tmp_path), "loaded_twice").collect()
    assert sorted(first) == sorted(again)
    assert spark.table("loaded_twice.customers").count() == dict(first)["customers"]
