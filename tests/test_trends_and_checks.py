"""Checked loads leave no broken key behind, and traffic streams survive a stop; on small invented rows."""

from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.plans import checked, trends, warehouse
from rivulet.sources.tables import read_table
from rivulet.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def test_stored_and_quarantined_rows_are_the_input_and_no_key_is_broken(spark, tmp_path):
    tables = {t: warehouse.read(spark, data_dir("odd"), t) for t in checked.LOAD_ORDER}
    db = warehouse.warehouse_database(spark, "checked_load_test", str(tmp_path / "db"))
    for _ in range(2):
        report = checked.load_checked_warehouse(spark, tables, db)
    aside = {r.table_name: r["count"] for r in report.groupBy("table_name").count().collect()}
    stored = {t: spark.table(f"{db}.{t}") for t in tables}
    for t, rows in tables.items():
        both = stored[t].unionByName(spark.table(f"{db}.{t}_quarantine").drop("constraint"))
        assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty() and both.count() - stored[t].count() == aside.get(t, 0)
    assert {r.violations for r in warehouse.constraint_violations(stored).collect()} == {0}


def test_references_to_rows_set_aside_and_copies_of_a_row(spark, tmp_path):
    def table(name, *rows):
        width = len(schemas.struct(schemas.TABLES[name]).fields)
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schemas.TABLES[name])

    tables = {"amenities": table("amenities", ("a1", None, None, None, "cafe"), ("a2",)), "customers": table("customers", ("c1",), ("c1",)),
              "paymentmethods": table("paymentmethods", ("m1", "c1"), ("m2", "gone"), ("m3", None)),
              "purchases": table("purchases", *[("p1", "c1", "m1", "a1")] * 4, ("p2", "c1", "m2", "a1"), ("p3", "c1", None, "a2"), ("p4", "C1", "m2", "a2"),
                                 ("p5", None, "m3", None))}
    db = warehouse.warehouse_database(spark, "checked_rows_test", str(tmp_path / "db"))
    got = sorted(map(tuple, checked.load_checked_warehouse(spark, tables, db).collect()))
    assert got == sorted([("amenities", "a2", "nn_amenities_amenity"), ("customers", "c1", "pk_customers"),
                          ("paymentmethods", "m2", "fk_paymentmethods_custid"), *[("purchases", "p1", "pk_purchases")] * 3,
                          ("purchases", "p2", "fk_purchases_pmid"), ("purchases", "p3", "fk_purchases_amenid"), ("purchases", "p4", "fk_purchases_custid")])


def test_hourly_traffic_goes_on_after_a_stop(spark, tmp_path):
    read_table(spark, data_dir("odd"), "access_lines").repartition(4).write.parquet(str(tmp_path / "access_lines.parquet"))
    run = lambda **how: streams.stream_hourly_traffic(spark, str(tmp_path), str(tmp_path / "out"), max_files=1, **how)
    first = run(stop_after_batches=1).agg(F.sum("requests")).first()[0]
    final = run()
    assert first < final.agg(F.sum("requests")).first()[0]
    assert_same_rows(final, data_dir("odd"), streams.TRAFFIC_PER_HOUR_SQL)


def test_a_day_without_a_day_before_has_no_trends(spark):
    rows = [("20240801-000000", "A", 5), ("20240802-000000", "A", 9), ("20240802-010000", "B", 4), ("20240804-000000", "B", 90), ("20240802-010000", "C", None)]
    views = spark.createDataFrame([(h, "en", t, v, 0) for h, t, v in rows], schemas.PAGECOUNTS)
    assert sorted(map(tuple, trends.trending_articles(views).collect())) == [("20240802", 1, "A", 9, 4), ("20240802", 2, "B", 4, 4)]
    assert trends.group_keywords(spark.createDataFrame([], schemas.COMMENTS)).count() == 0
