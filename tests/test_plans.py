"""The physical plans have the shape the jobs rely on."""

from rivulet.plans import comments, logs, pageviews, warehouse
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_plan(spark):
    tables = data_dir("sf0.001")
    for df in [comments.relative_score(comments.read_comments(spark, tables)),
               logs.parse_access_log_job(spark, tables), warehouse.read_amenities_job(spark, tables),
               pageviews.hourly_top_pages(pageviews.read_pagecounts(spark, tables))]:
        text = plan(df)
        assert "EvalPython" not in text and "ArrowEval" not in text


def test_broadcast_join_for_group_means(spark):
    df = comments.relative_score_broadcast(comments.read_comments(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan(df)


def test_host_lookup_prefix_reaches_the_scan(spark):
    df = logs.logs_for_host_job(spark, data_dir("sf0.001"))
    assert "StringStartsWith(line,crawl7.indexbot.example )" in plan(df)


def test_external_table_reads_only_matching_dates(spark):
    df = warehouse.daily_average_spend_external_job(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(pdate" in text and "month(pdate" in text


def test_hot_keys_are_reduced_before_every_shuffle(spark):
    from rivulet.operators.merge import upsert_by_key
    tables = data_dir("sf0.001")
    parsed = logs.parse_access_log_job(spark, tables)
    checks = {
        "partial_max_by": upsert_by_key(parsed, parsed, ["host", "path"], ["datetime"]),
        "partial_max(": pageviews.hourly_top_page(pageviews.read_pagecounts(spark, tables)),
        "partial_count": logs.host_request_stats(parsed),
        "partial_sum": warehouse.spend_by_payment_type_job(spark, tables),
    }
    for marker, df in checks.items():
        assert marker in plan(df), marker


def test_stored_table_lookup_pushes_the_host_filter(spark, tmp_path):
    logs.load_logs(logs.read_lines(spark, data_dir("sf0.001")), str(tmp_path / "stored"))
    df = logs.stored_rows_for_host(spark, str(tmp_path / "stored"), logs.BUSIEST_HOST)
    assert "EqualTo(host,crawl7.indexbot.example)" in plan(df)
