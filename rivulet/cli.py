"""Run one job from the command line: ``python -m rivulet.cli JOB INPUT OUTPUT``.

INPUT is a folder of parquet tables (``<name>.parquet``), or for ``word_count_text`` a
folder of text files and for ``load_raw_files`` a folder of raw files; OUTPUT is the folder the job writes
to. Further arguments of a job are given as ``--set name=value``, where the value is JSON or plain text, such as
``--set sources=[4,7]``. The result is also summarised on standard output as a row count.
"""

from __future__ import annotations

import argparse
import json

from rivulet.plans import (checked, colour, comments, forecast, graph, logs, pageviews, raw, reports, text, trends,
                           visits, warehouse, weather)
from rivulet.session import build_session
from rivulet.streaming import regression

JOBS = {
    "word_count": text.word_count_job,
    "word_count_text": text.word_count_text_job,
    "group_average": comments.group_average_job,
    "split_by_score": comments.split_by_score_job,
    "relative_score": comments.relative_score_job,
    "relative_score_broadcast": comments.relative_score_broadcast_job,
    "validate_comments": comments.validate_comments_job,
    "hourly_max_views": pageviews.hourly_max_views_job,
    "hourly_top_page": pageviews.hourly_top_page_job,
    "hourly_top_pages": pageviews.hourly_top_pages_job,
    "hourly_top_pages_broadcast": pageviews.hourly_top_pages_broadcast_job,
    "pageviews_from_files": pageviews.pageviews_from_files_job,
    "weather_etl": weather.weather_etl_job,
    "widest_temp_range": weather.widest_temp_range_job,
    "widest_temp_range_sql": weather.widest_temp_range_sql_job,
    "load_logs": logs.load_logs_job,
    "trending_articles": trends.trending_articles_job,
    "group_keywords": trends.group_keywords_job,
    "load_checked_warehouse": checked.load_checked_warehouse_job,
    "load_raw_files": raw.load_raw_files_job,
    "update_stored_logs": logs.update_stored_logs_job,
    "host_visits": visits.host_visits_job,
    "link_rank": graph.link_rank_job,
    "hop_counts_between": graph.hop_counts_between_job,
    "topic_regression": regression.topic_regression_job,
    "tmax_backtest": forecast.tmax_backtest_job,
    "tune_tmax_model": forecast.tune_tmax_model_job,
    "log_correlation": logs.log_correlation_job,
    "bfs_distances": graph.bfs_distances_job,
    "bfs_round_snapshots": graph.bfs_round_snapshots_job,
    "shortest_path": graph.shortest_path_job,
    "spend_report": reports.spend_report_job,
    "load_warehouse_tables": warehouse.load_warehouse_tables_job,
    "partitioned_purchases": warehouse.partitioned_purchases_job,
    "colour_classifier_rgb": colour.colour_classifier_rgb_job,
    "colour_classifier_lab": colour.colour_classifier_lab_job,
    "train_tmax_model": forecast.train_tmax_model_job,
    "train_tmax_model_no_yesterday": forecast.train_tmax_model_no_yesterday_job,
}


def setting(text: str) -> tuple[str, object]:
    """``name=value`` as an argument of a job."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of input parquet tables (or text files)")
    parser.add_argument("output", help="folder for the job's output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--set", dest="settings", type=setting, action="append", default=[], metavar="NAME=VALUE",
                        help="another argument of the job, e.g. source=5")
    args = parser.parse_args(argv)
    spark = build_session(f"rivulet-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.input, args.output, **dict(args.settings))
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
