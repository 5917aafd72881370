"""Every job with reference SQL equals that SQL run by DuckDB over the same tables.

Run on the small tables with nulls, repeats and repeated keys, and on the smallest scale.
"""

import pytest

from rivulet.plans import  logs, text
from rivulet.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

ID_CASES = [logs.load_logs_job, streams.stream_load_logs]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job", ID_CASES, ids=[j.__name__ for j in ID_CASES])
def test_loaded_rows_equal_parsed_rows_with_fresh_ids(spark, folder, job):
    tables = data_dir(folder)
    stored = job(spark, tables)
    assert_same_rows(stored.drop("id"), tables, logs.PARSED_LOG_ROWS_SQL)
    ids = stored.agg({"id": "count"}).collect()[0][0]
    assert ids == stored.count() == stored.select("id").distinct().count()
