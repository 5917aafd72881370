"""The command-line runner and the gzip text reader."""

import gzip

from rivulet import cli
from rivulet.plans import logs
from rivulet.sources.files import read_text
from tests.conftest import data_dir


def test_cli_runs_a_job_into_an_output_folder(spark, tmp_path, capsys):
    cli.main(["group_average", data_dir("sf0.001"), str(tmp_path / "out")])
    assert "group_average:" in capsys.readouterr().out
    assert any((tmp_path / "out" / "json").iterdir()) and any((tmp_path / "out" / "csv").iterdir())


def test_gzip_log_files_parse_like_plain_lines(spark, tmp_path):
    # Made-up log lines for the test.
    lines = ['h1 - - [01/Jul/2024:00:00:01 -0400] "GET /a HTTP/1.0" 200 10',
             'h2 - - [01/Jul/2024:00:00:02 -0400] "GET /b HTTP/1.1" 304 -',
             'h1 - - [01/Jul/2024:00:00:03 -0400] "POST /c HTTP/1.1" 200 30']
    folder = tmp_path / "logs" / "day1"
    folder.mkdir(parents=True)
    with gzip.open(folder / "access.log.gz", "wt") as f:
        f.write("\n".join(lines) + "\n")
    df = read_text(spark, str(tmp_path / "logs"), recursive=True, partitions=2)
    got = sorted(tuple(r) for r in logs.parse_access_log(df, "value").select("host", "bytes").collect())
    assert got == [("h1", 10), ("h1", 30)]


def test_word_count_over_gzip_text_files(spark, tmp_path):
    from rivulet.plans import text
    (tmp_path / "in").mkdir()
    with gzip.open(tmp_path / "in" / "a.txt.gz", "wt", encoding="utf-8") as f:
        f.write("It's a_b, A!\n\nÉté été\n")
    (tmp_path / "in" / "b.txt").write_text("b B\n", encoding="utf-8")
    got = [tuple(r) for r in text.word_count_text_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), 3).collect()]
    assert got == [("a", 2), ("b", 3), ("it", 1), ("s", 1), ("été", 2)]


def test_cluster_settings_grow_with_the_input():
    from rivulet.session import cluster_conf
    small, mid, huge = cluster_conf(1 << 30), cluster_conf(1 << 40), cluster_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert mid["spark.sql.shuffle.partitions"] == str((1 << 40) // (256 << 20))
    assert huge["spark.sql.shuffle.partitions"] == "100000"  # the most buckets a table may have
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
