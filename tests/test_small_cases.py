"""Hand-worked cases for each rule that is easy to get wrong."""

import datetime

import pytest

from rivulet import schemas
from rivulet.operators.merge import upsert_by_key
from rivulet.plans import comments, logs, pageviews, text, warehouse, weather


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_word_count_splits_on_punctuation_and_folds_case(spark):
    df = spark.createDataFrame([("It's a_b, A!",), ("",), (None,), ("Café—naïve x x",)], "text string")
    assert rows(text.word_count(df)) == [("a", 2), ("b", 1), ("café—naïve", 1), ("it", 1), ("s", 1), ("x", 2)]


def test_split_by_score_zero_is_negative_and_e_is_lower_case(spark):
    df = spark.createDataFrame([("tea", 1, "u1"), ("tea", 0, "u2"), ("Elm", 5, "u3"), ("tea", None, "u4")],
                               "subreddit string, score bigint, author string")
    assert rows(comments.split_by_score(df), "score") == [("tea", 0, "u2", "negative"), ("tea", 1, "u1", "positive")]


@pytest.mark.parametrize("fn", [comments.relative_score, comments.relative_score_broadcast])
def test_relative_score_drops_groups_without_positive_mean(spark, fn):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", -1, "z"), ("b", 1, "w"), ("c", -2, "v")],
                               "subreddit string, score bigint, author string")
    got = [tuple(r) for r in fn(df).collect()]
    assert got == [(1.5, "y"), (0.5, "x")]


def _views(spark):
    return spark.createDataFrame(
        [("20240801-010000", "en", "A", 9, 1), ("20240801-010000", "en", "B", 9, 1),
         ("20240801-010000", "en", "Main_Page", 99, 1), ("20240801-010000", "en", "Special:X", 99, 1),
         ("20240801-010000", "de", "C", 99, 1), ("20240801-010000", "en", "D", None, 1),
         ("20240801-010000", "en.m", "E", 98, 1)], schemas.PAGECOUNTS)


def test_page_view_ties(spark):
    pc = _views(spark)
    assert rows(pageviews.hourly_max_views(pc)) == [("20240801-010000", 9)]
    assert rows(pageviews.hourly_top_page(pc)) == [("20240801-010000", 9, "B")]
    assert rows(pageviews.hourly_top_pages(pc)) == [("20240801-01", "A", 9), ("20240801-01", "B", 9)]
    assert rows(pageviews.hourly_top_pages(pc, broadcast_maxima=True)) == [("20240801-01", "A", 9), ("20240801-01", "B", 9)]


def test_hourly_files_keep_quotes_and_nulls(spark, tmp_path):
    pc = spark.createDataFrame([("20240801-010000", "en", '"Quoted"_title', None, 5),
                                ("20240801-020000", "en", 'Ünïcode_"x"', 3, None)], schemas.PAGECOUNTS)
    pageviews.write_hourly_files(pc, str(tmp_path / "files"))
    names = sorted(p.name for p in (tmp_path / "files").iterdir() if not p.name.startswith(("_", ".")))
    assert names == ["pagecounts-20240801-010000.gz", "pagecounts-20240801-020000.gz"]
    back = pageviews.read_hourly_files(spark, str(tmp_path / "files"))
    assert rows(back, "hour") == [("20240801-01", "en", '"Quoted"_title', None, 5),
                                  ("20240801-02", "en", 'Ünïcode_"x"', 3, None)]


def test_weather_etl_keeps_only_unflagged_prefix_tmax(spark):
    obs = spark.createDataFrame([("CA1", "20240101", "TMAX", 125, None, None, "C", None),
                                 ("CA1", "20240101", "TMAX", 130, None, "X", "C", None),
                                 ("US1", "20240101", "TMAX", 125, None, None, "C", None),
                                 ("CA1", "20240101", "TMIN", 5, None, None, "C", None),
                                 ("CA1", "20240102", "TMAX", 1, None, "", "C", None)], schemas.OBSERVATIONS)
    assert rows(weather.weather_etl(obs)) == [("CA1", "20240101", 12.5)]


def test_widest_range_keeps_ties_and_needs_both_measures(spark):
    data = [("S1", "d", "TMAX", 200), ("S1", "d", "TMIN", 50), ("S2", "d", "TMAX", 100),
            ("S2", "d", "TMIN", -50), ("S3", "d", "TMAX", 900), ("S1", "d", "TMAX", 150)]
    obs = spark.createDataFrame([(s, d, o, v, None, None, None, None) for s, d, o, v in data], schemas.OBSERVATIONS)
    assert rows(weather.widest_temp_range(obs)) == [("d", "S1", 15.0), ("d", "S2", 15.0)]
    assert rows(weather.widest_temp_range_sql(obs, "obs_case")) == [("d", "S1", 15.0), ("d", "S2", 15.0)]


def test_parse_access_log_rejects_bad_layouts(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([
        ('h1 - - [01/Jan/2024:00:00:07 -0400] "GET /a HTTP/1.0" 200 512',),
        ('h2 - - [01/Jan/2024:00:00:07 -0400] "GET /a HTTP/1.0" 304 -',),
        ('h3 - - [01/Jan/2024:00:00:07 -0400] "GET /a" 200 5',),
        ('h4 - - [01/Jan/2024:00:00:07 -0400] "get /a HTTP/1.0" 200 5',),
        ('h5 - - [30/Feb/2024:00:00:07 +0000] "POST /b?q=1 HTTP/1.1" 200 7',),
        ('h6 - - [01/Jan/2024:00:00:07 -0400] "GET /a HTTP/1.0" 200 5 extra',),
        ('',)], "line string")
    assert rows(logs.parse_access_log(lines), "host") == [
        ("h1", datetime.datetime(2024, 1, 1, 0, 0, 7), "/a", 512), ("h5", None, "/b?q=1", 7)]


def test_correlation_is_one_then_null_for_constant_counts(spark):
    per_host = [("a", 10), ("b", 10), ("b", 10), ("c", 10), ("c", 10), ("c", 10)]
    df = spark.createDataFrame(per_host, "host string, bytes bigint")
    assert rows(logs.log_correlation(df)) == [(3, pytest.approx(1.0), pytest.approx(1.0))]
    flat = spark.createDataFrame([("a", 1), ("b", 2)], "host string, bytes bigint")
    assert rows(logs.log_correlation(flat)) == [(2, None, None)]


def test_upsert_replaces_existing_keys(spark):
    base = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    new = spark.createDataFrame([(1, "new")], "k int, v string")
    assert rows(upsert_by_key(base, new, ["k"]), "k") == [(1, "new"), (2, "keep")]


def _customers(spark, codes):
    return spark.createDataFrame([(f"C{i}", "n", "s", "c", prov, pc) for i, (prov, pc) in enumerate(codes)],
                                 schemas.CUSTOMERS)


def test_metro_flags_with_repeated_prefix_and_null_code(spark):
    cust = _customers(spark, [("BC", "V5K1A1"), ("BC", None), ("BC", "v5k1a1"), ("BC", "V5")])
    pre = spark.createDataFrame([("x", "V5K"), ("y", "V5K")], schemas.METRO_PREFIXES)
    assert rows(warehouse.flag_metro_customers(cust, pre), "custid") == [("C0", 1), ("C1", 0), ("C2", 0), ("C3", 0)]


def test_mean_and_median_round_half_up(spark):
    from decimal import Decimal
    cust = _customers(spark, [("ON", "K1A1A1")])
    pre = spark.createDataFrame([("x", "V5K")], schemas.METRO_PREFIXES)
    buys = spark.createDataFrame([(f"T{i}", "C0", "P0", "N0", datetime.date(2024, 8, 1), Decimal(a))
                                  for i, a in enumerate(["1.01", "1.02"])], schemas.PURCHASES)
    assert rows(warehouse.spend_by_residency(buys, cust, pre)) == [(0, 0, 2, Decimal("1.02"), Decimal("1.02"))]


def test_cuisine_match_is_case_insensitive_and_restaurant_only(spark):
    am = spark.createDataFrame([
        ("N1", 0.0, 0.0, None, "restaurant", "a", '{"cuisine": "japanese;Sushi"}'),
        ("N2", 0.0, 0.0, None, "restaurant", "b", '{"takeaway": "yes"}'),
        ("N3", 0.0, 0.0, None, "cafe", "c", '{"cuisine": "sushi"}'),
        ("N4", 0.0, 0.0, None, "restaurant", "d", '{"cuisine": "sushi'),
        ("N5", 0.0, 0.0, None, "restaurant", "e", None)], schemas.AMENITIES)
    assert rows(warehouse.cuisine_restaurants(am)) == [("N1", "a", "japanese;Sushi")]
    assert [r.amenid for r in warehouse.read_amenities(am).orderBy("amenid").collect()] == ["N1", "N2", "N3", "N5"]


def test_amenity_json_files_drop_malformed_and_accept_either_time_key(spark, tmp_path):
    # Made-up amenity records for the test; the third line is deliberately cut short.
    (tmp_path / "a.json").write_text(
        '{"amenid": "N1", "amenity": "cafe", "ts": "2020-01-02 03:04:05", "tags": {"cuisine": "x"}}\n'
        '{"amenid": "N2", "amenity": "cafe", "timestamp": "2021-01-02 03:04:05", "tags": {}}\n'
        '{"amenid": "N3", "amenity": "cafe", "tags": {"cui\n')
    df = warehouse.read_amenities_json(spark, str(tmp_path / "a.json"))
    got = rows(df.select("amenid", "ts", "tags"), "amenid")
    assert got == [("N1", datetime.datetime(2020, 1, 2, 3, 4, 5), {"cuisine": "x"}),
                   ("N2", datetime.datetime(2021, 1, 2, 3, 4, 5), {})]
    fixed = warehouse.read_amenities_json(spark, str(tmp_path / "a.json"), ["cuisine", "website"])
    assert [r.tags.cuisine for r in fixed.orderBy("amenid").collect()] == ["x", None]


def test_bulk_load_csv_into_typed_table(spark, tmp_path):
    (tmp_path / "p.csv").write_text("T1,C1,P1,N1,2024-08-01,12.50\nT2,C1,P1,,2024-08-02,\n")
    db = warehouse.warehouse_database(spark, "bulk_load_case", str(tmp_path / "db"))
    table = warehouse.load_table_from_files(spark, db, "purchases", str(tmp_path / "p.csv"),
                                            schemas.PURCHASES)
    from decimal import Decimal
    assert rows(spark.table(table), "purchid") == [
        ("T1", "C1", "P1", "N1", datetime.date(2024, 8, 1), Decimal("12.50")),
        ("T2", "C1", "P1", None, datetime.date(2024, 8, 2), None)]


def test_validation_splits_every_row_once(spark, tmp_path):
    from rivulet.sources.tables import read_table
    from tests.conftest import data_dir
    tables = data_dir("odd")
    bad = comments.validate_comments_job(spark, tables, str(tmp_path / "v"))
    good = comments.read_clean_comments(spark, str(tmp_path / "v"))
    raw = read_table(spark, tables, "comments")
    assert good.count() + bad.count() == raw.count()
    assert good.where("subreddit IS NULL OR score IS NULL").count() == 0
    assert sorted(map(tuple, good.collect()), key=str) == sorted(
        map(tuple, raw.where("subreddit IS NOT NULL AND score IS NOT NULL").collect()), key=str)


def test_middle_values_match_a_sort_with_weights(spark):
    import random
    from rivulet.operators.quantiles import middle_values
    rng = random.Random(3)
    data = [(g, rng.randint(-5, 40), rng.randint(1, 4)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    data += [("d", None, 2), ("e", 7, 1)]
    df = spark.createDataFrame(data, "g string, v int, w bigint").repartition(5)
    got = {r.g: (r.lo, r.hi) for r in middle_values(df, ["g"], "v", "w").collect()}
    for g in {d[0] for d in data}:
        vals = sorted(v for gg, v, w in data if gg == g and v is not None for _ in range(w))
        if not vals:
            assert g not in got
            continue
        n = len(vals)
        assert got[g] == (vals[(n + 1) // 2 - 1], vals[n // 2]), g
