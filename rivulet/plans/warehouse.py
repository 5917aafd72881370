"""The purchases warehouse: typed tables, key checks and spending reports.

Money is DECIMAL(7,2). Means are exact sums of cents over counts, rounded half up to
two decimals; see :mod:`rivulet.functions.money`. Large fact tables are reduced by a
partial aggregate on their join key before any join, so a busy card, buyer or
restaurant is summed inside each task instead of skewing a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.money import cents, rounded_half, rounded_mean
from rivulet.functions.tags import ascii_lower, parse_tags, tag
from rivulet.operators.broadcast import broadcast_if_small
from rivulet.operators.quantiles import middle_values
from rivulet.operators.salting import salted_join
from rivulet.session import checkpoint_root, scratch_path
from rivulet.sources.files import files_state, write_parallelism
from rivulet.sources.tables import read_table, table_path

WAREHOUSE_TABLES = ["amenities", "customers", "paymentmethods", "purchases", "metro_prefixes"]
TAG_FIELDS = ["cuisine", "opening_hours", "takeaway", "website", "wheelchair", "description"]
METRO_VIEW = "metro_customers"
WAREHOUSE_DATABASE = "rivulet_warehouse"
EXTERNAL_DATABASE = "rivulet_external"

# Rounded mean of DECIMAL(7,2) amounts in DuckDB, exact: integer cents, half up.
_MEAN2 = ("CASE WHEN count({a}) > 0 THEN CAST(CAST(sign(sum(CAST({a} * 100 AS HUGEINT))) * "
          "((2 * abs(sum(CAST({a} * 100 AS HUGEINT))) + count({a})) // (2 * count({a}))) "
          "AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) END")

_FLAGS_SQL = """
SELECT c.custid, CASE WHEN p.pcprefix IS NOT NULL THEN 1 ELSE 0 END AS in_vancouver
FROM customers c
LEFT JOIN (SELECT DISTINCT pcprefix FROM metro_prefixes) p ON substr(c.postalcode, 1, 3) = p.pcprefix
"""

# Reference SQL (DuckDB) over the raw tables.
METRO_FLAGS_SQL = _FLAGS_SQL

MEAN_SPEND_PER_PAYMENT_TYPE_SQL = f"""
SELECT m.mtype, {_MEAN2.format(a='p.amount')} AS avg
FROM purchases p JOIN paymentmethods m ON p.pmid = m.pmid JOIN customers c ON m.custid = c.custid
WHERE c.province = 'ON' GROUP BY m.mtype
"""

_SEGMENTS = f"""
WITH f AS ({_FLAGS_SQL}),
seg AS (SELECT c.custid, f.in_vancouver AS from_van,
               CASE WHEN c.province = 'BC' AND f.in_vancouver = 0 THEN 1 ELSE 0 END AS from_bc_non_van
        FROM customers c JOIN f ON c.custid = f.custid)
"""

SPEND_BY_RESIDENCY_SQL = _SEGMENTS + f"""
SELECT s.from_van, s.from_bc_non_van, count(p.amount) AS n,
       {_MEAN2.format(a='p.amount')} AS average,
       CASE WHEN count(p.amount) > 0 THEN CAST(CAST(sign(CAST(2 * quantile_cont(CAST(p.amount * 100 AS BIGINT), 0.5) AS BIGINT))
         * ((abs(CAST(2 * quantile_cont(CAST(p.amount * 100 AS BIGINT), 0.5) AS BIGINT)) + 1) // 2) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) END AS median
FROM purchases p JOIN seg s ON p.custid = s.custid
GROUP BY s.from_van, s.from_bc_non_van
"""

_QUALIFYING = """
SELECT amenid FROM amenities
WHERE amenity = 'restaurant' AND json_valid(tags) AND json_type(tags) = 'OBJECT'
  AND contains(lower(json_extract_string(tags, '$.cuisine')), '{word}')
"""

SUSHI_RESTAURANTS_SQL = """
SELECT amenid, amname, json_extract_string(tags, '$.cuisine') AS cuisine FROM amenities
WHERE amenity = 'restaurant' AND json_valid(tags) AND json_type(tags) = 'OBJECT'
  AND contains(lower(json_extract_string(tags, '$.cuisine')), 'sushi')
"""

SPEND_AT_SUSHI_BY_METRO_FLAG_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT {_MEAN2.format(a='p.amount')} AS avg, f.in_vancouver
FROM purchases p JOIN ({_QUALIFYING.format(word='sushi')}) q ON p.amenid = q.amenid
JOIN f ON p.custid = f.custid
GROUP BY f.in_vancouver ORDER BY f.in_vancouver
"""

EARLY_AUGUST_DAILY_MEAN_SQL = f"""
SELECT pdate, {_MEAN2.format(a='amount')} AS avg FROM purchases
WHERE month(pdate) = 8 AND day(pdate) BETWEEN 1 AND 5
GROUP BY pdate ORDER BY pdate
"""

PURCHASE_ROWS_SQL = "SELECT purchid, custid, pmid, amenid, amount, pdate FROM purchases"

KEY_VIOLATION_COUNTS_SQL = """
SELECT 'pk_amenities' AS "constraint", count(*) - count(DISTINCT amenid) AS violations FROM amenities
UNION ALL SELECT 'pk_customers', count(*) - count(DISTINCT custid) FROM customers
UNION ALL SELECT 'pk_paymentmethods', count(*) - count(DISTINCT pmid) FROM paymentmethods
UNION ALL SELECT 'pk_purchases', count(*) - count(DISTINCT purchid) FROM purchases
UNION ALL SELECT 'fk_paymentmethods_custid', count(*) FROM paymentmethods
  WHERE custid IS NOT NULL AND custid NOT IN (SELECT custid FROM customers WHERE custid IS NOT NULL)
UNION ALL SELECT 'fk_purchases_custid', count(*) FROM purchases
  WHERE custid IS NOT NULL AND custid NOT IN (SELECT custid FROM customers WHERE custid IS NOT NULL)
UNION ALL SELECT 'fk_purchases_pmid', count(*) FROM purchases
  WHERE pmid IS NOT NULL AND pmid NOT IN (SELECT pmid FROM paymentmethods WHERE pmid IS NOT NULL)
UNION ALL SELECT 'fk_purchases_amenid', count(*) FROM purchases
  WHERE amenid IS NOT NULL AND amenid NOT IN (SELECT amenid FROM amenities WHERE amenid IS NOT NULL)
UNION ALL SELECT 'nn_amenities_amenity', count(*) FROM amenities WHERE amenity IS NULL
"""

AMENITIES_WITH_TAG_MAP_SQL = """
SELECT amenid, lat, lon, ts, amenity, amname,
       CAST(json_transform(tags, '"MAP(VARCHAR, VARCHAR)"') AS MAP(VARCHAR, VARCHAR)) AS tags
FROM amenities WHERE tags IS NULL OR (json_valid(tags) AND json_type(tags) = 'OBJECT')
"""

AMENITIES_WITH_TAG_FIELDS_SQL = "SELECT amenid, amenity, " + ", ".join(
    f"json_extract_string(tags, '$.\"{f}\"') AS {f}" for f in TAG_FIELDS) + """
FROM amenities WHERE tags IS NULL OR (json_valid(tags) AND json_type(tags) = 'OBJECT')
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in WAREHOUSE_TABLES)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


# ---------------------------------------------------------------- tables

def warehouse_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create (if needed) the database that holds the managed tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def load_table(spark: SparkSession, database: str, name: str, raw: DataFrame, ddl: str) -> str:
    """Drop, create with the declared types, and bulk-load one managed table."""
    table = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet")
    raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.struct(ddl).fields]) \
       .write.insertInto(table)
    return table


def load_table_from_files(spark: SparkSession, database: str, name: str, path: str, ddl: str,
                          fmt: str = "csv") -> str:
    """Bulk-load raw files into a managed table: headerless CSV by position, JSON by name."""
    reader = spark.read.schema(ddl)
    raw = reader.option("header", "false").csv(path) if fmt == "csv" else reader.json(path)
    return load_table(spark, database, name, raw, ddl)


def load_warehouse_tables(spark: SparkSession, tables: str, database: str) -> DataFrame:
    """Load the five raw tables as they are; (table_name, rows) read from the loaded tables."""
    counts = []
    for name in WAREHOUSE_TABLES:
        table = load_table(spark, database, name, read(spark, tables, name), schemas.TABLES[name])
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Declared constraints of the warehouse tables: (constraint, table, column[, target table, target column]).
PRIMARY_KEYS = [("pk_amenities", "amenities", "amenid"), ("pk_customers", "customers", "custid"),
                ("pk_paymentmethods", "paymentmethods", "pmid"), ("pk_purchases", "purchases", "purchid")]
FOREIGN_KEYS = [("fk_paymentmethods_custid", "paymentmethods", "custid", "customers", "custid"),
                ("fk_purchases_custid", "purchases", "custid", "customers", "custid"),
                ("fk_purchases_pmid", "purchases", "pmid", "paymentmethods", "pmid"),
                ("fk_purchases_amenid", "purchases", "amenid", "amenities", "amenid")]
NOT_NULL = [("nn_amenities_amenity", "amenities", "amenity")]


def constraint_violations(tables: dict[str, DataFrame], primary_keys=PRIMARY_KEYS,
                          foreign_keys=FOREIGN_KEYS, not_null=NOT_NULL) -> DataFrame:
    """(constraint, violations) for every declared constraint, zeros included.

    A primary key is breached once per NULL key and k - 1 times by a key on k rows; a
    foreign key once per non-NULL value with no target row; a not-null rule once per
    NULL. Counting is done by partial aggregates before any join, so a key held by a
    large share of the rows is counted inside each task.
    """
    def pk(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("violations")) \
                 .select(F.lit(name).alias("constraint"), "violations")

    def fk(name: str, child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
        values = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("k"))
        targets = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        missing = values.join(targets, col, "left_anti")
        return missing.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("violations")) \
                      .select(F.lit(name).alias("constraint"), "violations")

    def nn(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.count(F.when(F.col(col).isNull(), 1)).alias("violations")) \
                 .select(F.lit(name).alias("constraint"), "violations")

    parts = ([pk(n, tables[t], c) for n, t, c in primary_keys]
             + [fk(n, tables[t], c, tables[pt], pc) for n, t, c, pt, pc in foreign_keys]
             + [nn(n, tables[t], c) for n, t, c in not_null])
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("constraint", F.col("violations").cast("bigint"))


def key_violations(amenities: DataFrame, customers: DataFrame, paymentmethods: DataFrame,
                   purchases: DataFrame) -> DataFrame:
    """Breaches of the warehouse's declared keys and not-null rule."""
    return constraint_violations({"amenities": amenities, "customers": customers,
                                  "paymentmethods": paymentmethods, "purchases": purchases})


# ---------------------------------------------------------------- reports

def flag_metro_customers(customers: DataFrame, prefixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(custid, in_vancouver): 1 when the postal code's first three characters are listed.

    Customer columns in ``carry`` are kept as well.
    """
    listed, small = broadcast_if_small(prefixes.select(F.col("pcprefix").alias("__prefix"),
                                                       F.col("pcprefix")).distinct())
    keyed = customers.select("custid", *carry, F.substring("postalcode", 1, 3).alias("__prefix"))
    joined = (keyed.join(listed, "__prefix", "left") if small
              else salted_join(keyed, listed, ["__prefix"], how="left"))
    return joined.select("custid", *carry, F.when(F.col("pcprefix").isNotNull(), 1).otherwise(0)
                         .cast("int").alias("in_vancouver"))


def _mean_by(df: DataFrame, keys: list[str], total: str = "total", n: str = "n") -> DataFrame:
    agg = df.groupBy(*keys).agg(F.sum(total).alias("__t"), F.sum(n).alias("__n"))
    return agg.select(*keys, rounded_mean(F.col("__t"), F.col("__n")).alias("avg"))


def _per_key_totals(purchases: DataFrame, keys: list[str]) -> DataFrame:
    c = cents(F.col("amount"))
    return purchases.groupBy(*keys).agg(F.sum(c).alias("total"), F.count(c).alias("n"))


def spend_by_payment_type(purchases: DataFrame, methods: DataFrame, customers: DataFrame,
                          province: str = "ON") -> DataFrame:
    """(mtype, avg): mean purchase per card type, for cards whose owner lives in ``province``."""
    owners = customers.where(F.col("province") == province).select("custid")
    cards = methods.join(owners, "custid", "left_semi").select("pmid", "mtype")
    per_card = _per_key_totals(purchases, ["pmid"])
    return _mean_by(per_card.join(cards, "pmid"), ["mtype"]).select("mtype", "avg")


def _segments(customers: DataFrame, prefixes: DataFrame, province: str) -> DataFrame:
    joined = flag_metro_customers(customers, prefixes, ["province"])
    bc = F.when((F.col("province") == province) & (F.col("in_vancouver") == 0), 1).otherwise(0)
    return joined.select("custid", F.col("in_vancouver").alias("from_van"),
                         bc.cast("int").alias("from_bc_non_van"))


def spend_by_residency(purchases: DataFrame, customers: DataFrame, prefixes: DataFrame,
                       province: str = "BC") -> DataFrame:
    """Count, rounded mean and exact median of purchases per residency segment.

    Purchases are first folded to a histogram of (buyer, cents) with counts, so the join
    runs on distinct amounts per buyer. The exact median comes from
    :func:`rivulet.operators.quantiles.middle_values`, which never gathers a segment
    into one task.
    """
    c = cents(F.col("amount"))
    hist = purchases.groupBy("custid", c.alias("c")).agg(F.count(F.lit(1)).alias("k"))
    keys = ["from_van", "from_bc_non_van"]
    rows = hist.join(_segments(customers, prefixes, province), "custid") \
               .groupBy(*keys, "c").agg(F.sum("k").alias("k"))
    kept = F.when(F.col("c").isNotNull(), F.col("k"))
    agg = rows.groupBy(*keys).agg(F.coalesce(F.sum(kept), F.lit(0)).alias("n"),
                                  F.sum(F.col("c") * F.col("k")).alias("total"))
    mids = middle_values(rows, keys, "c", "k")
    joined = agg.join(mids, keys, "left")
    return joined.select(*keys, F.col("n").cast("bigint").alias("n"),
                         rounded_mean(F.col("total"), F.col("n")).alias("average"),
                         F.when(F.col("n") > 0, rounded_half(F.col("lo") + F.col("hi")))
                          .alias("median"))


def approx_spend_by_residency(purchases: DataFrame, customers: DataFrame, prefixes: DataFrame,
                              province: str = "BC", accuracy: int = 10_000) -> DataFrame:
    """As :func:`spend_by_residency`, with a bounded-memory approximate median.

    ``percentile_approx`` keeps a fixed-size summary per group and returns one of the
    amounts, within ``n / accuracy`` positions of the middle one. Where the buyers are too
    many to broadcast, each one's purchases are split over several tasks.
    """
    c = cents(F.col("amount"))
    buyers, small = broadcast_if_small(_segments(customers, prefixes, province))
    spent = purchases.select("custid", c.alias("c"))
    rows = spent.join(buyers, "custid") if small else salted_join(spent, buyers, ["custid"])
    keys = ["from_van", "from_bc_non_van"]
    agg = rows.groupBy(*keys).agg(F.count("c").alias("n"), F.sum("c").alias("total"),
                                  F.percentile_approx("c", 0.5, accuracy).alias("mid"))
    from rivulet.functions.money import from_cents
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"),
                      rounded_mean(F.col("total"), F.col("n")).alias("average"),
                      from_cents(F.col("mid")).alias("median"))


def cuisine_restaurants(amenities: DataFrame, cuisine: str = "sushi") -> DataFrame:
    """(amenid, amname, cuisine): restaurants whose cuisine tag mentions ``cuisine``, any ASCII case."""
    tagged = amenities.where(F.col("amenity") == "restaurant") \
                      .select("amenid", "amname", tag(parse_tags(F.col("tags")), "cuisine").alias("cuisine"))
    return tagged.where(ascii_lower(F.col("cuisine")).contains(cuisine.lower()))


def spend_by_cuisine(purchases: DataFrame, amenities: DataFrame, customers: DataFrame,
                     prefixes: DataFrame, cuisine: str = "sushi") -> DataFrame:
    """(avg, in_vancouver): mean spend at matching restaurants by the buyer's metro flag."""
    places = cuisine_restaurants(amenities, cuisine).select("amenid")
    totals = _per_key_totals(purchases, ["amenid", "custid"]).join(places, "amenid", "left_semi")
    flagged = totals.join(flag_metro_customers(customers, prefixes), "custid")
    return _mean_by(flagged, ["in_vancouver"]).select("avg", "in_vancouver").orderBy("in_vancouver")


def daily_average_spend(purchases: DataFrame, month: int = 8, days: tuple[int, int] = (1, 5)) -> DataFrame:
    """(pdate, avg) for dates on days ``days`` (inclusive) of ``month`` in any year."""
    kept = purchases.where((F.month("pdate") == month)
                           & F.dayofmonth("pdate").between(days[0], days[1]))
    return _mean_by(_per_key_totals(kept, ["pdate"]), ["pdate"]).orderBy("pdate")


PURCHASE_COLUMNS = ["purchid", "custid", "pmid", "amenid", "amount", "pdate"]


def _dealt_by_date(purchases: DataFrame) -> DataFrame:
    """Purchases in runs of dates, one for each writing task."""
    placed = purchases.select(*PURCHASE_COLUMNS, F.monotonically_increasing_id().alias("__pos"))
    return placed.repartitionByRange(write_parallelism(purchases), "pdate", "purchid", "__pos").drop("__pos")


def replace_purchase_days(purchases: DataFrame, table: str) -> None:
    """Load ``purchases`` into the external ``table`` of :func:`partitioned_purchases`, date by date.

    Each date in the load replaces the stored purchases of that date, and new dates become partitions. The table
    overwrites only the folders that a load writes to, so the files of all other dates stay as they are. An
    empty load changes nothing.
    """
    _dealt_by_date(purchases).write.mode("overwrite").insertInto(table)


def partitioned_purchases(spark: SparkSession, purchases: DataFrame, location: str,
                          table: str) -> DataFrame:
    """Write purchases as CSV in one folder per date and register an external table.

    Rows are range-partitioned on (pdate, purchid, row position): each task writes a
    contiguous run of dates, so folders get few files, and a very busy date, or a large
    group of copies of one purchase, is split across tasks.
    """
    _dealt_by_date(purchases).write.partitionBy("pdate").csv(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"""CREATE TABLE {table} (purchid STRING, custid STRING, pmid STRING,
                  amenid STRING, amount DECIMAL(7,2), pdate DATE)
                  USING csv OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (pdate) LOCATION '{location}'""")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select(*PURCHASE_COLUMNS)


def read_amenities_json(spark: SparkSession, path: str, tag_fields: list[str] | None = None) -> DataFrame:
    """Read amenity JSON lines whose ``tags`` is a nested object, dropping malformed records.

    Tags are an open string map, or a fixed struct of ``tag_fields``. The time may be
    stored under ``ts`` or ``timestamp``; either fills ``ts``.
    """
    tags = "MAP<STRING,STRING>" if tag_fields is None else \
        "STRUCT<" + ", ".join(f"`{f}`: STRING" for f in tag_fields) + ">"
    ddl = (f"amenid STRING, lat DOUBLE, lon DOUBLE, ts TIMESTAMP_NTZ, `timestamp` TIMESTAMP_NTZ, "
           f"amenity STRING, amname STRING, tags {tags}")
    df = spark.read.schema(ddl).option("mode", "DROPMALFORMED").json(path)
    return df.select("amenid", "lat", "lon", F.coalesce("ts", "timestamp").alias("ts"),
                     "amenity", "amname", "tags")


def read_amenities(amenities: DataFrame) -> DataFrame:
    """Amenities with ``tags`` as a string map; records with malformed tags are skipped."""
    parsed = amenities.select("amenid", "lat", "lon", "ts", "amenity", "amname",
                              F.col("tags").alias("__text"), parse_tags(F.col("tags")).alias("tags"))
    return parsed.where(F.col("__text").isNull() | F.col("tags").isNotNull()).drop("__text")


def read_amenities_struct(amenities: DataFrame, fields: list[str] = TAG_FIELDS) -> DataFrame:
    """Amenities with one column per listed tag field; malformed records are skipped."""
    parsed = read_amenities(amenities)
    return parsed.select("amenid", "amenity", *[tag(F.col("tags"), f).alias(f) for f in fields])


# ---------------------------------------------------------------- jobs

def external_purchases_table(spark: SparkSession, tables: str) -> str:
    """The catalog name of the external table over the purchases in ``tables``, as the file is now."""
    database = warehouse_database(spark, EXTERNAL_DATABASE, f"{checkpoint_root(spark)}/{EXTERNAL_DATABASE}")
    return f"{database}.purchases_{files_state(spark, table_path(tables, 'purchases'))}"


def load_warehouse_tables_job(spark: SparkSession, tables: str, output: str | None = None,
                              database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Load the raw tables into ``database``, replacing earlier ones of the same names.

    A database that doesn't exist yet is created below ``output``.
    """
    location = f"{output or scratch_path(spark, 'warehouse')}/db"
    return load_warehouse_tables(spark, tables, warehouse_database(spark, database, location))


def key_violations_job(spark: SparkSession, tables: str) -> DataFrame:
    return key_violations(read(spark, tables, "amenities"), read(spark, tables, "customers"),
                          read(spark, tables, "paymentmethods"), read(spark, tables, "purchases"))


def flag_metro_customers_job(spark: SparkSession, tables: str, view: str = METRO_VIEW) -> DataFrame:
    """Flags, also stored as the temp view ``view`` for later queries."""
    flags = flag_metro_customers(read(spark, tables, "customers"), read(spark, tables, "metro_prefixes"))
    flags.createOrReplaceTempView(view)
    return spark.table(view)


def spend_by_payment_type_job(spark: SparkSession, tables: str) -> DataFrame:
    return spend_by_payment_type(read(spark, tables, "purchases"), read(spark, tables, "paymentmethods"),
                                 read(spark, tables, "customers"))


def spend_by_residency_job(spark: SparkSession, tables: str) -> DataFrame:
    return spend_by_residency(read(spark, tables, "purchases"), read(spark, tables, "customers"),
                              read(spark, tables, "metro_prefixes"))


def approx_spend_by_residency_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_spend_by_residency(read(spark, tables, "purchases"), read(spark, tables, "customers"),
                                     read(spark, tables, "metro_prefixes"))


def cuisine_restaurants_job(spark: SparkSession, tables: str) -> DataFrame:
    return cuisine_restaurants(read(spark, tables, "amenities"))


def spend_by_cuisine_job(spark: SparkSession, tables: str) -> DataFrame:
    return spend_by_cuisine(read(spark, tables, "purchases"), read(spark, tables, "amenities"),
                            read(spark, tables, "customers"), read(spark, tables, "metro_prefixes"))


def daily_average_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_average_spend(read(spark, tables, "purchases"))


def partitioned_purchases_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the dated folders below ``output``; the table over them replaces an earlier one of the same purchases."""
    out = output or scratch_path(spark, "warehouse")
    return partitioned_purchases(spark, read(spark, tables, "purchases"), f"{out}/purchases",
                                 external_purchases_table(spark, tables))


def daily_average_spend_external_job(spark: SparkSession, tables: str,
                                     output: str | None = None) -> DataFrame:
    """Daily means answered from the external table; only August days 1-5 folders are read.

    The table is made first if the catalog has none of these purchases, or if ``output`` asks for new files.
    """
    table = external_purchases_table(spark, tables)
    if output or not spark.catalog.tableExists(table):
        partitioned_purchases_job(spark, tables, output)
    return daily_average_spend(spark.table(table).select(*PURCHASE_COLUMNS))


def read_amenities_job(spark: SparkSession, tables: str) -> DataFrame:
    return read_amenities(read(spark, tables, "amenities"))


def read_amenities_struct_job(spark: SparkSession, tables: str) -> DataFrame:
    return read_amenities_struct(read(spark, tables, "amenities"))
