"""Fixed schemas of every input table and stored table, as Spark DDL strings.

Every reader passes one of these, so a file never decides its own column types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ACCESS_LINES = "line STRING"
LINK_LINES = "line STRING"
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
COMMENTS = ("id STRING, subreddit STRING, author STRING, score BIGINT, "
            "created_utc BIGINT, body STRING")
PAGECOUNTS = "hour STRING, language STRING, title STRING, views BIGINT, bytes BIGINT"
OBSERVATIONS = ("station STRING, date STRING, observation STRING, value INT, "
                "mflag STRING, qflag STRING, sflag STRING, obstime STRING")
TMAX_DAILY = ("station STRING, date DATE, latitude FLOAT, longitude FLOAT, "
              "elevation FLOAT, tmax FLOAT")
CUSTOMERS = ("custid STRING, custname STRING, street STRING, city STRING, "
             "province STRING, postalcode STRING")
PAYMENTMETHODS = "pmid STRING, custid STRING, number STRING, expdate STRING, mtype STRING"
AMENITIES = ("amenid STRING, lat DOUBLE, lon DOUBLE, ts TIMESTAMP_NTZ, amenity STRING, "
             "amname STRING, tags STRING")
PURCHASES = ("purchid STRING, custid STRING, pmid STRING, amenid STRING, pdate DATE, "
             "amount DECIMAL(7,2)")
METRO_PREFIXES = "city STRING, pcprefix STRING"
COLOURS = "R INT, G INT, B INT, word STRING, confidence STRING"
EVENTS = ("event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
          "value DOUBLE, props STRING")

# Parsed access-log rows, and the stored log table keyed by (host, id).
PARSED_LOG = "host STRING, datetime TIMESTAMP_NTZ, path STRING, bytes BIGINT"
STORED_LOG = PARSED_LOG + ", id STRING"
LOG_UPDATES = STORED_LOG + ", written TIMESTAMP_NTZ"

# Text messages of a broker, each with the topic it was sent to.
POINT_MESSAGES = "topic STRING, value STRING"

# Page views as space-delimited text: the hour lives in the file name.
PAGEVIEW_FILE_FIELDS = "language STRING, title STRING, views BIGINT, bytes BIGINT"

TABLES = {
    "access_lines": ACCESS_LINES,
    "link_lines": LINK_LINES,
    "documents": DOCUMENTS,
    "comments": COMMENTS,
    "pagecounts": PAGECOUNTS,
    "observations": OBSERVATIONS,
    "tmax_daily": TMAX_DAILY,
    "customers": CUSTOMERS,
    "paymentmethods": PAYMENTMETHODS,
    "amenities": AMENITIES,
    "purchases": PURCHASES,
    "metro_prefixes": METRO_PREFIXES,
    "colours": COLOURS,
    "events": EVENTS,
    "stored_logs": STORED_LOG,
    "log_updates": LOG_UPDATES,
    "point_messages": POINT_MESSAGES,
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
