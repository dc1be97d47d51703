"""Conforming the two feeds into one trip table.

Each feed keeps its own column order; unifying renames its pickup and
drop-off times, keeps the columns both feeds share in one order, tags each row
with its service and stacks the feeds.  Every row is kept, repeats included.
The union is a plain ``Union`` of two projections: no shuffle, and Catalyst
prunes each scan to the columns a later step reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.feeds import FEEDS, SHARED_COLUMNS, Feed


def rename_times(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename a feed's own pickup and drop-off columns to the shared names."""
    return df.withColumnsRenamed(feed.renames)


def common_columns(*frames: DataFrame) -> list[str]:
    """Columns present in every frame, in the first frame's order."""
    first, *rest = frames
    shared = set(first.columns)
    for df in rest:
        shared &= set(df.columns)
    return [c for c in first.columns if c in shared]


def tag_service(df: DataFrame, service: str) -> DataFrame:
    return df.withColumn("service_type", F.lit(service))


def conform_feed(df: DataFrame, feed: Feed, columns: list[str] = SHARED_COLUMNS) -> DataFrame:
    """One feed's rows in the unified columns, tagged with its service."""
    return tag_service(rename_times(df, feed).select(*columns), feed.service)


def unify_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack the landed feeds in the shared columns plus ``service_type``.

    ``feeds`` maps a service name ('green', 'yellow') to its landed table.
    Green comes first, as in the unified table's definition; the order of rows
    carries no meaning.
    """
    order = sorted(feeds, key=lambda s: (s != "green", s))
    parts = [conform_feed(feeds[s], FEEDS[s]) for s in order]
    return reduce(DataFrame.unionByName, parts)


def unify_all_columns(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack the feeds keeping every column either has.

    Columns a feed lacks (``ehail_fee`` and ``trip_type`` on yellow) are null.
    Output: the shared columns, then green's extra fields, ``source_month`` and
    ``service_type``.
    """
    green = FEEDS["green"]
    extras = [(n, t) for n, t in green.columns if n not in SHARED_COLUMNS
              and n not in (green.pickup_column, green.dropoff_column)]
    columns = SHARED_COLUMNS + [n for n, _ in extras] + ["source_month"]
    parts = []
    for service in sorted(feeds, key=lambda s: (s != "green", s)):
        f = FEEDS[service]
        df = rename_times(feeds[service], f)
        for name, data_type in extras:
            if name not in df.columns:
                df = df.withColumn(name, F.lit(None).cast(data_type))
        parts.append(tag_service(df.select(*columns), service))
    return reduce(DataFrame.unionByName, parts)


def tag_feed_rows(feeds: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows of each landed table in its own column names, tagged with the service.

    For audits that work per feed and file month (``source_month``) rather
    than on the unified trips; the pickup and drop-off columns are renamed so
    both feeds stack.
    """
    parts = []
    for service in sorted(feeds, key=lambda s: (s != "green", s)):
        df = rename_times(feeds[service], FEEDS[service])
        parts.append(tag_service(df.select(*columns), service))
    return reduce(DataFrame.unionByName, parts)


def dedupe_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Unified trips after removing exact repeats within each landed table.

    Rows are compared on all their columns (null equals null) inside their own
    table; the distinct is a hash aggregate with map-side combining, so a hot
    row repeated many times is collapsed before the shuffle.
    """
    return unify_trips({s: df.dropDuplicates() for s, df in feeds.items()})

# DuckDB SQL over views named after the landed tables, stating the unified
# trips independently of the DataFrame code; tests compare the two.
def unified_trips_sql(where: str = "") -> str:
    """DuckDB: the unified trips, optionally filtered on each landed table first."""
    cond = f"WHERE {where}" if where else ""
    return f"""
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, 'green' AS service_type
FROM green_trips {cond}
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, 'yellow' AS service_type
FROM yellow_trips {cond}
"""


UNIFIED_TRIPS_SQL = unified_trips_sql()

# DuckDB: both landed tables in their own columns, tagged with the service.
FEED_ROWS_SQL = """
SELECT 'green' AS service_type, source_month, VendorID, lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, RatecodeID,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, payment_type, congestion_surcharge
FROM green_trips
UNION ALL
SELECT 'yellow', source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  PULocationID, DOLocationID, RatecodeID, passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
  congestion_surcharge
FROM yellow_trips
"""

UNIFY_TRIPS_SQL = UNIFIED_TRIPS_SQL

COUNT_BY_SERVICE_SQL = f"""
SELECT service_type, COUNT(*) AS count FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY service_type
"""

UNIFY_ALL_COLUMNS_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, ehail_fee, trip_type, source_month, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), source_month,
  'yellow'
FROM yellow_trips
"""

DEDUPE_TRIPS_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, 'green' AS service_type
FROM (SELECT DISTINCT * FROM green_trips)
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  payment_type, congestion_surcharge, 'yellow' AS service_type
FROM (SELECT DISTINCT * FROM yellow_trips)
"""

SQL_COUNT_BY_SERVICE_SQL = f"""
SELECT service_type, COUNT(*) AS "count(1)" FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY service_type
"""
