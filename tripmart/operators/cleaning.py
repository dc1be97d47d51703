"""Cleaning landed trips: rows unfit for analysis are set aside, each with its reason.

Of equal rows one is kept.  They are counted, not gathered: each task merges the copies
it has before anything is shuffled, and the surplus copies are written out from the
count, in parts, so that no task handles all copies of a row repeated very often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.conform import unify_trips
from tripmart.sources.feeds import FEEDS, LANDED_TABLES
from tripmart.sources.tables import table_path

#: Copies of one row that a single row of the plan stands for.
COPIES_AT_ONCE = 10_000


def unfit_reason(service: str) -> Column:
    """Why a landed row is unfit by itself: 'missing' or 'impossible', else null."""
    feed = FEEDS[service]
    needed = [feed.pickup_column, feed.dropoff_column, "PULocationID", "DOLocationID", "total_amount"]
    missing = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in needed))
    return F.when(missing, "missing").when(
        F.col(feed.dropoff_column) < F.col(feed.pickup_column), "impossible")


def surplus_copies(counted: DataFrame, copies: str = "copies") -> DataFrame:
    """All copies beyond the first of rows that were counted in ``copies``."""
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 2) / COPIES_AT_ONCE))
    spread = counted.where(F.col(copies) > 1).withColumn("_part", F.explode(parts)).repartition(
        F.xxhash64(*counted.columns, "_part"))
    here = F.least(F.lit(COPIES_AT_ONCE), F.col(copies) - 1 - F.col("_part") * COPIES_AT_ONCE)
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), here.cast("int")))).drop(
        copies, "_part", "_copy")


def clean_trips(spark: SparkSession, feeds: dict[str, DataFrame], out: str) -> DataFrame:
    """The unified trips fit for analysis.

    Rows are set aside, for the first reason that applies, as 'missing' (no pickup or
    drop-off time, location or total), 'impossible' (ends before it begins) or 'repeated'
    (equal in all columns of its landed table to a row that stays).  ``<out>/quarantine``
    takes them with their reason, ``<out>/clean`` the rows that stay, both as the landed
    tables' columns.  Together they are the input.  Each folder must be new.
    """
    kept = {}
    for service, rows in feeds.items():
        table = LANDED_TABLES[service]
        judged = rows.withColumn("reason", unfit_reason(service))
        clean = table_path(f"{out}/clean", table)
        (judged.where("reason IS NULL").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
         .write.parquet(clean))
        counted = spark.read.parquet(clean)
        repeated = surplus_copies(counted).withColumn("reason", F.lit("repeated"))
        (judged.where("reason IS NOT NULL").unionByName(repeated)
         .write.parquet(table_path(f"{out}/quarantine", table)))
        kept[service] = counted.drop("copies")
    return unify_trips(kept)


def _clean_sql(table: str, prefix: str, service: str) -> str:
    return f"""
SELECT VendorID, {prefix}_pickup_datetime AS pickup_datetime,
  {prefix}_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
  DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge,
  '{service}' AS service_type
FROM (SELECT DISTINCT * FROM {table}
      WHERE {prefix}_dropoff_datetime >= {prefix}_pickup_datetime AND PULocationID IS NOT NULL
        AND DOLocationID IS NOT NULL AND total_amount IS NOT NULL) t
"""


# DuckDB: the trips that stay.
CLEAN_TRIPS_SQL = (_clean_sql("green_trips", "lpep", "green") + "UNION ALL"
                   + _clean_sql("yellow_trips", "tpep", "yellow"))
