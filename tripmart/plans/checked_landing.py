"""Landing only months that were delivered in the declared columns.

A file whose header differs from its feed's columns may hold values in the wrong places.
Its whole month is held back until it is delivered anew.  All other open months land:
lines that fail validation go to a quarantine table with their reasons, the rest to the
landed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.zones import broadcast_if_small
from tripmart.plans import landing
from tripmart.plans.workspace import written
from tripmart.sources.feeds import FEEDS
from tripmart.sources.raw_lines import bind_fields, classify_lines, file_inventory

MONTH = ["service_type", "source_month"]


def land_checked_months(spark: SparkSession, lines: DataFrame, log_path: str, landed_root: str,
                        quarantine: str) -> DataFrame:
    """Land the delivered months that aren't committed yet, unless a header differs.

    Returns each of these months with its number of files, differing headers, good and bad
    lines, and whether it was 'landed' or 'held'.  Held months stay open, and their landed
    rows as they were.  ``quarantine`` has a partition per landed service and month; it is
    written before the month's rows, so a committed month always has its bad lines there.
    """
    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    delivery = written(
        file_inventory(lines).groupBy(*MONTH).agg(
            F.count(F.lit(1)).alias("files"), F.count_if(~F.col("header_ok")).alias("headers_differ"))
        .transform(lambda months: landing.open_months(months, log)), "delivered_months")
    # Lines are checked once; counting, quarantine and landing read the outcome.
    checked = written(
        classify_lines(lines).select(*MONTH, "source_file", "line_no", "line", "reason")
        .join(broadcast_if_small(delivery.select(*MONTH)), MONTH, "left_semi"), "checked_lines")
    good = F.col("reason").isNull()

    def read(service: str, months: list[dt.date]) -> DataFrame:
        mine = checked.where((F.col("service_type") == service) & F.col("source_month").isin(months))
        landing.write_months(mine.where(~good).drop("service_type"), f"{quarantine}/service_type={service}",
                             months=months)
        return bind_fields(mine.where(good), FEEDS[service], keep=["source_month"])

    sound = delivery.where("headers_differ = 0").select(*MONTH)
    landing.land_months(spark, log_path, landed_root, lambda log: landing.open_months(sound, log), read)
    counts = checked.groupBy(*MONTH).agg(
        F.count_if(good).alias("good_lines"), F.count_if(~good).alias("bad_lines"))
    return delivery.join(counts, MONTH, "left").fillna(0, ["good_lines", "bad_lines"]).select(
        *MONTH, "files", "headers_differ", "good_lines", "bad_lines",
        F.when(F.col("headers_differ") > 0, "held").otherwise("landed").alias("status"))
