"""Revenue sums kept once per landed file month.

Sums and counts of different months can be added up, means can't.  So the table keeps,
for each file month, exact integer sums and the number of values behind every mean.  Any
window's report follows from its months' sums without reading a trip again.  A month
that lands again replaces its own partition only.  Each month's sums hold how often it
had landed by then, so that the landing log tells which are out of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import checked_sum, exact_total, month_start
from tripmart.functions.months import as_month, window_bounds
from tripmart.operators.conform import tag_feed_rows
from tripmart.operators.revenue import REPORT_COLUMNS, REPORT_KEYS
from tripmart.operators.zones import ZONE_DIMENSION_SQL, broadcast_if_small, join_both_zones
from tripmart.plans.landing import write_months
from tripmart.plans.workspace import written
from tripmart.sources.feeds import CHARGE_COLUMNS, PICKUP
from tripmart.sources.small_files import names

#: Summed columns and the decimals that their integer units keep.
DECIMALS = {c: 2 for c, _ in CHARGE_COLUMNS} | {"passenger_count": 0, "trip_distance": 6}
#: Columns reported as means.
MEANS = {"passenger_count": "avg_monthly_passenger_count", "trip_distance": "avg_monthly_trip_distance"}
COUNTS = ["trips", *(f"{c}_values" for c in MEANS)]


def _file_sums(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_both_zones(trips, zones).groupBy(
        "source_month", F.col("pickup_Zone").alias("revenue_zone"),
        month_start(PICKUP).alias("revenue_month"), "service_type").agg(
        F.count(F.lit(1)).alias("trips"), *(F.count(c).alias(f"{c}_values") for c in MEANS),
        *(checked_sum(exact_total(c, d)).alias(c) for c, d in DECIMALS.items()))


def stored_months(spark: SparkSession, path: str) -> set[dt.date]:
    """File months whose sums are stored below ``path``."""
    return {dt.date.fromisoformat(n.partition("=")[2]) for n in names(spark, path)
            if n.startswith("source_month=")}


def landed_file_months(feeds: dict[str, DataFrame]) -> DataFrame:
    """The file months of which either feed has a row."""
    return tag_feed_rows(feeds, ["source_month"]).select("source_month").distinct()


def landings(log: DataFrame) -> DataFrame:
    """How often each file month was committed, both services together."""
    return log.where("event = 'committed'").groupBy("source_month").agg(
        F.count(F.lit(1)).alias("landings"))


def outdated_months(sums: DataFrame, log: DataFrame) -> set[dt.date]:
    """Months with stored sums that have landed again since, by the landing log."""
    stored = sums.groupBy("source_month").agg(F.coalesce(F.min("landings"), F.lit(0)).alias("seen"))
    return {r[0] for r in landings(log).join(stored, "source_month")
            .where("landings > seen").select("source_month").collect()}


def store_sums(feeds: dict[str, DataFrame], zones: DataFrame, path: str,
               landed_again: tuple[dt.date | str, ...] = (), log: DataFrame | None = None) -> list[dt.date]:
    """Store the sums of landed months that have none yet, and renew outdated ones.

    Those are the months that landed again by the landing ``log``, and those named in
    ``landed_again``.  Only these months' trips are read.  Returns the months written.
    """
    spark = zones.sparkSession
    stored, again = stored_months(spark, path), {as_month(m) for m in landed_again}
    if log is not None:
        # Counted before the trips are read: a landing in between renews the month next time.
        log = written(log, "landing_log")
        again |= outdated_months(read_sums(spark, path), log) if stored else set()
    months = sorted({r[0] for r in landed_file_months(feeds).collect()} - stored | again)
    if months:
        columns = [*DECIMALS, PICKUP, "PULocationID", "DOLocationID", "source_month"]
        trips = tag_feed_rows(feeds, columns).where(F.col("source_month").isin(months))
        # A month's sums are few: at most one row per zone name, pickup month and service.
        sums = _file_sums(trips, zones)
        sums = sums.withColumn("landings", F.lit(None).cast("long")) if log is None else sums.join(
            broadcast_if_small(landings(log)), "source_month", "left")
        write_months(sums.repartition("source_month"), path, months=months)
    return months


def read_sums(spark: SparkSession, path: str) -> DataFrame:
    sums = ", ".join(f"{c} bigint" for c in [*COUNTS, *DECIMALS])
    return spark.read.schema(
        f"revenue_zone string, revenue_month timestamp_ntz, service_type string, {sums}, "
        "landings bigint, source_month date").parquet(path)


def _added(*keys: str | Column):
    """Adds up stored sums by ``keys``."""
    return lambda sums: sums.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in COUNTS), *(checked_sum(F.col(c)).alias(c) for c in DECIMALS))


def _amount(column: str) -> Column:
    return F.col(column) / F.lit(float(10 ** DECIMALS[column]))


def _mean(column: str) -> Column:
    # Without values the sum is null, and so is the mean.
    values = F.when(F.col(f"{column}_values") > 0, F.col(f"{column}_values"))
    return F.col(column) / values / F.lit(float(10 ** DECIMALS[column]))


def window_report(sums: DataFrame, end: dt.date | str, months: int) -> DataFrame:
    """The monthly revenue report of the ``months`` file months that end with ``end``."""
    first, last = window_bounds(as_month(end), months)
    window = sums.where(F.col("source_month").between(F.lit(first), F.lit(last)))
    return window.transform(_added(*REPORT_KEYS)).select(
        *REPORT_KEYS, *(_amount(c).alias(name) for c, name in CHARGE_COLUMNS),
        *(_mean(c).alias(name) for c, name in MEANS.items())).select(*REPORT_COLUMNS)


def trailing_revenue(sums: DataFrame, end_months: DataFrame, months: int) -> DataFrame:
    """Revenue per pickup zone and service over the file months up to each end month.

    ``end_months`` has one ``source_month`` per window; each window is ``months`` long.
    Months are added up before they are copied to the windows that they belong to.
    """
    if months < 1:
        raise ValueError("a window has at least one month")
    keys = ["revenue_zone", "service_type"]
    ends = broadcast_if_small(end_months.select(F.col("source_month").alias("end_month")))
    return (
        sums.transform(_added("source_month", *keys))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumn("end_month", F.add_months("source_month", F.col("later")))
        .join(ends, "end_month")
        .transform(_added("end_month", *keys))
        .select("end_month", *keys, "trips", _amount("fare_amount").alias("fare"),
                _amount("total_amount").alias("total_amount"),
                _mean("passenger_count").alias("avg_passenger_count"),
                _mean("trip_distance").alias("avg_trip_distance"))
    )


# DuckDB: windows of six file months, each computed from its trips.
TRAILING_REVENUE_BY_ZONE_SQL = f"""
WITH trips AS (
  SELECT source_month, 'yellow' AS service_type, PULocationID, DOLocationID, fare_amount,
    total_amount, passenger_count, trip_distance FROM yellow_trips
  UNION ALL
  SELECT source_month, 'green', PULocationID, DOLocationID, fare_amount, total_amount,
    passenger_count, trip_distance FROM green_trips),
zones AS ({ZONE_DIMENSION_SQL}),
ends AS (SELECT DISTINCT source_month AS end_month FROM trips)
SELECT end_month, p.Zone AS revenue_zone, service_type, COUNT(*) AS trips,
  CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS fare,
  CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
  AVG(passenger_count) AS avg_passenger_count, AVG(trip_distance) AS avg_trip_distance
FROM ends JOIN trips t ON t.source_month BETWEEN end_month - INTERVAL 5 MONTH AND end_month
JOIN zones p ON t.PULocationID = p.zone_id
JOIN zones d ON t.DOLocationID = d.zone_id
GROUP BY ALL
"""
