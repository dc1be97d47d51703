"""Trip analytics over the unified trips: breakdowns, rankings, rollups.

All of these are aggregates with map-side partial aggregation, so a skewed
key (one zone holding a tenth of all trips) is collapsed inside each task
before the single shuffle.  Window functions run only over *aggregated* rows
(zones x months), never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    checked_sum,
    duration_seconds,
    exact_sum,
    exact_total,
    month_start,
)
from tripmart.operators.audits import feed_rows
from tripmart.operators.conform import FEED_ROWS_SQL, UNIFIED_TRIPS_SQL
from tripmart.operators.zones import (
    JOIN_BOTH_ZONES_SQL,
    ZONE_DIMENSION_SQL,
    is_small,
    join_both_zones,
    join_pickup_zone,
    zone_dimension,
)
from tripmart.sources.feeds import DROPOFF, PICKUP


def _month():
    return month_start(PICKUP).alias("revenue_month")


def _trips():
    return F.count(F.lit(1)).alias("trips")


def revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, fare and total by pickup borough and service."""
    enriched = join_pickup_zone(trips, zones, attributes=["Borough"])
    return enriched.groupBy(F.col("pickup_Borough").alias("pickup_borough"), _month(),
                            "service_type").agg(
        _trips(), exact_sum("fare_amount").alias("fare"), exact_sum("total_amount").alias("total"))


def od_zone_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and fare between pickup and drop-off zone names."""
    enriched = join_both_zones(trips, zones)
    return enriched.groupBy(F.col("pickup_Zone").alias("pickup_zone"),
                            F.col("dropoff_Zone").alias("dropoff_zone"), _month(),
                            "service_type").agg(_trips(), exact_sum("fare_amount").alias("fare"))


def daily_trips_by_service(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service_type", F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        _trips(), exact_sum("fare_amount").alias("fare"), exact_sum("total_amount").alias("total"))


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips by weekday (1 Monday .. 7 Sunday) and hour of pickup, per service."""
    timed = trips.where(F.col(PICKUP).isNotNull())
    return timed.groupBy(
        "service_type",
        (F.weekday(PICKUP) + 1).cast("int").alias("weekday"),
        F.hour(PICKUP).cast("int").alias("hour"),
    ).agg(_trips())


def trip_duration_stats(feeds: dict[str, DataFrame]) -> DataFrame:
    """Duration statistics per feed and file month, with an exact lower median.

    The median is the ceil(k/2)-th smallest of k durations.  Trips are first
    counted per duration in seconds; a running count over these few sorted rows
    then finds it, so a hot month never fills one task's memory.
    """
    rows = feed_rows(feeds).where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
    month = ["service_type", "source_month"]
    seconds = duration_seconds(PICKUP, DROPOFF).alias("_seconds")
    counts = rows.select(*month, seconds).groupBy(*month, "_seconds").agg(
        F.count(F.lit(1)).alias("_trips"))
    so_far = F.sum("_trips").over(Window.partitionBy(*month).orderBy("_seconds"))
    timed = F.sum("_trips").over(Window.partitionBy(*month))
    halves = counts.withColumn("_upper", 2 * so_far >= timed)
    return halves.groupBy(*month).agg(
        F.sum("_trips").alias("timed"),
        (F.sum(F.col("_seconds") * F.col("_trips")) / F.sum("_trips") / 60.0).alias("mean_minutes"),
        (F.min("_seconds") / 60.0).alias("min_minutes"),
        (F.max("_seconds") / 60.0).alias("max_minutes"),
        (F.min(F.when(F.col("_upper"), F.col("_seconds"))) / 60.0).alias("median_minutes"),
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Tips as a share of fares per service and payment type."""
    agg = trips.groupBy("service_type", "payment_type").agg(
        _trips(), exact_sum("fare_amount").alias("fare"), exact_sum("tip_amount").alias("tips"))
    return agg.withColumn("tip_rate", F.when(F.col("fare") > 0, F.col("tips") / F.col("fare")))


def top_zones_by_revenue(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest fare revenue per service and month.

    Works on the monthly report (one row per zone, month and service), so the
    window sorts at most a few hundred rows per service and month.
    """
    rows = report.where(F.col("revenue_zone").isNotNull() & F.col("revenue_month").isNotNull()
                        & F.col("revenue_monthly_fare").isNotNull())
    w = Window.partitionBy("service_type", "revenue_month").orderBy(
        F.col("revenue_monthly_fare").desc(), F.col("revenue_zone").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "service_type", "revenue_month", "rank", "revenue_zone", "revenue_monthly_fare")


def month_over_month_revenue(report: DataFrame) -> DataFrame:
    """Fare change against the preceding calendar month, per zone and service.

    ``prev_fare`` comes from the previous report row of the same zone and
    service only when that row is exactly one calendar month earlier.
    """
    rows = report.where(F.col("revenue_zone").isNotNull() & F.col("revenue_month").isNotNull())
    w = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_fare = F.lag("revenue_monthly_fare").over(w)
    expected = F.add_months(F.col("revenue_month").cast("date"), -1).cast("timestamp_ntz")
    out = rows.select(
        "revenue_zone", "revenue_month", "service_type",
        F.col("revenue_monthly_fare").alias("fare"),
        F.when(prev_month == expected, prev_fare).alias("prev_fare"),
    )
    cents = exact_total("fare") - exact_total("prev_fare")
    return out.withColumn("change", cents / 100.0)


def cumulative_revenue_by_zone(report: DataFrame) -> DataFrame:
    """Running fare total over months per zone and service, summed in exact cents."""
    rows = report.where(F.col("revenue_zone").isNotNull() & F.col("revenue_month").isNotNull())
    w = (Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "revenue_zone", "revenue_month", "service_type",
        F.col("revenue_monthly_fare").alias("fare"),
        (F.try_sum(exact_total("revenue_monthly_fare")).over(w) / 100.0).alias("running_fare"),
    )


def _finest(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Trips and fare cents per combination of ``keys``: what totals are built from, so
    that only these few rows, not the trips, are copied for each level of totals."""
    return trips.groupBy(*keys).agg(
        _trips(), checked_sum(exact_total("fare_amount")).alias("fare_cents"))


def _regrouped() -> list[Column]:
    return [F.sum("trips").alias("trips"), (checked_sum(F.col("fare_cents")) / 100.0).alias("fare")]


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fare revenue by borough, zone and month, rolled up to borough and grand totals.

    ``level`` 0 is the finest grain, 1 drops the month, 2 the zone and 3 is the
    grand total; rolled-away columns are null, data nulls keep their own groups.
    """
    enriched = join_pickup_zone(trips, zones, attributes=["Borough", "Zone"])
    enriched = enriched.select(
        F.col("pickup_Borough").alias("pickup_borough"), F.col("pickup_Zone").alias("pickup_zone"),
        _month(), "fare_amount")
    keys = ["pickup_borough", "pickup_zone", "revenue_month"]
    agg = _finest(enriched, keys).rollup(*keys).agg(F.grouping_id().alias("_gid"), *_regrouped())
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return agg.select(level.cast("int").alias("level"), "pickup_borough", "pickup_zone",
                      "revenue_month", "trips", "fare")


def zone_rank_in_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Dense rank of pickup zones by monthly trips within their borough (both services)."""
    enriched = join_pickup_zone(trips.where(F.col(PICKUP).isNotNull()), zones,
                                attributes=["Borough", "Zone"])
    counts = enriched.groupBy(F.col("pickup_Borough").alias("pickup_borough"), _month(),
                              F.col("pickup_Zone").alias("pickup_zone")).agg(_trips())
    w = Window.partitionBy("pickup_borough", "revenue_month").orderBy(F.col("trips").desc())
    return counts.withColumn("zone_rank", F.dense_rank().over(w).cast("int"))


def vendor_month_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trips, fare and trip share per vendor for each feed and file month."""
    agg = feed_rows(feeds).groupBy("service_type", "source_month", "VendorID").agg(
        _trips(), exact_sum("fare_amount").alias("fare"))
    w = Window.partitionBy("service_type", "source_month")
    return agg.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def airport_ids(zones: DataFrame) -> DataFrame:
    """Distinct zone IDs whose service zone is 'airport' (trimmed, any case)."""
    dim = zone_dimension(zones)
    is_airport = F.lower(F.regexp_replace("service_zone", r"^\s+|\s+$", "")) == "airport"
    ids = dim.where(is_airport).select("zone_id").distinct()
    return F.broadcast(ids) if is_small(zones) else ids


def airport_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of trips starting or ending at an airport zone, per service and pickup month."""
    ids = airport_ids(zones)
    pu = ids.select(F.col("zone_id").alias("_pu_airport"))
    do = ids.select(F.col("zone_id").alias("_do_airport"))
    flagged = (trips.join(pu, trips["PULocationID"] == pu["_pu_airport"], "left")
               .join(do, F.col("DOLocationID") == do["_do_airport"], "left"))
    airport = F.col("_pu_airport").isNotNull() | F.col("_do_airport").isNotNull()
    agg = flagged.groupBy("service_type", _month()).agg(
        _trips(), F.count_if(airport).alias("airport_trips"))
    return agg.withColumn("share", F.col("airport_trips") / F.col("trips"))


def average_speed_by_hour(trips: DataFrame, max_hours: float = 6.0) -> DataFrame:
    """Average speed (total miles / total hours) per service and pickup hour."""
    secs = duration_seconds(PICKUP, DROPOFF)
    kept = trips.withColumn("_secs", secs).where(
        (F.col("trip_distance") > 0) & (F.col("_secs") > 0) & (F.col("_secs") <= max_hours * 3600))
    agg = kept.groupBy("service_type", F.hour(PICKUP).cast("int").alias("hour")).agg(
        _trips(), F.sum("trip_distance").alias("_miles"), F.sum("_secs").alias("_secs"))
    return agg.select("service_type", "hour", "trips",
                      (F.col("_miles") / (F.col("_secs") / 3600.0)).alias("mph"))


def flat_fare_trips(trips: DataFrame) -> DataFrame:
    """Flat-fare (rate code 2) trips and fares per service and pickup month."""
    flat = F.col("RatecodeID") == 2
    agg = trips.groupBy("service_type", _month()).agg(
        _trips(), F.count_if(flat).alias("flat_trips"),
        exact_sum(F.when(flat, F.col("fare_amount"))).alias("flat_fare"))
    return agg.withColumn("flat_share", F.col("flat_trips") / F.col("trips"))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service_type", "passenger_count").agg(_trips())


def revenue_cube_service_payment(trips: DataFrame) -> DataFrame:
    """Trips and fares for every subset of (service, payment type, vendor).

    ``grouping_id`` adds 4 when the service is rolled away, 2 for payment type
    and 1 for vendor.
    """
    keys = ["service_type", "payment_type", "VendorID"]
    agg = _finest(trips, keys).cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"), *_regrouped())
    return agg.select("grouping_id", "service_type", "payment_type", "VendorID", "trips", "fare")


# ---------------------------------------------------------------------------
# DuckDB statements of the analytics above, used as independent test oracles.

def _m(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


_MONTH_SQL = "CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP)"
_PICKUP_JOIN_SQL = f"""
FROM ({UNIFIED_TRIPS_SQL}) t JOIN ({ZONE_DIMENSION_SQL}) pz ON t.PULocationID = pz.zone_id
"""

REVENUE_BY_BOROUGH_SQL = f"""
SELECT pz.Borough AS pickup_borough, {_MONTH_SQL} AS revenue_month, service_type,
  COUNT(*) AS trips, {_m('fare_amount')} AS fare, {_m('total_amount')} AS total
{_PICKUP_JOIN_SQL} GROUP BY ALL
"""

OD_ZONE_MATRIX_SQL = f"""
SELECT pickup_Zone AS pickup_zone, dropoff_Zone AS dropoff_zone, {_MONTH_SQL} AS revenue_month,
  service_type, COUNT(*) AS trips, {_m('fare_amount')} AS fare
FROM ({JOIN_BOTH_ZONES_SQL}) e GROUP BY ALL
"""

DAILY_TRIPS_BY_SERVICE_SQL = f"""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
  {_m('fare_amount')} AS fare, {_m('total_amount')} AS total
FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
FROM ({UNIFIED_TRIPS_SQL}) t WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

TRIP_DURATION_STATS_SQL = f"""
WITH d AS (
  SELECT service_type, source_month,
    epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0 AS m
  FROM ({FEED_ROWS_SQL}) r WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
SELECT service_type, source_month, COUNT(*) AS timed, AVG(m) AS mean_minutes,
  MIN(m) AS min_minutes, MAX(m) AS max_minutes,
  quantile_disc(m, 0.5) AS median_minutes
FROM d GROUP BY ALL
"""

TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT service_type, payment_type, COUNT(*) AS trips, {_m('fare_amount')} AS fare,
  {_m('tip_amount')} AS tips,
  CASE WHEN {_m('fare_amount')} > 0 THEN {_m('tip_amount')} / {_m('fare_amount')} END AS tip_rate
FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT service_type, passenger_count, COUNT(*) AS trips FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL
"""

FLAT_FARE_TRIPS_SQL = f"""
SELECT service_type, {_MONTH_SQL} AS revenue_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE RatecodeID = 2) AS flat_trips,
  CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE RatecodeID = 2) AS DOUBLE)
    AS flat_fare,
  (COUNT(*) FILTER (WHERE RatecodeID = 2)) / COUNT(*) AS flat_share
FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL
"""

VENDOR_MONTH_SUMMARY_SQL = f"""
SELECT service_type, source_month, VendorID, COUNT(*) AS trips, {_m('fare_amount')} AS fare,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY service_type, source_month) AS share
FROM ({FEED_ROWS_SQL}) r GROUP BY service_type, source_month, VendorID
"""

AIRPORT_TRIP_SHARE_SQL = f"""
WITH a AS (SELECT DISTINCT zone_id FROM ({ZONE_DIMENSION_SQL}) z
           WHERE lower(trim(service_zone)) = 'airport')
SELECT service_type, {_MONTH_SQL} AS revenue_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE PULocationID IN (SELECT zone_id FROM a)
                      OR DOLocationID IN (SELECT zone_id FROM a)) AS airport_trips,
  airport_trips / trips AS share
FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL
"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""
WITH k AS (
  SELECT service_type, hour(pickup_datetime) AS hour, trip_distance,
    epoch_us(dropoff_datetime - pickup_datetime) / 1e6 AS s
  FROM ({UNIFIED_TRIPS_SQL}) t)
SELECT service_type, CAST(hour AS INTEGER) AS hour, COUNT(*) AS trips,
  SUM(trip_distance) / (SUM(s) / 3600.0) AS mph
FROM k WHERE trip_distance > 0 AND s > 0 AND s <= 6 * 3600 GROUP BY ALL
"""

REVENUE_CUBE_SERVICE_PAYMENT_SQL = f"""
SELECT CAST(GROUPING(service_type, payment_type, VendorID) AS INTEGER) AS grouping_id,
  service_type, payment_type, VendorID, COUNT(*) AS trips, {_m('fare_amount')} AS fare
FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY CUBE (service_type, payment_type, VendorID)
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE GROUPING(pz.Borough, pz.Zone, {_MONTH_SQL}) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS level,
  pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, {_MONTH_SQL} AS revenue_month,
  COUNT(*) AS trips, {_m('fare_amount')} AS fare
{_PICKUP_JOIN_SQL}
GROUP BY ROLLUP (pz.Borough, pz.Zone, {_MONTH_SQL})
"""

ZONE_RANK_IN_BOROUGH_SQL = f"""
WITH c AS (
  SELECT pz.Borough AS pickup_borough, {_MONTH_SQL} AS revenue_month, pz.Zone AS pickup_zone,
    COUNT(*) AS trips
  {_PICKUP_JOIN_SQL} WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_borough, revenue_month ORDER BY trips DESC)
  AS INTEGER) AS zone_rank FROM c
"""


def _from_report_sql(select: str) -> str:
    from tripmart.operators.revenue import REVENUE_BY_ZONE_SQL

    return f"WITH r AS ({REVENUE_BY_ZONE_SQL}) {select}"


TOP_ZONES_BY_REVENUE_SQL = _from_report_sql("""
SELECT service_type, revenue_month, rank, revenue_zone, revenue_monthly_fare FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_type, revenue_month
            ORDER BY revenue_monthly_fare DESC, revenue_zone ASC) AS INTEGER) AS rank
  FROM r WHERE revenue_zone IS NOT NULL AND revenue_month IS NOT NULL
    AND revenue_monthly_fare IS NOT NULL) x
WHERE rank <= 10
""")

MONTH_OVER_MONTH_REVENUE_SQL = _from_report_sql("""
SELECT a.revenue_zone, a.revenue_month, a.service_type, a.revenue_monthly_fare AS fare,
  b.revenue_monthly_fare AS prev_fare,
  CAST(CAST(a.revenue_monthly_fare AS DECIMAL(18,2)) - CAST(b.revenue_monthly_fare AS DECIMAL(18,2))
       AS DOUBLE) AS change
FROM r a LEFT JOIN r b ON a.revenue_zone = b.revenue_zone AND a.service_type = b.service_type
  AND b.revenue_month = a.revenue_month - INTERVAL 1 MONTH
WHERE a.revenue_zone IS NOT NULL AND a.revenue_month IS NOT NULL
""")

CUMULATIVE_REVENUE_BY_ZONE_SQL = _from_report_sql("""
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_fare AS fare,
  CAST(SUM(CAST(revenue_monthly_fare AS DECIMAL(18,2))) OVER (
    PARTITION BY revenue_zone, service_type ORDER BY revenue_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_fare
FROM r WHERE revenue_zone IS NOT NULL AND revenue_month IS NOT NULL
""")
