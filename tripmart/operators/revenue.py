"""Monthly revenue reports.

The flagship report groups trips that matched both a pickup and a drop-off
zone by pickup zone *name*, pickup month and service, so zone IDs that share a
name merge.  The by-location report groups all unified trips by pickup
location *ID* instead, with no join, so unmatched trips are counted too.

Money is summed exactly (integer cents), so reports do not change with
partitioning or row order.  The plan is scan -> broadcast joins -> partial
aggregate -> one shuffle -> final aggregate; the partial aggregate collapses a
hot zone inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import exact_mean, exact_sum, month_start
from tripmart.operators.zones import join_both_zones
from tripmart.sources.feeds import CHARGE_COLUMNS, PICKUP

REPORT_KEYS = ["revenue_zone", "revenue_month", "service_type"]
REPORT_MEASURES = [dst for _, dst in CHARGE_COLUMNS] + [
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
]
REPORT_COLUMNS = REPORT_KEYS + REPORT_MEASURES


def revenue_measures() -> list[Column]:
    """The ten report measures: eight exact charge sums and two averages."""
    sums = [exact_sum(src).alias(dst) for src, dst in CHARGE_COLUMNS]
    return sums + [
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    ]


def monthly_revenue(trips: DataFrame, zone: str | Column) -> DataFrame:
    """Revenue per ``zone`` value, pickup month and service over ``trips``."""
    zone_col = F.col(zone) if isinstance(zone, str) else zone
    return trips.groupBy(
        zone_col.alias("revenue_zone"),
        month_start(PICKUP).alias("revenue_month"),
        "service_type",
    ).agg(*revenue_measures())


def revenue_by_zone_from_enriched(enriched: DataFrame) -> DataFrame:
    return monthly_revenue(enriched, "pickup_Zone")


def revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Flagship: monthly revenue by pickup zone name over trips matching both zones."""
    return revenue_by_zone_from_enriched(join_both_zones(trips, zones))


def revenue_by_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly revenue by drop-off zone name, pickup month and service.

    Same trips and measures as the flagship (both zones must match); only the
    grouping zone changes role, showing where revenue ends rather than starts.
    """
    return monthly_revenue(join_both_zones(trips, zones), "dropoff_Zone")


def revenue_by_service_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly revenue by the pickup zone's service zone (e.g. airport), month and service."""
    return monthly_revenue(join_both_zones(trips, zones), "pickup_service_zone")


def revenue_by_zone_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fares and totals by pickup zone name, service and hour of day, all months."""
    return join_both_zones(trips, zones).groupBy(
        F.col("pickup_Zone").alias("revenue_zone"), "service_type",
        F.hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("fare"),
        exact_sum("total_amount").alias("total_amount"))


def revenue_by_location(trips: DataFrame) -> DataFrame:
    """Monthly revenue by pickup location ID over all unified trips (no join)."""
    return monthly_revenue(trips, "PULocationID")


def count_by_service(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service_type").count()


_SQL_SUMS = ",\n  ".join(f"sum(CAST(rint({source} * 100) AS BIGINT)) / 100.0 AS {name}"
                        for source, name in CHARGE_COLUMNS)

# The flagship report as Spark SQL over the session view ``trips_data`` of the
# enriched trips; money sums are exact integer-cent sums, as in the DataFrame form.
REVENUE_BY_ZONE_VIEW_QUERY = f"""
SELECT pickup_Zone AS revenue_zone,
  CAST(trunc(CAST(pickup_datetime AS DATE), 'MM') AS TIMESTAMP_NTZ) AS revenue_month,
  service_type,
  {_SQL_SUMS},
  avg(passenger_count) AS avg_monthly_passenger_count,
  sum(CAST(rint(trip_distance * 1000000) AS BIGINT)) / count(trip_distance) / 1000000.0
    AS avg_monthly_trip_distance
FROM trips_data
GROUP BY ALL
"""


# Trips per service in Spark SQL over the session view ``trips_data`` of the
# unified trips, grouping by ordinal.
COUNT_BY_SERVICE_VIEW_QUERY = """
SELECT
    service_type,  -- green or yellow
    count(1)
FROM trips_data
GROUP BY 1
"""


def sql_count_by_service(spark: SparkSession, trips: DataFrame,
                         view: str = "trips_data") -> DataFrame:
    """Trips per service answered in SQL over a session view of the unified trips."""
    trips.createOrReplaceTempView(view)
    return spark.sql(COUNT_BY_SERVICE_VIEW_QUERY.replace("FROM trips_data", f"FROM {view}"))


def sql_revenue_by_zone(spark: SparkSession, enriched: DataFrame,
                        view: str = "trips_data") -> DataFrame:
    """The flagship report answered in SQL over a session view of the enriched trips."""
    enriched.createOrReplaceTempView(view)
    query = REVENUE_BY_ZONE_VIEW_QUERY.replace("FROM trips_data", f"FROM {view}")
    sums = spark.sql(query)
    return sums.select(
        *REPORT_KEYS,
        *[F.col(c).cast("double").alias(c) for c in REPORT_MEASURES],
    )


def _money(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


_MEASURES_SQL = ",\n  ".join(
    [f"{_money(src)} AS {dst}" for src, dst in CHARGE_COLUMNS]
    + ["CAST(AVG(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count",
       "CAST(AVG(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance"]
)


def _revenue_sql(zone: str, source: str) -> str:
    return f"""
SELECT {zone} AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
  service_type,
  {_MEASURES_SQL}
FROM ({source}) e
GROUP BY ALL
"""


def _sources():
    from tripmart.operators.conform import UNIFIED_TRIPS_SQL
    from tripmart.operators.zones import JOIN_BOTH_ZONES_SQL

    return UNIFIED_TRIPS_SQL, JOIN_BOTH_ZONES_SQL


def revenue_by_zone_window_sql(first: str, last: str) -> str:
    """DuckDB: the flagship report over file months ``first`` to ``last`` (ISO dates)."""
    from tripmart.operators.zones import JOIN_BOTH_ZONES_WINDOW_SQL

    where = f"source_month BETWEEN DATE '{first}' AND DATE '{last}'"
    return _revenue_sql("pickup_Zone", JOIN_BOTH_ZONES_WINDOW_SQL.replace("{where}", where))


# DuckDB statements of the two reports (decimal sums), used as test oracles.
REVENUE_BY_ZONE_SQL = _revenue_sql("pickup_Zone", _sources()[1])
REVENUE_BY_LOCATION_SQL = _revenue_sql("PULocationID", _sources()[0])
REVENUE_BY_DROPOFF_ZONE_SQL = _revenue_sql("dropoff_Zone", _sources()[1])
REVENUE_BY_SERVICE_ZONE_SQL = _revenue_sql("pickup_service_zone", _sources()[1])
REVENUE_BY_ZONE_HOUR_SQL = f"""
SELECT pickup_Zone AS revenue_zone, service_type, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
  COUNT(*) AS trips, {_money('fare_amount')} AS fare, {_money('total_amount')} AS total_amount
FROM ({_sources()[1]}) e
GROUP BY ALL
"""
# The batch report: six file months ending 2023-03.
MONTHLY_REVENUE_BATCH_SQL = revenue_by_zone_window_sql("2022-10-01", "2023-03-01")

def _named_sql() -> str:
    from tripmart.operators.zones import ZONE_DIMENSION_SQL

    return f"""
WITH r AS ({REVENUE_BY_LOCATION_SQL}), zones AS ({ZONE_DIMENSION_SQL})
SELECT r.*, zones.Borough AS pickup_Borough, zones.Zone AS pickup_Zone
FROM r JOIN zones ON r.revenue_zone = zones.zone_id
"""


# DuckDB: the by-location report with the pickup borough and zone name attached.
REVENUE_WITH_ZONE_NAMES_SQL = _named_sql()
