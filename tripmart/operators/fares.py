"""Trips charged far above what their route usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.conform import UNIFIED_TRIPS_SQL
from tripmart.operators.zones import broadcast_if_small
from tripmart.plans.workspace import written
from tripmart.sources.feeds import PICKUP

ROUTE = ["service_type", "PULocationID", "DOLocationID"]


def usual_fares(trips: DataFrame) -> DataFrame:
    """The middle fare of each route, the lower one of two.

    Trips are counted per fare first; a running count over a route's different fares finds
    the middle, so a busy route is never gathered in one task.
    """
    fares = trips.groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("trips"))
    route = Window.partitionBy(*ROUTE)
    so_far = F.sum("trips").over(route.orderBy("fare_amount"))
    return (
        fares.withColumn("upper", 2 * so_far >= F.sum("trips").over(route)).where("upper")
        .groupBy(*ROUTE).agg(F.min("fare_amount").alias("usual_fare"))
    )


def unusual_fares(trips: DataFrame, factor: float = 3) -> DataFrame:
    """Trips whose fare exceeds ``factor`` times their route's usual fare.

    Fares of 0 and less and trips without both locations play no part.  Amounts are in
    cents, so an excess below half a cent is none.  Repeated trips are returned each time.
    """
    charged = trips.where(F.col("fare_amount") > 0).dropna(subset=["PULocationID", "DOLocationID"])
    usual = broadcast_if_small(written(usual_fares(charged), "usual_fares"))
    excess = F.col("fare_amount") - F.lit(float(factor)) * F.col("usual_fare")
    return charged.join(usual, ROUTE).where(excess >= 0.005).select(
        "service_type", PICKUP, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
        "usual_fare")


# DuckDB: the lower median by its own aggregate.
UNUSUAL_FARES_SQL = f"""
WITH t AS (SELECT * FROM ({UNIFIED_TRIPS_SQL}) u
           WHERE fare_amount > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
usual AS (SELECT service_type, PULocationID, DOLocationID, quantile_disc(fare_amount, 0.5) AS usual_fare
          FROM t GROUP BY ALL)
SELECT service_type, pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, usual_fare
FROM t JOIN usual USING (service_type, PULocationID, DOLocationID)
WHERE fare_amount - 3 * usual_fare >= 0.005
"""
