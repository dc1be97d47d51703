"""How many rides could be saved if two trips shared one cab.

On one route, trips form runs: each starts no more than the longest wait after the one
before.  Neighbours in a run can share, so a run of k trips saves k // 2 rides, and no
choice of pairs saves more.  Trips of one instant are counted first.  Runs are then found
within each day of a route, and what a day needs from earlier ones is carried into it, so
that a busy route is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.conform import DEDUPE_TRIPS_SQL
from tripmart.plans.workspace import written
from tripmart.sources.feeds import PICKUP

ROUTE = ["service_type", "PULocationID", "DOLocationID"]


def shared_ride_potential(trips: DataFrame, wait_minutes: float = 5) -> DataFrame:
    """Trips of each route and the most rides that pairs of them could save.

    Two trips can share a cab if they have the same service and route and start at most
    ``wait_minutes`` apart.  Trips without a pickup time or a location are left out.
    """
    day = [*ROUTE, "day"]
    by_day = Window.partitionBy(*ROUTE).orderBy("day")
    within = Window.partitionBy(*day).orderBy("at")
    # Written once, since days and trips are both read from it.
    starts = written(
        trips.dropna(subset=[PICKUP, "PULocationID", "DOLocationID"])
        .groupBy(*ROUTE, F.col(PICKUP).alias("at")).agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("day", F.col("at").cast("date")), "trip_starts")
    last = starts.groupBy(*day).agg(F.max("at").alias("last")).select(
        *day, F.lag("last").over(by_day).alias("day_before"))
    previous = F.coalesce(F.lag("at").over(within), F.col("day_before"))
    wait = F.timestamp_diff("MICROSECOND", previous, F.col("at"))
    # The first trip of a route has none before it and opens a run.
    opens = F.when(wait <= F.lit(round(wait_minutes * 60_000_000)), 0).otherwise(1)
    marked = starts.join(last, day).withColumn("opens", opens)
    earlier = marked.groupBy(*day).agg(F.sum("opens").alias("opened")).select(
        *day, (F.sum("opened").over(by_day) - F.col("opened")).alias("earlier"))
    runs = marked.withColumn("run", F.sum("opens").over(within)).join(earlier, day).groupBy(
        *ROUTE, (F.col("earlier") + F.col("run")).alias("run")).agg(F.sum("trips").alias("trips"))
    return runs.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"), F.sum(F.shiftright("trips", 1)).alias("rides_saved"))


# DuckDB: runs found in one pass over each route.
SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (SELECT service_type, PULocationID, DOLocationID, pickup_datetime AS start
           FROM ({DEDUPE_TRIPS_SQL}) d
           WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
marked AS (SELECT *, CASE WHEN start - LAG(start) OVER route <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
           FROM t WINDOW route AS (PARTITION BY service_type, PULocationID, DOLocationID ORDER BY start)),
numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY service_type, PULocationID, DOLocationID
                                        ORDER BY start ROWS UNBOUNDED PRECEDING) AS run FROM marked),
runs AS (SELECT service_type, PULocationID, DOLocationID, run, COUNT(*) AS n FROM numbered GROUP BY ALL)
SELECT service_type, PULocationID, DOLocationID, CAST(SUM(n) AS BIGINT) AS trips,
  CAST(SUM(n // 2) AS BIGINT) AS rides_saved
FROM runs GROUP BY ALL
"""
