"""How many trips are under way at once.

A sweep over time: every pickup adds one trip, every drop-off takes one away.  The
changes are summed per instant first, so the sweep handles instants, not trips.  It runs
over all hours at the same time: the sum of all earlier hours' changes is carried into
each hour, and only these few sums are added up in order.  A trip of several years is
two changes like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import hour_start
from tripmart.operators.conform import UNIFIED_TRIPS_SQL
from tripmart.sources.feeds import DROPOFF, PICKUP


def _changes(trips: DataFrame) -> DataFrame:
    """``change``: trips begun less trips ended, per service and instant ``at``."""
    both_ends = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")))
    return (
        trips.where(F.col(DROPOFF) > F.col(PICKUP)).select("service_type", F.inline(both_ends))
        .groupBy("service_type", "at").agg(F.sum("change").alias("change"))
    )


def _levels(changes: DataFrame) -> DataFrame:
    """Trips under way from each instant on, ``level``, until the next one."""
    changes = changes.withColumn("hour", hour_start("at"))
    earlier = Window.partitionBy("service_type").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = changes.groupBy("service_type", "hour").agg(F.sum("change").alias("net")).select(
        "service_type", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("service_type", "hour").orderBy("at")
    return changes.join(carried, ["service_type", "hour"]).withColumn(
        "level", F.col("carried") + F.sum("change").over(within))


def _midnight(day: str | Column) -> Column:
    return (F.col(day) if isinstance(day, str) else day).cast(T.TimestampNTZType())


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The greatest number of trips under way at once per service and calendar day, and when first.

    A trip is under way from its pickup up to, but not at, its drop-off.  Trips that lack a
    time or don't end after they begin are left out.  Days without a pickup or drop-off are
    returned too while a trip lasts.
    """
    days = _levels(_changes(trips)).groupBy("service_type", F.col("at").cast("date").alias("day")).agg(
        F.min(F.struct(-F.col("level"), F.col("at"))).alias("best"),
        F.min(F.struct("at", (F.col("level") - F.col("change")).alias("before"))).alias("first"),
        F.max(F.struct("at", "level")).alias("last"))
    # Trips that came in from the day before count from midnight, unless they end just then.
    inherited = F.when(F.col("first.at") > _midnight("day"), F.col("first.before")).otherwise(0)
    peak = -F.col("best.col1")
    at_midnight = inherited >= peak
    busy = days.select(
        "service_type", F.col("day").alias("trip_date"), F.greatest(peak, inherited).alias("peak_trips"),
        F.when(at_midnight, _midnight("day")).otherwise(F.col("best.at")).alias("peak_at"))
    next_day = F.lead("day").over(Window.partitionBy("service_type").orderBy("day"))
    quiet = (
        days.select("service_type", "day", F.col("last.level").alias("peak_trips"), next_day.alias("next_day"))
        .where((F.col("peak_trips") > 0) & (F.date_diff("next_day", "day") > 1))
        .select("service_type", F.explode(F.sequence(
            F.date_add("day", 1), F.date_sub("next_day", 1))).alias("trip_date"), "peak_trips")
        .withColumn("peak_at", _midnight("trip_date"))
    )
    return busy.union(quiet).where("peak_trips > 0")


# DuckDB: one running sum per service over all changes, with every midnight between the
# first and the last as an instant of its own.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d
           FROM ({UNIFIED_TRIPS_SQL}) u WHERE dropoff_datetime > pickup_datetime),
changes AS (
  SELECT service_type, p AS instant, 1 AS change FROM t
  UNION ALL SELECT service_type, d, -1 FROM t
  UNION ALL SELECT service_type, CAST(unnest(range(
      date_trunc('day', MIN(p)), MAX(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS TIMESTAMP), 0
    FROM t GROUP BY service_type),
instants AS (SELECT service_type, instant, SUM(change) AS change FROM changes GROUP BY service_type, instant),
levels AS (SELECT service_type, instant,
             SUM(change) OVER (PARTITION BY service_type ORDER BY instant) AS level FROM instants),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY service_type, CAST(instant AS DATE)
                                        ORDER BY level DESC, instant) AS place FROM levels)
SELECT service_type, CAST(instant AS DATE) AS trip_date, CAST(level AS BIGINT) AS peak_trips,
  instant AS peak_at
FROM ranked WHERE place = 1 AND level > 0
"""
