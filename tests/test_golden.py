"""A hand-checkable case for the flagship rules, and the shape of its plan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart import jobs
from tripmart.operators import revenue, zones
from tripmart.operators.conform import unify_trips
from tripmart.sources.feeds import FEEDS

# Made-up zones and trips for the test: two IDs share the name Harbor, zone 4 is
# literally named NA, and trip f's pickup zone 99 is not in the lookup.
ZONES = [("1", "North", "Harbor", "Outer"), ("2", "North", "Harbor", "Outer"),
         ("3", "South", "Market", "Core"), ("4", "Unknown", "NA", "N/A")]
TRIPS = [
    # service, pickup, PU, DO, passengers, distance, fare, congestion
    ("yellow", "2020-12-31 23:59:59", 1, 3, 1, 2.0, 10.0, 2.5),
    ("yellow", "2020-12-01 00:00:00", 2, 3, None, 4.0, 20.0, None),
    ("yellow", "2021-01-01 00:00:00", 1, 1, 3, 1.0, -5.0, 0.0),
    ("green", "2020-12-15 08:00:00", 3, 4, 2, 3.0, 7.5, None),
    ("green", "2020-12-15 08:00:00", 3, 4, 2, 3.0, 7.5, None),
    ("green", "2020-12-15 09:00:00", 99, 1, 1, 1.0, 4.0, 0.0),
    ("yellow", "2020-12-15 10:00:00", 1, None, 1, 1.0, 6.0, 0.0),
    ("green", None, 4, 1, None, 0.0, 3.0, None),
]


def _feed_frame(spark, service):
    feed = FEEDS[service]
    rows = []
    for s, pickup, pu, do, pax, dist, fare, cong in TRIPS:
        if s != service:
            continue
        t = dt.datetime.fromisoformat(pickup) if pickup else None
        values = {
            "VendorID": 1, feed.pickup_column: t, feed.dropoff_column: t,
            "passenger_count": pax, "trip_distance": dist, "RatecodeID": 1,
            "store_and_fwd_flag": "N", "PULocationID": pu, "DOLocationID": do,
            "payment_type": 1, "fare_amount": fare, "extra": 0.0, "mta_tax": 0.5,
            "tip_amount": 0.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
            "total_amount": fare, "congestion_surcharge": cong, "ehail_fee": None,
            "trip_type": 1,
        }
        rows.append(tuple(values[n] for n in feed.names) + (dt.date(2020, 12, 1),))
    schema = feed.schema.add("source_month", "date")
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def golden(spark):
    feeds = {s: _feed_frame(spark, s) for s in ("yellow", "green")}
    lookup = spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string, "
                                          "service_zone string")
    return unify_trips(feeds), lookup


def test_flagship_golden_case(golden):
    trips, lookup = golden
    got = {(r["revenue_zone"], r["revenue_month"], r["service_type"]):
           (r["revenue_monthly_fare"], r["revenue_monthly_congestion_surcharge"],
            r["avg_monthly_passenger_count"], r["avg_monthly_trip_distance"])
           for r in revenue.revenue_by_zone(trips, lookup).collect()}
    dec, jan = dt.datetime(2020, 12, 1), dt.datetime(2021, 1, 1)
    assert got == {
        ("Harbor", dec, "yellow"): (30.0, 2.5, 1.0, 3.0),
        ("Harbor", jan, "yellow"): (-5.0, 0.0, 3.0, 1.0),
        ("Market", dec, "green"): (15.0, None, 2.0, 3.0),
        ("NA", None, "green"): (3.0, None, None, 0.0),
    }


def test_fact_and_location_report_golden_case(golden):
    trips, lookup = golden
    assert zones.fact_trips(trips, lookup).count() == 6
    by_id = revenue.revenue_by_location(trips).collect()
    assert len(by_id) == 6


def test_flagship_plan_shape(spark):
    df = jobs.revenue_by_zone_job(spark, data_root("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(PULocationID), IsNotNull(DOLocationID)]" in plan


def test_window_read_prunes_partitions(spark, tmp_path):
    root = data_root("sf0.001")
    yellow = spark.read.parquet(f"{root}/yellow_trips.parquet")
    target = str(tmp_path / "yellow_trips.parquet")
    yellow.write.partitionBy("source_month").parquet(target)
    landed = spark.read.parquet(target)
    first, last = dt.date(2022, 10, 1), dt.date(2023, 3, 1)
    windowed = landed.where(F.col("source_month").between(F.lit(first), F.lit(last)))
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_month" in plan
    assert windowed.count() == yellow.where(
        F.col("source_month").between(F.lit(first), F.lit(last))).count()


def test_report_does_not_depend_on_partitioning_or_time_zone(spark):
    root = data_root("sf0.01")
    base = sorted(jobs.revenue_by_zone_job(spark, root).collect(), key=str)
    trips = jobs.trips(spark, root).repartition(7)
    shuffled = revenue.revenue_by_zone(trips, jobs.zone_lookup(spark, root))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(shuffled.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert other == base


def test_dataframe_and_sql_forms_agree(spark):
    root = data_root("sf0.01")
    a = jobs.revenue_by_zone_job(spark, root)
    b = jobs.sql_revenue_by_zone_job(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_flagship_matches_sql_on_the_smallest_tables(spark):
    from tests.conftest import assert_same_rows, duck

    root = data_root("sf0.001")
    assert_same_rows(jobs.revenue_by_zone_job(spark, root), duck(root), revenue.REVENUE_BY_ZONE_SQL)
