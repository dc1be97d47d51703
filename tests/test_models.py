"""Model jobs judged by held-out accuracy against their simple baselines."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_root, duck
from tripmart import jobs
from tripmart.operators import models
from tripmart.operators.conform import FEED_ROWS_SQL


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.mark.parametrize("job, ratio", [
    (jobs.fare_model_job, 0.5),
    (jobs.tip_amount_model_job, 0.8),
    (jobs.trip_duration_model_job, 0.7),
])
def test_model_beats_baseline(spark, root, job, ratio):
    rows = job(spark, root).collect()
    assert {r["service_type"] for r in rows} == {"green", "yellow"}
    for r in rows:
        assert r["test_rows"] > 0
        assert r["rmse"] <= ratio * r["baseline_rmse"], r


def test_demand_forecast_beats_baseline(spark, root):
    trips = jobs.trips(spark, root)
    forecast = models.demand_forecast(trips)
    assert forecast.count() == 265 * 744
    assert forecast.where("forecast < 0").count() == 0
    hours = forecast.agg({"hour_start": "min"}).first()[0], forecast.agg(
        {"hour_start": "max"}).first()[0]
    assert hours == (dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 31, 23))
    err = models.forecast_error(trips, forecast).first()
    assert err["model_error"] <= 1.1 * err["baseline_error"], err
    december = trips.where("pickup_datetime >= timestamp_ntz'2023-12-01 00:00:00' and "
                           "pickup_datetime < timestamp_ntz'2024-01-01 00:00:00'").count()
    assert forecast.agg({"forecast": "sum"}).first()[0] == pytest.approx(december, rel=0.2)


def test_forecast_is_the_same_in_every_time_zone(spark, root):
    trips = jobs.trips(spark, root)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.append(models.demand_forecast(trips).orderBy("PULocationID", "hour_start").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1] == seen[2]


def test_fare_baseline_pools_both_services(spark, root):
    expected = dict(duck(root).execute(f"""
      WITH e AS (SELECT *, epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0 AS m
                 FROM ({FEED_ROWS_SQL}) r),
      k AS (SELECT * FROM e WHERE {TIMED} AND fare_amount > 0 AND fare_amount <= 500),
      train AS (SELECT * FROM k WHERE source_month BETWEEN '2022-01-01' AND '2023-06-01'),
      means AS (SELECT RatecodeID AS code, AVG(fare_amount) AS mean FROM train GROUP BY ALL)
      SELECT service_type, SQRT(AVG(POW(fare_amount - COALESCE(
        mean, (SELECT AVG(fare_amount) FROM train)), 2)))
      FROM k LEFT JOIN means ON RatecodeID IS NOT DISTINCT FROM code
      WHERE source_month BETWEEN '2023-07-01' AND '2023-12-01' GROUP BY ALL""").fetchall())
    got = {r["service_type"]: r["baseline_rmse"] for r in jobs.fare_model_job(spark, root).collect()}
    assert got == pytest.approx(expected)


def test_forecast_ignores_december_pickups(spark, root):
    trips = jobs.trips(spark, root)
    before = trips.where("pickup_datetime < timestamp_ntz'2023-12-01 00:00:00'")
    a = models.demand_forecast(trips).orderBy("PULocationID", "hour_start").collect()
    b = models.demand_forecast(before).orderBy("PULocationID", "hour_start").collect()
    assert a == b


def test_zone_clusters_cover_zones(spark, root):
    rows = jobs.zone_clusters_by_hourly_profile_job(spark, root).collect()
    assert rows and all(0 <= r["cluster"] < 6 for r in rows)
    assert len({r["cluster"] for r in rows}) > 1
    # Nearly every zone's profile is closest to the mean profile of its own cluster.
    cluster = {r["zone_id"]: r["cluster"] for r in rows}
    profile = defaultdict(lambda: np.zeros(24))
    for zone, hour in duck(root).execute(f"""
            SELECT PULocationID, hour(pickup_datetime) FROM ({FEED_ROWS_SQL})
            WHERE PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL""").fetchall():
        profile[zone][hour] += 1
    zones = sorted(cluster)
    shares = np.array([profile[z] / profile[z].sum() for z in zones])
    own = np.array([cluster[z] for z in zones])
    used = sorted(set(own))
    means = np.array([shares[own == c].mean(axis=0) for c in used])
    nearest = np.array(used)[((shares[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)]
    assert (nearest == own).mean() > 0.9


ELIGIBLE = """
WITH r AS ({rows}), e AS (
  SELECT service_type, source_month,
    epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0 AS m, trip_distance,
    fare_amount, tip_amount, payment_type
  FROM r)
SELECT service_type, COUNT(*) AS n FROM e
WHERE source_month BETWEEN DATE '2023-07-01' AND DATE '2023-12-01' AND {cond}
GROUP BY ALL
"""
TIMED = "m BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 200"


@pytest.mark.parametrize("job, cond", [
    (jobs.fare_model_job, TIMED + " AND fare_amount > 0 AND fare_amount <= 500"),
    (jobs.trip_duration_model_job, TIMED),
    (jobs.tip_amount_model_job, "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0"),
])
def test_model_test_rows(spark, root, job, cond):
    expected = dict(duck(root).execute(ELIGIBLE.format(rows=FEED_ROWS_SQL, cond=cond)).fetchall())
    got = {r["service_type"]: r["test_rows"] for r in job(spark, root).collect()}
    assert got == expected
