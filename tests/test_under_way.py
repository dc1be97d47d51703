"""Trips under way at once, against a count at every possible instant."""

from __future__ import annotations

import datetime as dt
import random

from tripmart.operators.under_way import peak_trips_under_way

SCHEMA = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def counted(trips):
    """Peaks found by counting all trips at each pickup and each midnight."""
    best = {}
    for service in {t[0] for t in trips}:
        own = [t[1:] for t in trips if t[0] == service and t[1] and t[2] and t[2] > t[1]]
        instants = {p for p, _ in own}
        for p, d in own:
            day = dt.datetime.combine(p.date(), dt.time())
            while day < d:
                instants.add(day)
                day += dt.timedelta(days=1)
        for at in sorted(instants):
            n = sum(p <= at < d for p, d in own)
            if n > best.get((service, at.date()), (0,))[0]:
                best[service, at.date()] = n, at
    return {(*key, *value) for key, value in best.items()}


def check(spark, trips):
    assert {tuple(r) for r in peak_trips_under_way(spark.createDataFrame(trips, SCHEMA)).collect()} == (
        counted(trips))


def test_against_counting(spark):
    rng = random.Random(1)
    start = dt.datetime(2023, 1, 1)
    trips = []
    for _ in range(500):
        pickup = start + dt.timedelta(minutes=rng.randrange(0, 9 * 1440, 15))
        trips.append((rng.choice(["green", "yellow"]), pickup, pickup + dt.timedelta(
            minutes=rng.choice([-30, 0, 15, 45, 1440, 4000]))))
    check(spark, trips + [("green", None, start), ("green", start, None)] + trips[:50])


def test_trips_of_years_and_ends_at_midnight(spark):
    day = dt.datetime(2020, 2, 27)
    check(spark, [
        ("green", day, day + dt.timedelta(days=900)), ("green", day + dt.timedelta(days=400), day + dt.timedelta(
            days=401)), ("yellow", day - dt.timedelta(hours=1), day), ("yellow", day + dt.timedelta(days=3),
                                                                         day + dt.timedelta(days=3, hours=2))])


def test_no_trips(spark):
    assert peak_trips_under_way(spark.createDataFrame([], SCHEMA)).count() == 0
