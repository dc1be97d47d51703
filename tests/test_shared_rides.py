"""Rides saved on a busy route, against a search over all ways to pair its trips."""

from __future__ import annotations

import datetime as dt
import random
from functools import cache

from tripmart.operators.shared_rides import shared_ride_potential


def most_pairs(starts, wait):
    """The most pairs, trying for every trip to stay alone or to share with any other."""
    starts = sorted(starts)

    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        shared = [1 + best(tuple(x for x in rest if x != other)) for other in rest
                  if starts[other] - starts[first] <= wait]
        return max([best(rest), *shared])

    return best(tuple(range(len(starts))))


def test_pairs_across_midnights_equal_an_exhaustive_search(spark):
    rng, midnight = random.Random(3), dt.datetime(2023, 2, 1)
    routes = {r: [midnight + dt.timedelta(days=rng.choice([0, 0, 1, 3]), seconds=rng.randint(-900, 900))
                  for _ in range(rng.randint(1, 11))] for r in range(40)}
    # Exactly the longest wait apart, a microsecond more, and several at one instant.
    wait = dt.timedelta(minutes=5)
    routes[50] = [midnight, midnight + wait]
    routes[51] = [midnight, midnight + wait + dt.timedelta(microseconds=1)]
    routes[52] = [midnight] * 5
    rows = [("green", at, r, 1) for r, times in routes.items() for at in times]
    odd = [("green", None, 60, 1), ("green", midnight, None, 1), ("green", midnight, 60, None)]
    trips = spark.createDataFrame(
        rows + odd, "service_type string, pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    got = {r.PULocationID: (r.trips, r.rides_saved) for r in shared_ride_potential(trips).collect()}
    assert got == {r: (len(t), most_pairs(t, wait)) for r, t in routes.items()}
    assert shared_ride_potential(trips.limit(0)).count() == 0
