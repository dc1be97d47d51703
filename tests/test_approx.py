"""Approximate and sampled jobs against exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import data_root, duck
from tripmart import jobs
from tripmart.operators.conform import UNIFIED_TRIPS_SQL

MONTH = "CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP)"


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def _key(r):
    return (r["service_type"], r["revenue_month"])


def test_distinct_pairs_within_five_percent(spark, root):
    exact = {(s, m): n for s, m, n in duck(root).execute(f"""
        SELECT service_type, {MONTH}, COUNT(DISTINCT (PULocationID, DOLocationID))
          FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
        FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY ALL""").fetchall()}
    got = {_key(r): r["approx_pairs"] for r in jobs.approx_distinct_od_pairs_job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_fare_percentiles_meet_rank_bounds(spark, root):
    con = duck(root)
    con.execute(f"CREATE TEMP TABLE f AS SELECT service_type, {MONTH} AS m, fare_amount AS x "
                f"FROM ({UNIFIED_TRIPS_SQL}) t WHERE fare_amount IS NOT NULL")
    counts = dict(((s, m), n) for s, m, n in con.execute(
        "SELECT service_type, m, COUNT(*) FROM f GROUP BY ALL").fetchall())
    rows = jobs.approx_fare_percentiles_job(spark, root).collect()
    assert {_key(r) for r in rows} == set(counts)
    for r in rows:
        assert r["fares"] == counts[_key(r)]
        for p, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            below, at_or_below = con.execute(
                "SELECT AVG(CASE WHEN x < ? THEN 1.0 ELSE 0 END), "
                "AVG(CASE WHEN x <= ? THEN 1.0 ELSE 0 END) FROM f "
                "WHERE service_type = ? AND m IS NOT DISTINCT FROM ?",
                [r[col], r[col], r["service_type"], r["revenue_month"]]).fetchone()
            assert below <= p + 0.01 and at_or_below >= p - 0.01, (r, p)


def test_heavy_hitters_follow_the_share_rules(spark, root):
    exact = duck(root).execute(f"""
        WITH t AS (SELECT * FROM ({UNIFIED_TRIPS_SQL}) x
                   WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL)
        , c AS (SELECT service_type, {MONTH} AS m, PULocationID, COUNT(*) AS n
                FROM t GROUP BY ALL)
        SELECT service_type, m, PULocationID,
          n / SUM(n) OVER (PARTITION BY service_type, m) FROM c""").fetchall()
    got = {(r["service_type"], r["revenue_month"], r["PULocationID"]): r["approx_share"]
           for r in jobs.approx_top_pickup_zones_job(spark, root).collect()}
    for s, m, loc, share in exact:
        if share >= 0.02:
            assert abs(got[(s, m, loc)] - share) <= 0.005
        if share < 0.01:
            assert (s, m, loc) not in got


def test_sample_is_repeatable_and_scaled(spark, root):
    a = sorted(tuple(r) for r in jobs.sampled_revenue_estimate_job(spark, root, seed=3).collect())
    b = sorted(tuple(r) for r in jobs.sampled_revenue_estimate_job(spark, root, seed=3).collect())
    assert a == b
    total = duck(root).execute(f"SELECT COUNT(*) FROM ({UNIFIED_TRIPS_SQL}) t").fetchone()[0]
    sampled = sum(r[2] for r in a)
    # A 1% Bernoulli sample: expected total/100, standard deviation about sqrt(total/100).
    assert abs(sampled - total / 100) <= 5 * (total / 100) ** 0.5


def test_sampled_revenue_is_near_the_exact_sum(spark):
    root = data_root("sf0.1")
    exact, squares = duck(root).execute(
        f"SELECT SUM(fare_amount), SUM(fare_amount * fare_amount) FROM ({UNIFIED_TRIPS_SQL}) t"
    ).fetchone()
    estimate = sum(r["est_fare"] or 0 for r in jobs.sampled_revenue_estimate_job(spark, root).collect())
    # A 1% Bernoulli sample: the scaled sum's variance is 99 times the sum of squares.
    deviation = (99 * squares) ** 0.5
    assert abs(estimate - exact) <= 5 * deviation < exact / 5


def test_preview_rows_come_from_the_table(spark, root):
    preview = jobs.preview_rows_job(spark, root)
    table = spark.read.parquet(f"{root}/yellow_trips.parquet")
    assert preview.count() == 4 and preview.columns == table.columns
    assert preview.exceptAll(table).count() == 0
