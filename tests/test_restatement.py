"""Months delivered again, and landing runs that work at the same time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart import jobs
from tripmart.operators.conform import unify_trips
from tripmart.operators.revenue import REPORT_KEYS
from tripmart.operators.zones import join_both_zones
from tripmart.plans import landing, publish
from tripmart.plans.workspace import run_folder
from tripmart.sources import raw_lines
from tripmart.sources.tables import read_table, table_path


def report(spark, root, feeds):
    """Trips and fares of each report group, with decimal sums."""
    rows = join_both_zones(unify_trips(feeds), jobs.zone_lookup(spark, root)).groupBy(
        F.col("pickup_Zone"), F.date_trunc("month", "pickup_datetime").cast("date"), "service_type").agg(
        F.count("*"), F.sum(F.col("fare_amount").cast("decimal(18,2)")).cast("double")).collect()
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_groups_are_those_of_two_full_reports(spark, scale):
    root, out = os.path.join(os.environ["TEST_DATA_DIR"], scale), run_folder(spark, "test_restate")
    log_path = publish.copy_table(spark, table_path(root, "landing_log"), f"{out}/log")
    # A landed month that is delivered again without any data line.
    lines = jobs.feed_lines(spark, root).union(spark.createDataFrame(
        [("green/2023/green_tripdata_2023-05_0000.csv", 1, "x")], "a string, b long, c string"))
    old = jobs.landed_feeds(spark, root)
    landed = landing.copy_landed(old, f"{out}/landed")
    got = jobs.restate_months(spark, lines, log_path, landed, jobs.zone_lookup(spark, root), f"{out}/report")

    again = {"yellow": [dt.date(2023, 12, 1)], "green": [dt.date(2023, 5, 1)]}
    new = {s: t.where(~F.col("source_month").isin(again[s])).unionByName(
        raw_lines.typed_rows(lines, s).where(F.col("source_month").isin(again[s]))) for s, t in old.items()}
    before, after = report(spark, root, old), report(spark, root, new)
    want = {k: (*before.get(k, (0, None)), *after.get(k, (0, None))) for k in before.keys() | after.keys()
            if before.get(k) != after.get(k)}
    assert {(r.revenue_zone, r.revenue_month and r.revenue_month.date(), r.service_type):
            (r.trips_before, r.fare_before, r.trips_after, r.fare_after) for r in got.collect()} == want and want
    for service, table in new.items():
        now = landing.read_landed(spark, landed, service)
        assert now.exceptAll(table).count() == 0 and table.exceptAll(now).count() == 0
    assert spark.read.parquet(f"{out}/report").select(*REPORT_KEYS).count() == len(after)
    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    assert log.count() == jobs.landing_log(spark, root).count() + 4
    assert log.select("log_id").distinct().count() == log.count()


def test_parallel_runs_land_each_month_once(spark):
    root, out = data_root("sf0.001"), run_folder(spark, "test_parallel")
    log_path = publish.copy_table(spark, table_path(root, "landing_log"), f"{out}/log")
    want = sorted(map(tuple, jobs.land_new_feed_files_job(spark, root).collect()))
    got = jobs.land_by_parallel_runs_job(spark, root, log_path=log_path, landed_root=f"{out}/landed")
    assert sorted(map(tuple, got.collect())) == [(*r, 1) for r in want]
    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    assert log.select("log_id").distinct().count() == log.count()
    assert jobs.land_by_parallel_runs_job(
        spark, root, log_path=log_path, landed_root=f"{out}/landed").count() == 0


def test_stopped_run_is_left_alone_until_patience_ends(spark, monkeypatch):
    root, out = data_root("sf0.001"), run_folder(spark, "test_stopped")
    lines = read_table(spark, root, "feed_lines").where("source_file LIKE 'green/%2024-01%'")
    spark.createDataFrame([], landing.LOG_SCHEMA).write.parquet(f"{out}/log")

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(landing, "write_months", stop)
        landing.land_new_files(spark, lines, f"{out}/log", f"{out}/landed", patience=3600)

    def land(patience):
        return landing.land_new_files(
            spark, lines, f"{out}/log", f"{out}/landed", patience=patience).collect()

    assert land(3600) == []
    (month,) = land(0)
    assert month.rows_landed == landing.read_landed(spark, f"{out}/landed", "green").count() > 0
