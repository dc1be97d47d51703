"""Months with a wrong header are held back; the others land without their bad lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart import jobs
from tripmart.plans import landing
from tripmart.plans.checked_landing import land_checked_months
from tripmart.plans.workspace import run_folder
from tripmart.sources.feeds import FEEDS
from tripmart.sources.raw_lines import file_month, file_service, validate_lines

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def delivered(spark, files):
    """Lines of made-up files: path to lines."""
    return spark.createDataFrame([(p, i, line) for p, lines in files.items() for i, line in enumerate(lines, 1)],
                                 "source_file string, line_no bigint, line string")


def targets(spark):
    out = run_folder(spark, "test_checked_landing")
    spark.createDataFrame([], landing.LOG_SCHEMA).write.parquet(f"{out}/log")
    return f"{out}/log", f"{out}/landed", f"{out}/quarantine"


def test_held_month_lands_after_a_new_delivery(spark):
    header = FEEDS["green"].header
    good, bad = ",".join(["1"] + [""] * 19), ",".join(["x"] + [""] * 19)
    name = "green/2024/green_tripdata_2024-{}.csv"
    swapped = header.replace("passenger_count,trip_distance", "trip_distance,passenger_count")
    assert swapped != header
    files = {name.format("01_0000"): [header, good, bad, "", good], name.format("02_0000"): [header, good],
             name.format("02_0001"): [swapped, good, bad], name.format("03_0000"): [header]}
    paths, mar = targets(spark), dt.date(2024, 3, 1)
    result = land_checked_months(spark, delivered(spark, files), *paths)
    assert {tuple(r) for r in result.collect()} == {
        ("green", JAN, 1, 0, 2, 2, "landed"), ("green", FEB, 2, 1, 2, 1, "held"), ("green", mar, 1, 0, 0, 0, "landed")}
    landed = landing.read_landed(spark, paths[1], "green")
    assert [(r.source_month, r.VendorID) for r in landed.collect()] == [(JAN, 1)] * 2
    again = land_checked_months(spark, delivered(spark, files), *paths)
    assert [r.status for r in again.collect()] == ["held"]

    files[name.format("02_0001")] = [header, good, bad]
    assert [tuple(r) for r in land_checked_months(spark, delivered(spark, files), *paths).collect()] == [
        ("green", FEB, 2, 0, 2, 1, "landed")]
    assert Counter(r[0] for r in landed.sparkSession.read.parquet(
        f"{paths[1]}/green_trips.parquet").select("source_month").collect()) == {JAN: 2, FEB: 2}
    reasons = spark.read.parquet(paths[2]).groupBy("source_month", "reason").count().collect()
    assert {tuple(r) for r in reasons} == {(JAN, "bad_value", 1), (JAN, "blank", 1), (FEB, "bad_value", 1)}


def test_every_line_is_landed_set_aside_or_held(spark):
    root, out = data_root("sf0.01"), run_folder(spark, "test_checked_landing_job")
    rows = jobs.land_checked_months_job(
        spark, root, landed_root=f"{out}/landed", quarantine=f"{out}/quarantine").collect()
    lines = jobs.feed_lines(spark, root)
    month = [file_service().alias("s"), file_month().alias("m")]

    def counted(df):
        return {(r.s, r.m): r["count"] for r in df.groupBy(*month).count().collect()}

    total, bad = counted(lines.where("line_no <> 1")), counted(validate_lines(lines))
    assert {(r.service_type, r.source_month) for r in rows if r.status == "held"} == {("green", dt.date(2024, 3, 1))}
    quarantined = spark.read.parquet(f"{out}/quarantine")
    for r in rows:
        key = (r.service_type, r.source_month)
        assert r.bad_lines == bad.get(key, 0) and r.good_lines + r.bad_lines == total[key]
        landed = landing.read_landed(spark, f"{out}/landed", r.service_type).where(
            F.col("source_month") == F.lit(r.source_month)).count()
        aside = quarantined.where((F.col("service_type") == r.service_type)
                                  & (F.col("source_month") == F.lit(r.source_month))).count()
        assert (landed, aside) == ((r.good_lines, r.bad_lines) if r.status == "landed" else (0, 0))
