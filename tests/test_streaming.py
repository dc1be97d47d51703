"""Streaming jobs: files arrive in two waves with a stop in between; the final
result must equal the batch result over all files, with no line counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck
from tripmart import jobs
from tripmart.operators.revenue import REVENUE_BY_ZONE_SQL
from tripmart.plans.landing import LAND_NEW_FEED_FILES_SQL
from tripmart.plans.workspace import run_folder
from tripmart.sources.tables import read_table
from tripmart.streaming import streams


def _write_parts(df, folder, key, groups):
    """Write ``df`` as one Parquet file per group of ``key`` values under ``folder``."""
    for i, values in enumerate(groups):
        part = df.where(F.col(key).isin(values)).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _files(folder):
    out = []
    for d in sorted(os.listdir(folder)):
        sub = os.path.join(folder, d)
        out += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    return out


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(inbox, f"{os.path.basename(os.path.dirname(f))}.parquet"))


def test_line_landing_survives_restart(spark, tmp_path):
    root = data_root("sf0.01")
    lines = read_table(spark, root, "feed_lines")
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    _write_parts(lines, str(tmp_path / "parts"), "source_file", [[n] for n in names])
    files, inbox = _files(str(tmp_path / "parts")), str(tmp_path / "inbox")
    out = run_folder(spark, "test_stream_landing")
    for wave in (files[:3], files[3:]):
        _arrive(wave, inbox)
        stream = spark.readStream.schema(streams.LINES_SCHEMA).option(
            "maxFilesPerTrigger", 1).parquet(inbox)
        streams.run_to_end(streams.land_feed_lines_stream(
            spark, stream, f"{out}/landed", f"{out}/checkpoint"))
    got = streams.landed_month_counts(spark, f"{out}/landed")
    # Every delivered month, landed once: the batch landing over an empty log.
    expected = LAND_NEW_FEED_FILES_SQL.replace("FROM landing_log", "FROM landing_log WHERE false")
    assert_same_rows(got.select("service_type", "source_month", "rows_landed"),
                     duck(root), expected)


def test_revenue_stream_survives_restart(spark, tmp_path):
    root = data_root("sf0.01")
    out = run_folder(spark, "test_stream_revenue")
    waves = {}
    for service, table in (("green", "green_trips"), ("yellow", "yellow_trips")):
        df = read_table(spark, root, table)
        months = sorted(r[0] for r in df.select("source_month").distinct().collect())
        folder = str(tmp_path / f"{service}_parts")
        _write_parts(df, folder, "source_month", [months[:8], months[8:16], months[16:]])
        waves[service] = _files(folder)
    for w in range(3):
        feeds = {}
        for service in waves:
            inbox = str(tmp_path / f"{service}_inbox")
            _arrive(waves[service][w:w + 1], inbox)
            feeds[service] = spark.readStream.schema(streams.landed_schema(service)).parquet(inbox)
        streams.run_to_end(streams.revenue_by_zone_stream(
            spark, feeds, jobs.zone_lookup(spark, root), f"{out}/report", f"{out}/checkpoint"))
    assert_same_rows(spark.read.parquet(f"{out}/report"), duck(root), REVENUE_BY_ZONE_SQL)


def test_duplicate_drop_stream_removes_close_repeats(spark, tmp_path):
    # Made-up trips for the test: one exact repeat, one near copy, one distinct trip.
    rows = [
        (1, "2023-01-01 10:00:00", 1.0),
        (1, "2023-01-01 10:00:00", 1.0),
        (1, "2023-01-01 10:00:00", 1.5),
        (2, "2023-01-01 11:00:00", 2.0),
    ]
    df = spark.createDataFrame(rows, "VendorID int, t string, trip_distance double")
    full = df.select(
        "VendorID", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("t").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(1).alias("passenger_count"), "trip_distance", F.lit(1).alias("RatecodeID"),
        F.lit("N").alias("store_and_fwd_flag"), F.lit(1).alias("PULocationID"),
        F.lit(2).alias("DOLocationID"), F.lit(1).alias("payment_type"),
        *[F.lit(1.0).alias(c) for c in ["fare_amount", "extra", "mta_tax", "tip_amount",
                                         "tolls_amount", "improvement_surcharge",
                                         "total_amount", "congestion_surcharge"]],
        F.to_date(F.lit("2023-01-01")).alias("source_month"))
    inbox = str(tmp_path / "yellow")
    full.coalesce(1).write.parquet(inbox)
    feeds = {"yellow": spark.readStream.schema(streams.landed_schema("yellow")).parquet(inbox)}
    out = run_folder(spark, "test_stream_dedupe")
    streams.run_to_end(streams.dedupe_trips_stream(spark, feeds, f"{out}/trips",
                                                   f"{out}/checkpoint"))
    assert spark.read.parquet(f"{out}/trips").count() == 3


def _trip_rows(spark, times):
    # Made-up yellow trips for the test: one per pickup time, all in zone 10.
    df = spark.createDataFrame([(t,) for t in times], "t string")
    return df.select(
        F.lit(1).alias("VendorID"), F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("t").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(1).alias("passenger_count"), F.lit(1.0).alias("trip_distance"),
        F.lit(1).alias("RatecodeID"), F.lit("N").alias("store_and_fwd_flag"),
        F.lit(10).alias("PULocationID"), F.lit(20).alias("DOLocationID"),
        F.lit(1).alias("payment_type"),
        *[F.lit(1.0).alias(c) for c in ["fare_amount", "extra", "mta_tax", "tip_amount",
                                         "tolls_amount", "improvement_surcharge",
                                         "total_amount", "congestion_surcharge"]],
        F.to_date(F.lit("2023-01-01")).alias("source_month"))


def test_hourly_watermark_drops_late_rows(spark, tmp_path):
    inbox = str(tmp_path / "yellow")
    out = run_folder(spark, "test_stream_watermark")
    waves = [
        ["2023-01-01 10:05:00", "2023-01-01 10:40:00", "2023-01-01 14:10:00"],
        # 10:50 is four hours behind the latest pickup seen: too late, dropped.
        # 13:30 is within the one-hour lateness of 14:10: kept.
        ["2023-01-01 10:50:00", "2023-01-01 13:30:00", "2023-01-01 18:00:00"],
    ]
    for i, times in enumerate(waves):
        _trip_rows(spark, times).coalesce(1).write.parquet(f"{inbox}/part{i}")
        _arrive(_files(inbox)[i:i + 1], str(tmp_path / "arrivals"))
        feeds = {"yellow": spark.readStream.schema(streams.landed_schema("yellow"))
                 .parquet(str(tmp_path / "arrivals"))}
        streams.run_to_end(streams.hourly_pickups_stream(spark, feeds, f"{out}/hourly",
                                                         f"{out}/checkpoint", "1 hour"))
    got = [(r["hour_start"].hour, r["trips"]) for r in streams.hourly_pickups(spark, f"{out}/hourly").collect()]
    assert sorted(got) == [(10, 2), (13, 1), (14, 1), (18, 1)]


def test_hourly_pickups_count_every_trip_once(spark):
    """Trips of the last month and of other months than their file's are in the result."""
    root = data_root("sf0.001")
    got = jobs.stream_hourly_pickups_watermark_job(spark, root)
    want = jobs.trips(spark, root).where("pickup_datetime IS NOT NULL").groupBy(
        F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start"), "service_type",
        "PULocationID").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_far_off_and_missing_pickups_lose_no_trips(spark, tmp_path):
    """One month in three batches; the first holds a pickup in 2088 and one without a time."""
    inbox = str(tmp_path / "yellow")
    out = run_folder(spark, "test_stream_far_off")
    waves = [["2088-05-01 10:00:00", "2023-01-30 09:00:00", None],
             [f"2023-01-{d:02d} 12:00:00" for d in range(1, 29)],
             ["2023-01-02 08:00:00", "2023-01-02 08:00:00", "2002-01-01 00:00:00"]]
    for i, times in enumerate(waves):
        _trip_rows(spark, times).coalesce(1).write.parquet(f"{inbox}/part{i}")
        _arrive(_files(inbox)[i:i + 1], str(tmp_path / "arrivals"))
        feeds = {"yellow": spark.readStream.schema(streams.landed_schema("yellow"))
                 .parquet(str(tmp_path / "arrivals"))}
        streams.run_to_end(streams.dedupe_trips_stream(spark, feeds, f"{out}/trips",
                                                       f"{out}/checkpoint"))
    assert spark.read.parquet(f"{out}/trips").count() == 3 + 28 + 2


def test_replayed_landing_batch_adds_no_rows(spark):
    root = data_root("sf0.01")
    out = run_folder(spark, "test_stream_replay")
    lines = read_table(spark, root, "feed_lines")
    for _ in range(2):  # the same batch id twice, as after a failure before commit
        streams.land_lines_batch(spark, lines, 0, f"{out}/landed", f"{out}/headers", f"{out}/waiting")
    got = {(r[0], r[1]): r[2] for r in streams.landed_month_counts(spark, f"{out}/landed").collect()}
    expected = LAND_NEW_FEED_FILES_SQL.replace("FROM landing_log", "FROM landing_log WHERE false")
    want = {(r[0], r[1]): r[2] for r in duck(root).execute(expected).fetchall()}
    assert got == want


def test_lines_wait_for_their_header(spark):
    out, file = run_folder(spark, "test_stream_waiting"), "green/green_tripdata_2023-05.csv"
    header = "VendorID,lpep_pickup_datetime"
    # Made up for the test: the file's first line arrives third, after copies of it.
    arrivals = [
        [(file, 3, header), (file, 4, "2,2023-05-01 00:00:00"), (file, 5, " ")],
        [(file, 6, "1,2023-05-02 00:00:00"), (file, 6, "1,2023-05-02 00:00:00")],
        [(file, 1, header), (file, 7, header), (file, 8, "1,2023-05-03 00:00:00")],
        [(file, 1, header), (file, 9, "1,2023-05-04 00:00:00")],
    ]
    landed = []
    for i, lines in enumerate(arrivals):
        for _ in range(2):  # every batch is replayed once
            streams.land_lines_batch(spark, spark.createDataFrame(lines, streams.LINES_SCHEMA), i,
                                     f"{out}/landed", f"{out}/headers", f"{out}/waiting")
        landed.append(sum(r.rows_landed for r in streams.landed_month_counts(
            spark, f"{out}/landed").collect()))
    assert landed == [0, 0, 4, 5]
