"""CSV file sources: delivered lines written out as real files and read back."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart.plans import landing, publish
from tripmart.plans.monthly_batch import run_monthly_batch
from tripmart.plans.workspace import run_folder
from tripmart.sources import csv_files, raw_lines
from tripmart.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """The sf0.01 delivered lines written as files, gzip or plain as their names say."""
    out = tmp_path_factory.mktemp("delivered")
    rows = pq.read_table(os.path.join(data_root("sf0.01"), "feed_lines.parquet")).to_pylist()
    files = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["line_no"])):
        files.setdefault(r["source_file"], []).append(r["line"])
    for name, lines in files.items():
        path = out / name
        path.parent.mkdir(parents=True, exist_ok=True)
        data = ("\n".join(lines) + "\n").encode()
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(out)


def test_window_paths_cross_year():
    paths = csv_files.window_paths("/r", "yellow", "2024-01", 3)
    assert paths == ["/r/yellow/2024/yellow_tripdata_2024-01*.csv*",
                     "/r/yellow/2023/yellow_tripdata_2023-12*.csv*",
                     "/r/yellow/2023/yellow_tripdata_2023-11*.csv*"]


def test_missing_file_is_named(spark, delivered):
    paths = csv_files.window_paths(delivered, "yellow", "2024-03", 1,
                                   "{root}/{service}/{year:04d}/{service}_tripdata_"
                                   "{year:04d}-{month:02d}_0000.csv.gz")
    with pytest.raises(csv_files.MissingFilesError, match="2024-03_0001"):
        csv_files.read_feed_csv(spark, paths + [paths[0].replace("_0000", "_0001")], "yellow")


def test_csv_read_matches_line_parsing(spark, delivered):
    template = "{root}/{service}/{year:04d}/{service}_tripdata_{year:04d}-{month:02d}_0000.csv.gz"
    paths = csv_files.window_paths(delivered, "yellow", "2024-03", 3, template)
    from_files = csv_files.read_feed_csv(spark, paths, "yellow")
    lines = read_table(spark, data_root("sf0.01"), "feed_lines")
    from_lines = raw_lines.typed_rows(lines, "yellow").where(
        F.col("source_month") >= F.lit("2024-01-01"))
    # The CSV reader keeps a repeated header line as a row of nulls, and reads
    # quoted or malformed fields its own way; compare well-formed typed rows.
    keys = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount",
            "total_amount", "source_month"]
    a = from_files.where(F.col("tpep_pickup_datetime").isNotNull()).select(*keys)
    b = from_lines.where(F.col("tpep_pickup_datetime").isNotNull()).select(*keys)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_land_as_their_lines_do(spark, delivered):
    root, out = data_root("sf0.01"), run_folder(spark, "test_csv_landing")
    logs = [publish.copy_table(spark, table_path(root, "landing_log"), f"{out}/log{i}")
            for i in range(2)]
    lines = read_table(spark, root, "feed_lines")
    want = landing.land_new_files(spark, lines, logs[0], f"{out}/lines").collect()
    got = landing.land_csv_files(spark, delivered, logs[1], f"{out}/files", files_per_month=7).collect()
    assert sorted((r.service_type, r.source_month, r.rows_landed) for r in got) == sorted(want) and want
    figures = {(r.service_type, r.source_month): r for r in got}
    for service in ("yellow", "green"):
        a, b = (landing.read_landed(spark, f"{out}/{x}", service) for x in ("lines", "files"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        sums = a.groupBy("source_month").agg(
            F.count_if(F.col(a.columns[1]).isNull()).alias("nulls"),
            F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("double").alias("total"))
        for r in sums.collect():
            mine = figures[service, r.source_month]
            assert (mine.null_pickups, mine.total_amount) == (r.nulls, r.total)
            folder = f"{table_path(f'{out}/files', f'{service}_trips')}/source_month={r.source_month}"
            parts = [f for f in os.listdir(folder) if f.endswith(".parquet")]
            assert len(parts) == min(7, mine.rows_landed) and all(".gz." in f for f in parts)
    assert sum(r.files for r in got) == sum(
        len(files) for folder, _, files in os.walk(delivered)) - 1  # yellow 2023-12 was landed before
    assert landing.land_csv_files(spark, delivered, logs[1], f"{out}/files").count() == 0


def test_few_rows_fill_as_many_files(spark, tmp_path):
    """Months in several short files, one of them with a header only, and another without rows."""
    for name, lines in {"2024-05_0": ["a,b", "1,x", " ", "a,b", "2,y"], "2024-05_1": ["a,b"],
                        "2024-05_2": ["c", "3,z", "3,z"], "2024-06_0": ["a,b"]}.items():
        (tmp_path / f"green_tripdata_{name}.csv").write_text("\n".join(lines))
    out = run_folder(spark, "test_few_rows")
    spark.createDataFrame([], landing.LOG_SCHEMA).write.parquet(f"{out}/log")
    got = landing.land_csv_files(spark, str(tmp_path), f"{out}/log", f"{out}/landed", files_per_month=3)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (dt.date(2024, 5, 1), 3, 4, 4, None), (dt.date(2024, 6, 1), 1, 0, 0, None)]
    folder = f"{table_path(f'{out}/landed', 'green_trips')}/source_month=2024-05-01"
    assert sum(f.endswith(".parquet") for f in os.listdir(folder)) == 3
    assert sorted(r.VendorID for r in landing.read_landed(spark, f"{out}/landed", "green").collect()) == [1, 2, 3, 3]


def test_monthly_batch_from_files_twice(spark, delivered):
    """A second run replaces fact and report and appends the report once more."""
    out = run_folder(spark, "test_batch_from_files")
    spark.createDataFrame([], landing.LOG_SCHEMA).write.parquet(f"{out}/log")
    landed = landing.land_csv_files(spark, delivered, f"{out}/log", f"{out}/landed")
    assert landed.count() > 0
    feeds = {s: landing.read_landed(spark, f"{out}/landed", s) for s in ("yellow", "green")}
    zones = read_table(spark, data_root("sf0.01"), "taxi_zones")
    runs, facts = [], []
    for _ in range(2):
        runs.append(run_monthly_batch(spark, feeds, zones, "2024-03", 3, f"{out}/reports",
                                      f"{out}/published"))
        facts.append(spark.read.parquet(runs[-1].fact_path).count())
    rows = spark.read.parquet(runs[1].report_path).count()
    assert facts[0] == facts[1] > 0 and rows > 0
    assert [(r.rows_appended, r.table_rows) for r in runs] == [(rows, rows), (rows, 2 * rows)]
    assert spark.read.parquet(f"{out}/published").distinct().count() == rows


def test_window_reads_all_files_of_a_month(spark, tmp_path):
    # Made-up trips for the test: one month in a gzip and a plain file, with a header copy.
    header = ",".join(n for n, _ in csv_files.FEEDS["yellow"].columns)
    row = "{},2020-03-08 02:30:00,2020-03-08 02:40:00,1,1.0,1,N,1,2,1,5,0,0.5,0,0,0.3,5.8,0"
    folder = tmp_path / "yellow" / "2020"
    folder.mkdir(parents=True)
    (folder / "yellow_tripdata_2020-03_0000.csv.gz").write_bytes(
        gzip.compress(f"{header}\n{row.format(1)}\n{header}\n".encode()))
    (folder / "yellow_tripdata_2020-03_0001.csv").write_text(f"{header}\n{row.format(2)}\n")
    paths = csv_files.window_paths(str(tmp_path), "yellow", "2020-03", 1)
    trips = csv_files.read_feed_csv(spark, paths, "yellow")
    assert sorted(r["VendorID"] for r in trips.collect()) == [1, 2]
    assert trips.count() == 2


def test_plain_and_gzip_read_the_same(spark, delivered, tmp_path):
    name = "green/2024/green_tripdata_2024-01_0000.csv.gz"
    plain = tmp_path / "green_tripdata_2024-01_0000.csv"
    plain.write_bytes(gzip.decompress((open(os.path.join(delivered, name), "rb").read())))
    a = csv_files.read_feed_csv(spark, [os.path.join(delivered, name)], "green")
    b = csv_files.read_feed_csv(spark, [str(plain)], "green")
    assert a.exceptAll(b).count() == 0 and b.count() == a.count() > 0


def test_lookup_and_inference(spark, tmp_path):
    # Made-up lookup file for the test, with a non-numeric ID.
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Borough,Zone,service_zone\n1,North,Harbor,Outer\nTBD,X,Y,\n")
    zones = csv_files.read_lookup_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in zones.schema.fields] == ["string"] * 4
    inferred = {r["column_name"]: r["inferred_type"]
                for r in csv_files.infer_csv_schema(spark, str(path)).collect()}
    assert inferred == {"LocationID": "string", "Borough": "string", "Zone": "string",
                        "service_zone": "string"}


def test_strict_read_rejects_swapped_header(spark, delivered):
    path = os.path.join(delivered, "green/2024/green_tripdata_2024-03_0000.csv.gz")
    loose = csv_files.read_feed_csv(spark, [path], "green")
    assert loose.count() > 0
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        csv_files.read_feed_csv(spark, [path], "green", strict=True).collect()


def test_wall_clock_time_in_a_daylight_saving_gap_is_kept(spark, tmp_path):
    # Made-up one-trip file for the test; 02:30 does not exist in New York on 2020-03-08.
    header = ",".join(n for n, _ in csv_files.FEEDS["yellow"].columns)
    row = "1,2020-03-08 02:30:00,2020-03-08 02:40:00,1,1.0,1,N,1,2,1,5,0,0.5,0,0,0.3,5.8,0"
    folder = tmp_path / "yellow" / "2020"
    folder.mkdir(parents=True)
    path = folder / "yellow_tripdata_2020-03.csv"
    path.write_text(header + "\n" + row + "\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = csv_files.read_feed_csv(spark, [str(path)], "yellow").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    import datetime as dt

    assert got["tpep_pickup_datetime"] == dt.datetime(2020, 3, 8, 2, 30)
    assert got["source_month"] == dt.date(2020, 3, 1)
