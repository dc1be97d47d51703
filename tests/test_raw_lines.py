"""Raw feed-line parsing against a brute-force Python reading of the same lines.

The brute-force reading below uses Python's csv module and plain regular
expressions, line by line, with no Spark involved.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tripmart import jobs
from tripmart.plans import landing
from tripmart.sources import raw_lines
from tripmart.sources.feeds import FEEDS
from tripmart.sources.tables import read_table

INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def as_int(t):
    if t is not None and INT.fullmatch(t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def as_double(t):
    return float(t) if t is not None and DOUBLE.fullmatch(t) else None


def as_ts(t):
    if t is None or not TS.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def typed(t, data_type):
    name = data_type.simpleString()
    if name == "int":
        return as_int(t)
    if name == "double":
        return as_double(t)
    if name.startswith("timestamp"):
        return as_ts(t)
    return t if t else None


def fields(line):
    return next(csv.reader([line]))


def load_lines(root):
    table = pq.read_table(os.path.join(root, "feed_lines.parquet")).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["source_file"], []).append(r)
    return files


def file_parts(path):
    service = path.split("/")[0]
    m = re.search(r"tripdata_([0-9]{4})-([0-9]{2})", path)
    return service, dt.date(int(m.group(1)), int(m.group(2)), 1)


def data_rows(files):
    for path, rows in files.items():
        header = next((r["line"] for r in rows if r["line_no"] == 1), None)
        for r in rows:
            if r["line_no"] == 1 or r["line"].strip() == "" or r["line"] == header:
                continue
            yield path, r


def python_rows(files, service, months):
    feed = FEEDS[service]
    out = []
    for path, r in data_rows(files):
        s, m = file_parts(path)
        if s != service or m not in months:
            continue
        f = fields(r["line"])
        vals = [typed(f[i] if i < len(f) else None, t) for i, (_, t) in enumerate(feed.columns)]
        out.append(tuple(vals) + (m,))
    return out


def _bag(rows):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    if request.param == "odd":
        path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd tables")
        return path
    return data_root(request.param)


def test_scan_window_matches_brute_force(spark, root):
    months = {dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)}
    got = jobs.scan_csv_window_job(spark, root).collect()
    assert _bag(tuple(r) for r in got) == _bag(python_rows(load_lines(root), "yellow", months))


def test_scan_window_names_missing_months(spark, root):
    with pytest.raises(landing.MissingMonthsError, match="2023-10, 2023-11"):
        jobs.scan_csv_window_job(spark, root, "yellow", "2024-01", 4)


def test_convert_month_matches_brute_force(spark, root):
    got = jobs.convert_month_overwrite_job(spark, root).collect()
    expected = python_rows(load_lines(root), "green", {dt.date(2024, 2, 1)})
    assert _bag(tuple(r) for r in got) == _bag(expected)


def test_validate_lines_matches_brute_force(spark, root):
    files = load_lines(root)
    expected = set()
    for path, rows in files.items():
        service, _ = file_parts(path)
        feed = FEEDS.get(service)
        header = next((r["line"] for r in rows if r["line_no"] == 1), None)
        for r in rows:
            if r["line_no"] == 1:
                continue
            line = r["line"]
            if line.strip() == "":
                reason = "blank"
            elif line == header:
                reason = "repeated_header"
            elif feed is None or len(fields(line)) != len(feed.columns):
                reason = "field_count"
            elif any(v != "" and t.simpleString() != "string" and typed(v, t) is None
                     for v, (_, t) in zip(fields(line), feed.columns)):
                reason = "bad_value"
            else:
                continue
            expected.add((path, r["line_no"], reason))
    got = {tuple(r) for r in jobs.validate_feed_lines_job(spark, root).collect()}
    assert got == expected
    assert {reason for _, _, reason in expected} >= {"blank", "repeated_header", "field_count"}


def test_infer_types_matches_brute_force(spark, root):
    files = load_lines(root)
    expected = set()
    for path, rows in files.items():
        header = next((r["line"] for r in rows if r["line_no"] == 1), None)
        names = fields(header)
        values = {i: [] for i in range(len(names))}
        for _, r in data_rows({path: rows}):
            for i, v in enumerate(fields(r["line"])[: len(names)]):
                if v != "":
                    values[i].append(v)
        for i, name in enumerate(names):
            vs = values[i]
            if vs and all(as_int(v) is not None for v in vs):
                kind = "int"
            elif vs and all(INT.fullmatch(v) for v in vs):
                kind = "bigint"
            elif vs and all(as_double(v) is not None for v in vs):
                kind = "double"
            elif vs and all(as_ts(v) is not None for v in vs):
                kind = "timestamp"
            else:
                kind = "string"
            expected.add((path, i + 1, name, kind))
    got = {tuple(r) for r in jobs.infer_csv_schema_job(spark, root).collect()}
    assert got == expected


def test_odd_lines_are_typed_strictly(spark):
    # Made-up lines for the test: a quoted flag, an int written 1.0, an impossible date,
    # a short line and a long line.
    header = FEEDS["yellow"].header
    good = "2,2024-02-01 10:00:00,2024-02-01 10:10:00,1,1.5,1,\"N\",10,20,1,9.5,0,0.5,1,0,1,12,2.5"
    rows = [
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 1, header),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 2, good),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 3, good.replace(",1,1.5,", ",1.0,1.5,")),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 4, good.replace("02-01 10:00", "02-31 10:00")),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 5, "1,2024-02-01 10:00:00"),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 6, good + ",extra,fields"),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 7, "   "),
        ("yellow/2024/yellow_tripdata_2024-02_0000.csv", 8, header),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = raw_lines.typed_rows(lines, "yellow").collect()
    assert len(got) == 5
    flags = {r["store_and_fwd_flag"] for r in got}
    assert "N" in flags and '"N"' not in flags
    assert sum(1 for r in got if r["passenger_count"] is None) == 2
    assert sum(1 for r in got if r["tpep_pickup_datetime"] is None) == 1
    reasons = {r["line_no"]: r["reason"] for r in raw_lines.validate_lines(lines).collect()}
    assert reasons == {3: "bad_value", 4: "bad_value", 5: "field_count", 6: "field_count",
                       7: "blank", 8: "repeated_header"}


def test_validation_parses_each_line_once_per_feed(spark, capsys):
    lines = read_table(spark, data_root("sf0.01"), "feed_lines")
    raw_lines.classify_lines(lines).explain()
    assert capsys.readouterr().out.count("from_csv") <= 2


def test_reading_one_feed_skips_the_other_in_the_scan(spark):
    lines = read_table(spark, data_root("sf0.001"), "feed_lines")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # Shorter by default: filters are cut.
    try:
        plan = raw_lines.typed_rows(lines, "green")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [x for x in plan.split("\n") if "PushedFilters" in x]
    assert scans and all("StringStartsWith(source_file,green/)" in x for x in scans), plan
