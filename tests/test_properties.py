"""Property checks of the strict field parsers, the zone-ID rule and month windows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.functions.months import add_months, month_window, window_months

TEXT = st.text(alphabet="0123456789+-. :eE xTBD", max_size=12)
STAMPS = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(1990, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61))


def py_int(t):
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def py_double(t):
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def py_ts(t):
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t) else None
    except ValueError:
        return None


def py_zone(t):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", t)
    if m and -(2**31) <= int(m.group(1)) < 2**31:
        return int(m.group(1))
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200), st.lists(STAMPS, min_size=20, max_size=60))
def test_parsers_match_python(spark, texts, stamps):
    values = texts + stamps + ["2147483647", "2147483648", "-2147483648", " 7 ", "57 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", C.parse_int("t").alias("i"), C.parse_double("t").alias("d"),
                    C.parse_timestamp("t").alias("ts"), C.zone_id("t").alias("z")).collect()
    for r in got:
        assert r["i"] == py_int(r["t"]), r
        assert r["d"] == py_double(r["t"]), r
        assert r["ts"] == py_ts(r["t"]), r
        assert r["z"] == py_zone(r["t"]), r


@settings(max_examples=20, deadline=None)
@given(st.integers(1990, 2100), st.integers(1, 12), st.integers(-3, 30))
def test_month_window_rules(year, month, n):
    months = window_months(dt.date(year, month, 1), n)
    assert len(months) == max(n, 0)
    assert all(add_months(b, 1) == a for a, b in zip(months, months[1:]))
    if n > 0:
        assert months[0] == dt.date(year, month, 1)


def test_month_window_frame_matches_list(spark):
    got = [r[0] for r in month_window(spark, "2021-01", 3).collect()]
    assert got == [dt.date(2021, 1, 1), dt.date(2020, 12, 1), dt.date(2020, 11, 1)]
    assert month_window(spark, "2021-01", 0).count() == 0


def test_month_start_is_time_zone_free(spark):
    df = spark.createDataFrame([("2020-03-08 02:30:00",), ("2021-01-01 00:00:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [tuple(r) for r in df.select("ts", C.month_start("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = [tuple(r) for r in df.select("ts", C.month_start("ts")).collect()]
    assert ny == utc
    assert ny[0] == (dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 1))


def test_common_columns_of_the_feeds_are_the_unified_columns(spark):
    from tripmart.operators.conform import common_columns, rename_times
    from tripmart.sources.feeds import FEEDS, SHARED_COLUMNS

    frames = {s: spark.createDataFrame([], f.schema) for s, f in FEEDS.items()}
    renamed = [rename_times(frames[s], FEEDS[s]) for s in ("green", "yellow")]
    assert common_columns(*renamed) == SHARED_COLUMNS


def test_sum_beyond_64_bits_is_an_error(spark):
    from tripmart.functions.columns import exact_sum

    big = spark.createDataFrame([(9e16,), (9e16,)], "fare double")
    with pytest.raises(Exception, match="64-bit"):
        big.agg(exact_sum("fare")).collect()
    none = spark.createDataFrame([(None,)], "fare double")
    assert none.agg(exact_sum("fare")).first()[0] is None
