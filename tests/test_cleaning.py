"""Cleaning: nothing is lost, nothing is cleaned twice, and hot copies are spread."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.operators import cleaning
from tripmart.plans.workspace import run_folder
from tripmart.sources.feeds import LANDED_TABLES
from tripmart.sources.tables import table_path


@pytest.fixture(scope="module")
def cleaned(spark):
    """The tables with odd rows, cleaned."""
    feeds = jobs.landed_feeds(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    out = run_folder(spark, "test_cleaning")
    return feeds, out, cleaning.clean_trips(spark, feeds, out)


def test_kept_and_quarantined_rows_are_the_input(spark, cleaned):
    feeds, out, _ = cleaned
    for service, rows in feeds.items():
        clean, set_aside = (spark.read.parquet(table_path(f"{out}/{x}", LANDED_TABLES[service]))
                            for x in ("clean", "quarantine"))
        both = clean.select(*rows.columns).unionByName(set_aside.drop("reason"))
        assert both.exceptAll(rows).count() == 0 and rows.exceptAll(both).count() == 0
        reasons = {r.reason for r in set_aside.select("reason").distinct().collect()}
        assert reasons == {"missing", "impossible", "repeated"}


def test_second_cleaning_changes_nothing(spark, cleaned):
    feeds, out, kept = cleaned
    clean = {s: spark.read.parquet(table_path(f"{out}/clean", t)).drop("copies")
             for s, t in LANDED_TABLES.items()}
    again = cleaning.clean_trips(spark, clean, f"{out}/again")
    assert again.exceptAll(kept).count() == 0 and kept.exceptAll(again).count() == 0
    aside = [spark.read.parquet(table_path(f"{out}/again/quarantine", t)).select("reason")
             for t in LANDED_TABLES.values()]
    assert reduce(DataFrame.union, aside).count() == 0


def test_surplus_copies_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_AT_ONCE", 7)
    counted = spark.createDataFrame([("a", 1), ("b", 2), ("c", 8), ("d", 9), ("e", 100)], "x string, copies long")
    got = cleaning.surplus_copies(counted).groupBy("x").agg(F.count("*")).collect()
    assert dict(map(tuple, got)) == {"b": 1, "c": 7, "d": 8, "e": 99}
