"""The versioned warehouse table: loads, replacements, undoing and interrupted changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart import jobs
from tripmart.operators.revenue import REPORT_COLUMNS
from tripmart.plans import warehouse
from tripmart.plans.workspace import run_folder
from tripmart.sources.tables import REVENUE_PUBLISHED, table_schema

JAN, FEB = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)


def report(spark, *rows):
    """Report rows of zone, month, service and fare."""
    return spark.createDataFrame([(*r, *[None] * 9) for r in rows], table_schema(REVENUE_PUBLISHED))


def content(spark, table):
    return sorted((r[:4] for r in map(tuple, warehouse.read(spark, table).collect())), key=str)


def new(spark, *rows):
    return warehouse.create(spark, f"{run_folder(spark, 'test_warehouse')}/t", report(spark, *rows))


def test_each_mode_replaces_its_rows(spark):
    a, b, none = ("A", JAN, "green", 1.0), ("B", JAN, "green", 2.0), (None, None, "green", 3.0)
    table = new(spark, a, a, b, none, ("A", FEB, "green", 4.0))
    warehouse.publish(spark, table, report(spark, ("A", JAN, "green", 9.0), (None, None, "green", 8.0)), "keys")
    keyed = [("A", FEB, "green", 4.0), ("A", JAN, "green", 9.0), b, (None, None, "green", 8.0)]
    assert content(spark, table) == sorted(keyed, key=str)
    warehouse.publish(spark, table, report(spark, ("C", JAN, "yellow", 7.0)), "months")
    assert content(spark, table) == sorted(
        [("A", FEB, "green", 4.0), ("C", JAN, "yellow", 7.0), (None, None, "green", 8.0)], key=str)
    warehouse.publish(spark, table, report(spark), "all")
    assert content(spark, table) == []
    assert warehouse.read(spark, table).columns == REPORT_COLUMNS
    with pytest.raises(ValueError):
        warehouse.publish(spark, table, report(spark), "some")


def test_undoing_any_load(spark):
    """Every load in turn is undone; the rest is as if that one had never run."""
    loads = [("months", ("A", JAN, "green", 1.0)), ("months", ("B", JAN, "green", 2.0), ("B", FEB, "green", 2.5)),
             ("append", ("A", FEB, "green", 3.0), ("A", FEB, "green", 3.0)), ("months", ("C", JAN, "green", 4.0))]
    start = [("Z", FEB, "green", 0.0), ("Z", JAN, "green", 0.5)]
    for gone in range(len(loads)):
        table, without = new(spark, *start), new(spark, *start)
        numbers = []
        for i, (mode, *rows) in enumerate(loads):
            before = content(spark, table)
            numbers.append(warehouse.publish(spark, table, report(spark, *rows), mode))
            if i != gone:
                warehouse.publish(spark, without, report(spark, *rows), mode)
        warehouse.undo(spark, table, numbers[gone])
        assert content(spark, table) == content(spark, without)
    assert content(spark, table) == before
    with pytest.raises(ValueError):
        warehouse.undo(spark, table, numbers[-1])


@pytest.mark.parametrize("step", ["data", "version"])
def test_interrupted_load_leaves_the_old_table(spark, monkeypatch, step):
    table = new(spark, ("A", JAN, "green", 1.0))
    before, open_reader = content(spark, table), warehouse.read(spark, table)

    def stop(*_):
        raise KeyboardInterrupt

    rows = report(spark, ("B", JAN, "green", 2.0))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        if step == "version":
            patched.setattr(warehouse, "put_text", stop)
        else:
            patched.setattr(warehouse, "_switch", stop)
        warehouse.publish(spark, table, rows, "months")
    assert content(spark, table) == before
    warehouse.publish(spark, table, report(spark, ("C", JAN, "green", 3.0)), "months")
    assert content(spark, table) == [("C", JAN, "green", 3.0)]
    assert [r[3] for r in open_reader.collect()] == [1.0]


def test_backfill_goes_on_where_it_stopped(spark, monkeypatch):
    from tripmart.plans import monthly_batch

    root, out = data_root("sf0.001"), run_folder(spark, "test_backfill")
    table = jobs.new_warehouse(spark, root, out)
    at_first = warehouse.read(spark, table).count()
    whole = [tuple(r) for r in jobs.backfill_monthly_batch_job(
        spark, root, "2023-10", "2024-01", out=f"{out}/a", table=table).collect()]
    total = at_first
    for month, facts, appended, rows in whole:
        total += appended
        assert rows == total and (facts > 0) == (month < dt.date(2024, 1, 1)) and appended <= facts
    assert warehouse.read(spark, table).count() == total
    assert spark.read.parquet(f"{out}/a/fact_trips").count() == 0

    other = jobs.new_warehouse(spark, root, f"{out}/b")
    run, ran = monthly_batch.run_monthly_batch, []

    def twice(*args):
        if len(ran) == 2:
            raise KeyboardInterrupt
        ran.append(args[3])
        return run(*args)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(monthly_batch, "run_monthly_batch", twice)
        jobs.backfill_monthly_batch_job(spark, root, "2023-10", "2024-01", out=f"{out}/b", table=other, job="x")
    again = jobs.backfill_monthly_batch_job(
        spark, root, "2023-10", "2024-01", out=f"{out}/b", table=other, job="x")
    assert [tuple(r) for r in again.collect()] == whole
    assert warehouse.read(spark, other).exceptAll(warehouse.read(spark, table)).count() == 0
    fare = [warehouse.read(spark, t).agg(F.sum("revenue_monthly_fare")).first()[0] for t in (table, other)]
    assert fare[0] == pytest.approx(fare[1])
