"""Reports from stored monthly sums, and renewing a month's sums after it lands again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck
from tripmart import jobs
from tripmart.operators.revenue import revenue_by_zone_window_sql
from tripmart.plans import landing, monthly_sums
from tripmart.plans.workspace import run_folder


@pytest.fixture(scope="module")
def stored(spark):
    root, path = data_root("sf0.001"), run_folder(spark, "test_sums")
    feeds, zones = jobs.landed_feeds(spark, root), jobs.zone_lookup(spark, root)
    assert len(monthly_sums.store_sums(feeds, zones, path)) == 24
    return feeds, zones, path


def test_any_window_gives_the_report_of_its_trips(spark, stored):
    sums, con = monthly_sums.read_sums(spark, stored[2]), duck(data_root("sf0.001"))
    for end, months, first in (("2023-03", 6, "2022-10-01"), ("2022-02", 4, "2021-11-01"), ("2023-12", 1, "2023-12-01")):
        assert_same_rows(monthly_sums.window_report(sums, end, months), con,
                         revenue_by_zone_window_sql(first, f"{end}-01"))
    assert monthly_sums.window_report(sums, "2020-01", 6).count() == 0


def test_only_months_landed_again_are_renewed(spark, stored):
    feeds, zones, path = stored
    assert monthly_sums.store_sums(feeds, zones, path) == []
    may = dt.date(2022, 5, 1)
    # Every other month changes too, but only May is said to have landed again.
    doubled = {s: t.union(t) for s, t in feeds.items()}
    copy = run_folder(spark, "test_sums_copy")
    monthly_sums.store_sums(feeds, zones, copy)
    assert monthly_sums.store_sums(doubled, zones, copy, ("2022-05",)) == [may]

    def trips(p):
        return dict(monthly_sums.read_sums(spark, p).groupBy("source_month").agg(F.sum("trips")).collect())

    before, after = trips(path), trips(copy)
    assert after.pop(may) == 2 * before.pop(may) and after == before
    # A month that lands again without any trip keeps no old sums.
    emptied = {s: t.where(F.col("source_month") != F.lit(may)) for s, t in feeds.items()}
    monthly_sums.store_sums(emptied, zones, copy, (may,))
    assert trips(copy) == before


def test_the_log_tells_which_months_landed_again(spark, stored):
    feeds, zones, _ = stored
    path, months = run_folder(spark, "test_sums_log"), [dt.date(2022, m, 1) for m in (3, 4, 5)]
    feeds = {s: t.where(F.col("source_month").isin(months)) for s, t in feeds.items()}
    log = landing.log_events(spark, [("green", months[0]), ("yellow", months[1])], "committed", 1, 1)
    assert monthly_sums.store_sums(feeds, zones, path, log=log) == months
    assert monthly_sums.store_sums(feeds, zones, path, log=log) == []
    # April lands again, May for the first time by the log; March is only begun.
    log = log.union(landing.log_events(spark, [("green", months[1]), ("green", months[2])], "committed", 2, 9))
    log = log.union(landing.log_events(spark, [("green", months[0])], "started", 3, 20))
    assert monthly_sums.store_sums(feeds, zones, path, log=log) == months[1:]
    assert monthly_sums.store_sums(feeds, zones, path, log=log) == []


def test_windows_of_one_month_add_up_to_the_flagship(spark, stored):
    feeds, _, path = stored
    sums, ends = monthly_sums.read_sums(spark, path), monthly_sums.landed_file_months(feeds)
    single = monthly_sums.trailing_revenue(sums, ends, 1).agg(F.sum("fare"), F.sum("trips")).first()
    report = jobs.revenue_by_zone_job(spark, data_root("sf0.001")).agg(F.sum("revenue_monthly_fare")).first()
    assert single[0] == pytest.approx(report[0])
    with pytest.raises(ValueError):
        monthly_sums.trailing_revenue(sums, ends, 0)
