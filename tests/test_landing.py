"""Landing protocol: reruns, interruptions, month replacement and even file spreads."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart.plans import landing, publish
from tripmart.plans.workspace import run_folder
from tripmart.sources.tables import read_table, table_path


def _setup(spark, name):
    root = data_root("sf0.01")
    out = run_folder(spark, name)
    log_path = publish.copy_table(spark, table_path(root, "landing_log"), f"{out}/landing_log")
    return root, out, log_path, read_table(spark, root, "feed_lines")


def test_rerun_lands_nothing_and_interruption_is_relanded(spark):
    root, out, log_path, lines = _setup(spark, "test_landing_rerun")
    first = {(r[0], r[1]): r[2] for r in
             landing.land_new_files(spark, lines, log_path, f"{out}/landed").collect()}
    assert ("yellow", dt.date(2024, 1, 1)) in first      # started, never committed
    assert ("yellow", dt.date(2023, 12, 1)) not in first  # already committed
    assert landing.land_new_files(spark, lines, log_path, f"{out}/landed").count() == 0
    # Simulate a run that started re-landing green 2024-02 and stopped before committing.
    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    last = log.agg(F.max("run_id"), F.max("log_id")).first()
    landing.log_events(spark, [("green", dt.date(2024, 2, 1))], "started", last[0] + 1,
                       last[1] + 1).write.mode("append").parquet(log_path)
    again = landing.land_new_files(spark, lines, log_path, f"{out}/landed").collect()
    assert [(r[0], r[1], r[2]) for r in again] == [
        ("green", dt.date(2024, 2, 1), first[("green", dt.date(2024, 2, 1))])]
    landed = landing.read_landed(spark, f"{out}/landed", "green")
    assert landed.count() == sum(v for (s, _), v in first.items() if s == "green")
    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    assert log.select("log_id").distinct().count() == log.count()
    assert landing.interrupted_landings(log).where("service_type = 'green'").count() == 0


def test_convert_month_replaces_only_that_month(spark):
    root, out, _, lines = _setup(spark, "test_convert_month")
    landed_root = f"{out}/landed"
    jan = landing.convert_month(spark, lines, "green", "2024-01", landed_root).count()
    feb = landing.convert_month(spark, lines, "green", "2024-02", landed_root).count()
    again = landing.convert_month(spark, lines, "green", "2024-02", landed_root).count()
    table = landing.read_landed(spark, landed_root, "green")
    counts = {r[0]: r[1] for r in table.groupBy("source_month").count().collect()}
    assert counts == {dt.date(2024, 1, 1): jan, dt.date(2024, 2, 1): feb} and again == feb


def test_spread_into_files_is_even_and_keeps_rows(spark):
    root = data_root("sf0.01")
    out = run_folder(spark, "test_spread")
    table = table_path(f"{out}/landed", "yellow_trips")
    yellow = read_table(spark, root, "yellow_trips")
    path = landing.write_month_files(yellow, table, "2023-01", 12)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    sizes = [pq.ParquetFile(os.path.join(path, f)).metadata.num_rows for f in files]
    assert len(files) == 12 and max(sizes) - min(sizes) <= 1
    back = spark.read.parquet(table).where("source_month = DATE'2023-01-01'")
    month = yellow.where("source_month = DATE'2023-01-01'")
    assert back.exceptAll(month.select(*back.columns)).count() == 0
    assert month.select(*back.columns).exceptAll(back).count() == 0


def test_single_file_export_and_create_only_save(spark):
    import pytest

    from tripmart import jobs

    root = data_root("sf0.01")
    out = run_folder(spark, "test_exports")
    fact = jobs.fact_trips_job(spark, root)
    publish.sink_single_file(fact, f"{out}/single")
    files = [f for f in os.listdir(f"{out}/single") if f.endswith(".parquet")]
    assert len(files) == 1
    assert spark.read.parquet(f"{out}/single").count() == fact.count()
    publish.sink_create_only(fact.limit(1), f"{out}/once")
    with pytest.raises(Exception, match="already exists"):
        publish.sink_create_only(fact.limit(1), f"{out}/once")


def test_single_file_is_copied_from_compact_parts(spark):
    zone = F.concat(F.lit("a long zone name that many trips share "), F.col("id") % 5)
    rows = spark.range(0, 40_000, 1, 4).select("id", zone.alias("zone"))
    one = publish.in_one_partition(rows)
    # The parts are written in parallel, and no row goes through a shuffle.
    assert len(one.inputFiles()) == 4 and one.rdd.getNumPartitions() == 1
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    out = run_folder(spark, "test_single_file")
    for some in (rows, rows.where("id < 0")):
        publish.sink_single_file(some, out)
        assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
        back = spark.read.parquet(out)
        assert back.count() == some.count() and back.exceptAll(some).count() == 0


def test_batch_from_delivery_reports_the_landed_lines(spark):
    from tripmart import jobs
    from tripmart.operators.conform import unify_trips
    from tripmart.operators.revenue import revenue_by_zone
    from tripmart.sources import raw_lines

    root = data_root("sf0.01")
    got = jobs.monthly_batch_from_delivery_job(spark, root)
    lines = read_table(spark, root, "feed_lines")
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    parsed = {s: raw_lines.typed_rows(lines, s).where(F.col("source_month").isin(months))
              for s in ("yellow", "green")}
    expected = revenue_by_zone(unify_trips(parsed), jobs.zone_lookup(spark, root))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_publish_twice_doubles_and_catalog_append(spark, tmp_path):
    from tripmart import jobs

    root = data_root("sf0.01")
    out = run_folder(spark, "test_publish")
    report = jobs.window_report(spark, root, "2023-03", 6, out)
    n = report.count()
    table = publish.copy_table(spark, table_path(root, "revenue_published"), f"{out}/wh")
    before = spark.read.parquet(table).count()
    first = publish.publish_append(spark, report, table).first()
    second = publish.publish_append(spark, report, table).first()
    assert (first["rows_appended"], first["table_rows"]) == (n, before + n)
    assert (second["rows_appended"], second["table_rows"]) == (n, before + 2 * n)
    name = f"revenue_published_{os.getpid()}"
    c1 = publish.publish_append_catalog(spark, report, name, str(tmp_path / name)).first()
    c2 = publish.publish_append_catalog(spark, report, name, str(tmp_path / name)).first()
    assert (c1["table_rows"], c2["table_rows"]) == (n, 2 * n)
    spark.sql(f"DROP TABLE {name}")


def test_quarantine_and_land_partition_the_data_lines(spark):
    from tripmart.sources import raw_lines

    root = data_root("sf0.01")
    out = run_folder(spark, "test_quarantine")
    lines = read_table(spark, root, "feed_lines")
    landing.quarantine_and_land(spark, lines, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    data = raw_lines.data_lines(lines)
    bad_data = data.join(bad.select("source_file", "line_no"), ["source_file", "line_no"])
    landed = sum(landing.read_landed(spark, f"{out}/landed", s).count() for s in ("yellow", "green"))
    assert landed == data.count() - bad_data.count() > 0
    assert bad.where("reason = 'bad_value'").count() > 0


def test_strict_landing_refuses_mismatched_files_and_lands_the_rest(spark, caplog):
    root, out, log_path, lines = _setup(spark, "test_strict_headers")
    plain = landing.land_new_files(spark, lines, publish.copy_table(
        spark, log_path, f"{out}/plain_log"), f"{out}/plain")
    strict = landing.land_new_files(spark, lines, log_path, f"{out}/landed", strict_headers=True)
    refused = {(r[1], r[2]) for r in landing.refused_files(lines).collect()}
    assert ("green", dt.date(2024, 3, 1)) in refused
    assert "green_tripdata_2024-03_0000" in caplog.text
    expected = {tuple(r) for r in plain.collect() if (r[0], r[1]) not in refused}
    assert {tuple(r) for r in strict.collect()} == expected and expected


# Made-up deliveries: a header, then the given data lines.
def _delivery(spark, lines, service, month, rows):
    header = lines.where(F.col("source_file").startswith(service)
                         & (F.col("line_no") == 1)).first().asDict()
    name = f"{service}/{service}_tripdata_{month}_0000.csv"
    text = next(c for c in lines.columns if c not in ("source_file", "line_no"))
    return spark.createDataFrame(
        [{**header, "source_file": name, "line_no": i + 1, text: value}
         for i, value in enumerate([header[text], *rows])], lines.schema)


def test_month_redelivered_without_data_lines_is_emptied(spark):
    root, out, log_path, lines = _setup(spark, "test_empty_month")
    landed, jan = f"{out}/landed", dt.date(2024, 1, 1)
    full = _delivery(spark, lines, "yellow", "2024-01", ["2,2024-01-05 10:00:00"] * 3)
    empty = _delivery(spark, lines, "yellow", "2024-01", [])
    assert landing.convert_month(spark, full, "yellow", jan, landed).count() == 3
    assert landing.convert_month(spark, empty, "yellow", jan, landed).count() == 0
    assert landing.convert_month(spark, full, "yellow", jan, landed).count() == 3
    # The log holds the month as started only, so a landing run takes it up again.
    run = landing.land_new_files(spark, empty, log_path, landed)
    assert [tuple(r) for r in run.collect()] == [("yellow", jan, 0)]
    assert landing.read_landed(spark, landed, "yellow").count() == 0
    assert landing.land_new_files(spark, full, log_path, landed).count() == 0


def test_reconciliation_counts_header_only_deliveries(spark):
    root, _, _, lines = _setup(spark, "test_header_only")
    feeds = {"yellow": read_table(spark, root, "yellow_trips")}
    got = landing.redelivery_reconciliation(
        _delivery(spark, lines, "yellow", "2023-01", []), feeds).collect()
    rows = feeds["yellow"].where("source_month = DATE'2023-01-01'").count()
    assert [tuple(r) for r in got] == [("yellow", dt.date(2023, 1, 1), rows, 0, -rows)]


def test_new_log_events_sort_after_logged_ones(spark):
    later = dt.datetime(2999, 1, 1)
    event = landing.log_events(spark, [("green", dt.date(2024, 1, 1))], "started", 1, 1, later)
    assert event.first()["logged_at"] == later


def test_lasting_targets_are_updated_in_place(spark):
    from tripmart import jobs

    root, out, log_path, _ = _setup(spark, "test_lasting")
    assert jobs.land_new_feed_files_job(spark, root, log_path, f"{out}/landed").count() > 0
    assert jobs.land_new_feed_files_job(spark, root, log_path, f"{out}/landed").count() == 0
    table = publish.copy_table(spark, table_path(root, "revenue_published"), f"{out}/wh")
    before = spark.read.parquet(table).count()
    for run in (1, 2):
        report = jobs.monthly_revenue_batch_job(spark, root, out=f"{out}/batch", table=table)
        rows = report.count()
        assert spark.read.parquet(table).count() == before + run * rows


def test_missing_months_window_edges(spark):
    log = read_table(spark, data_root("sf0.01"), "landing_log")
    assert landing.missing_months(spark, log, "2024-01", 0).count() == 0
    got = {(r[0], r[1]) for r in landing.missing_months(spark, log, "2024-01", 3).collect()}
    # 2023-11 and 2023-12 end committed for both feeds (green 2023-11 was committed
    # after its interrupted run); yellow 2024-01 only started; green 2024-01 never ran.
    assert got == {("yellow", dt.date(2024, 1, 1)), ("green", dt.date(2024, 1, 1))}


def test_multi_partition_report_arrives_whole_and_n_files_sink(spark):
    from tripmart import jobs

    root = data_root("sf0.01")
    out = run_folder(spark, "test_multi_file_publish")
    report = jobs.window_report(spark, root, "2023-03", 6, out)
    spread = f"{out}/spread_report"
    publish.sink_n_files(report, spread, 5)
    files = [f for f in os.listdir(spread) if f.endswith(".parquet")]
    assert len(files) == 5
    table = publish.copy_table(spark, table_path(root, "revenue_published"), f"{out}/wh")
    before = spark.read.parquet(table).count()
    result = publish.publish_append(spark, spark.read.parquet(spread), table).first()
    assert result["table_rows"] == before + report.count() == before + result["rows_appended"]
    assert spark.read.parquet(table).exceptAll(report).count() == before
