"""The monthly batch: landed feeds of a month window to fact, report and warehouse.

1. Read only the window's file months of each landed feed (partition pruning
   on ``source_month``; pickup time never selects rows).
2. Unify the feeds and attach pickup and drop-off zones (two broadcast joins).
3. Write the trip fact (enriched trips without location IDs), replacing the
   previous fact, in parallel.
4. Compute the revenue report from the written fact and write it, replacing
   the previous report.
5. Append every report row to the warehouse table and report the rows
   appended and the table's total.

The report is computed from the fact just written, so the feeds are scanned
and joined once per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.months import add_months, as_month, window_bounds
from tripmart.operators.conform import unify_trips
from tripmart.operators.revenue import revenue_by_zone_from_enriched
from tripmart.operators.zones import fact_trips
from tripmart.plans import warehouse
from tripmart.plans.publish import publish_append, sink_overwrite


@dataclass
class BatchResult:
    fact_path: str
    report_path: str
    fact_rows: int
    rows_appended: int
    table_rows: int
    report: DataFrame


def window_filter(feeds: dict[str, DataFrame], end: dt.date | str,
                  months: int) -> dict[str, DataFrame]:
    """Each feed restricted to the file months of the window (never pickup time)."""
    first, last = window_bounds(end, months)
    cond = F.col("source_month").between(F.lit(first), F.lit(last))
    return {s: df.where(cond) for s, df in feeds.items()}


def run_monthly_batch(spark: SparkSession, feeds: dict[str, DataFrame], zones: DataFrame,
                      end: dt.date | str, months: int, out_root: str,
                      warehouse_table: str, notes: dict | None = None) -> BatchResult:
    """Run the batch for the ``months`` file months ending at ``end``.

    ``warehouse_table`` is a table of ``plans.warehouse``, whose load takes ``notes`` and
    the run's figures, or a plain Parquet dataset.
    """
    out_root = out_root.rstrip("/")
    fact_path = f"{out_root}/fact_trips"
    report_path = f"{out_root}/revenue_zones"
    trips = unify_trips(window_filter(feeds, end, months))
    sink_overwrite(fact_trips(trips, zones), fact_path)
    fact = spark.read.parquet(fact_path)
    sink_overwrite(revenue_by_zone_from_enriched(fact), report_path)
    report = spark.read.parquet(report_path)
    if not warehouse.exists(spark, warehouse_table):
        rows_appended, table_rows = publish_append(spark, report, warehouse_table).first()
        return BatchResult(fact_path, report_path, fact.count(), rows_appended, table_rows, report)
    figures = {"fact_rows": fact.count(), "rows_appended": report.count()}
    figures["table_rows"] = warehouse.read(spark, warehouse_table).count() + figures["rows_appended"]
    warehouse.publish(spark, warehouse_table, report, notes=(notes or {}) | figures)
    return BatchResult(fact_path, report_path, **figures, report=report)


def backfill(spark: SparkSession, feeds: dict[str, DataFrame], zones: DataFrame,
             first: dt.date | str, last: dt.date | str, months: int, out_root: str,
             warehouse_table: str, job: str | None = None) -> DataFrame:
    """Run the monthly batch for every end month from ``first`` to ``last``, oldest first.

    All runs replace the fact and report below ``out_root`` and append to the same table of
    ``plans.warehouse``.  Returns ``end_month``, ``fact_rows``, ``rows_appended`` and
    ``table_rows`` of each run.  A stopped backfill goes on where it stopped if it is
    started again under the same ``job`` name; otherwise everything is appended again.
    """
    done = {x.notes["end_month"]: x.notes for x in warehouse.loads(spark, warehouse_table)
            if job and x.notes.get("job") == job}
    month, last = as_month(first), as_month(last)
    rows = []
    while month <= last:
        run = done.get(month.isoformat())
        if run is None:
            notes = {"job": job, "end_month": month.isoformat()}
            run = vars(run_monthly_batch(spark, feeds, zones, month, months, out_root,
                                         warehouse_table, notes))
        rows.append((month, run["fact_rows"], run["rows_appended"], run["table_rows"]))
        month = add_months(month, 1)
    return spark.createDataFrame(
        rows, "end_month date, fact_rows bigint, rows_appended bigint, table_rows bigint")


def run_from_delivery(spark: SparkSession, lines: DataFrame, landed: dict[str, DataFrame],
                      zones: DataFrame, log_path: str, end: dt.date | str, months: int,
                      out_root: str, warehouse_table: str) -> BatchResult:
    """Land newly delivered months, then run the batch over the window.

    Months landed by this run are read from ``<out_root>/landed``; every other
    month comes from the existing landed tables ``landed``, so a month is
    never counted from both.
    """
    from tripmart.plans.landing import land_new_files, read_landed

    landed_root = f"{out_root.rstrip('/')}/landed"
    new = [(r["service_type"], r["source_month"])
           for r in land_new_files(spark, lines, log_path, landed_root).collect()]
    feeds = {}
    for service, df in landed.items():
        fresh = [m for s, m in new if s == service]
        if not fresh:
            feeds[service] = df
            continue
        old = df.where(~F.col("source_month").isin(fresh))
        fresh_rows = read_landed(spark, landed_root, service).select(*df.columns)
        feeds[service] = old.unionByName(fresh_rows)
    return run_monthly_batch(spark, feeds, zones, end, months, out_root, warehouse_table)
