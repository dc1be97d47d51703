"""Ready-to-run jobs: each takes a session and a table root and returns a DataFrame.

A table root is a folder holding the landed tables by name (see
``tripmart.sources.tables``).  Jobs that write (landing, publishing, exports,
streams) write under a fresh run folder inside the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.  Parameters
default to the standard reporting window: six months ending 2023-03.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.months import window_bounds
from tripmart.operators import (
    analytics,
    audits,
    cleaning,
    fares,
    profile,
    reconcile,
    revenue,
    shared_rides,
    under_way,
    zones,
)
from tripmart.operators.conform import dedupe_trips, unify_all_columns, unify_trips
from tripmart.plans import checked_landing, landing, monthly_sums, publish, warehouse
from tripmart.plans.monthly_batch import backfill, run_monthly_batch
from tripmart.plans.restatement import restate_months
from tripmart.plans.workspace import run_folder
from tripmart.sources import raw_lines
from tripmart.sources.tables import (
    FEED_LINES,
    GREEN_TRIPS,
    LANDING_LOG,
    REVENUE_PUBLISHED,
    TAXI_ZONES,
    YELLOW_TRIPS,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

STANDARD_END = dt.date(2023, 3, 1)
STANDARD_MONTHS = 6


def landed_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Both landed feed tables under ``root``, keyed by service."""
    return {"green": read_table(spark, root, GREEN_TRIPS),
            "yellow": read_table(spark, root, YELLOW_TRIPS)}


def window_feeds(spark: SparkSession, root: str, end: dt.date, months: int) -> dict[str, DataFrame]:
    """Landed feeds restricted to the file months of a trailing window.

    The filter is on ``source_month`` (the file's month), never on pickup
    time; on month-partitioned tables it prunes whole partitions.
    """
    first, last = window_bounds(end, months)
    cond = F.col("source_month").between(F.lit(first), F.lit(last))
    return {s: df.where(cond) for s, df in landed_feeds(spark, root).items()}


def trips(spark: SparkSession, root: str) -> DataFrame:
    """The unified trips of all months."""
    return unify_trips(landed_feeds(spark, root))


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as stored: every column text."""
    return read_table(spark, root, TAXI_ZONES)


# --- conform and enrich ------------------------------------------------------

def unify_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Both landed feeds as one trip table: shared columns in one order plus the service tag."""
    return trips(spark, root)


def unify_all_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Both landed feeds stacked by name with every column either has.

    Green's extra fields are null on yellow rows.
    """
    return unify_all_columns(landed_feeds(spark, root))


def dedupe_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Unified trips after dropping exact repeats within each landed table."""
    return dedupe_trips(landed_feeds(spark, root))


def join_pickup_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Unified trips with the pickup zone's borough, name and service zone."""
    return zones.join_pickup_zone(trips(spark, root), zone_lookup(spark, root))


def join_both_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Unified trips enriched in both zone roles; only trips matching both survive."""
    return zones.join_both_zones(trips(spark, root), zone_lookup(spark, root))


def count_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service before any zone join."""
    return revenue.count_by_service(trips(spark, root))


def filter_vendor_job(spark: SparkSession, root: str, vendor: int = 2) -> DataFrame:
    """Yellow trips of one vendor: pickup time (twice) and both location IDs."""
    yellow = read_table(spark, root, YELLOW_TRIPS)
    return yellow.where(F.col("VendorID") == vendor).select(
        "tpep_pickup_datetime", F.col("tpep_pickup_datetime").alias("tpep_pickup_datetime_2"),
        "PULocationID", "DOLocationID")


# DuckDB: yellow trips of vendor 2, pickup time twice and both location IDs.
FILTER_VENDOR_SQL = """
SELECT tpep_pickup_datetime, tpep_pickup_datetime AS tpep_pickup_datetime_2, PULocationID,
  DOLocationID
FROM yellow_trips WHERE VendorID = 2
"""


def preview_rows_job(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The first ``n`` rows of the yellow table, in no defined order."""
    return read_table(spark, root, YELLOW_TRIPS).limit(n)


# --- reports -----------------------------------------------------------------

def revenue_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: monthly revenue by pickup zone name, pickup month and service, all months."""
    return revenue.revenue_by_zone(trips(spark, root), zone_lookup(spark, root))


def revenue_by_dropoff_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by drop-off zone name over trips matching both zones."""
    return revenue.revenue_by_dropoff_zone(trips(spark, root), zone_lookup(spark, root))


def revenue_by_service_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by the pickup zone's service zone over trips matching both zones."""
    return revenue.revenue_by_service_zone(trips(spark, root), zone_lookup(spark, root))


def sql_count_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service, answered in SQL over the session view ``trips_data``."""
    return revenue.sql_count_by_service(spark, trips(spark, root))


def sql_revenue_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report answered in SQL over the enriched trips as view ``trips_data``."""
    enriched = zones.join_both_zones(trips(spark, root), zone_lookup(spark, root))
    return revenue.sql_revenue_by_zone(spark, enriched)


# --- audits ------------------------------------------------------------------

def trip_quality_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality rule counts per feed and file month."""
    return audits.trip_quality_audit(landed_feeds(spark, root), zone_lookup(spark, root))


def late_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per feed, file and pickup month."""
    return audits.late_trips(landed_feeds(spark, root))


def exact_duplicate_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and surplus copies per feed and file month."""
    return audits.exact_duplicate_trips(landed_feeds(spark, root))


def zone_lookup_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the zone lookup: repeated, non-numeric or untidy IDs and missing names."""
    return audits.zone_lookup_audit(zone_lookup(spark, root))


def unmatched_zone_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips the zone joins would drop, by service, role and location ID."""
    return audits.unmatched_zone_trips(trips(spark, root), zone_lookup(spark, root))


def total_amount_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose total differs from the sum of their charges, per feed and file month."""
    return audits.total_amount_mismatch(landed_feeds(spark, root))


def refund_trips_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Refund trips (negative totals) and their amount per service and pickup month."""
    return audits.refund_trips_by_month(trips(spark, root))


def congestion_charge_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Congestion surcharge charged, collected and missing per feed and file month."""
    return audits.congestion_charge_summary(landed_feeds(spark, root))


def clean_trips_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trips fit for analysis; ``out`` takes the clean tables and the quarantine.

    By default both go to a fresh folder.
    """
    return cleaning.clean_trips(spark, landed_feeds(spark, root), out or run_folder(spark, "clean_trips"))


def published_report_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Months of the warehouse revenue table that are lost, repeated or out of date."""
    return reconcile.published_report_check(
        revenue_by_zone_job(spark, root), read_table(spark, root, REVENUE_PUBLISHED))


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and most frequent values and the range of every landed column."""
    return profile.column_profile({t: read_table(spark, root, t) for t in profile.PROFILED})


def unusual_fares_job(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    """Trips charged more than ``factor`` times the usual fare of their route."""
    return fares.unusual_fares(trips(spark, root), factor)


# --- analytics ---------------------------------------------------------------

def revenue_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips, fare and total by pickup borough and service."""
    return analytics.revenue_by_borough(trips(spark, root), zone_lookup(spark, root))


def od_zone_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and fare between pickup and drop-off zone names."""
    return analytics.od_zone_matrix(trips(spark, root), zone_lookup(spark, root))


def daily_trips_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, fare and total per service by pickup date."""
    return analytics.daily_trips_by_service(trips(spark, root))


def hourly_demand_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips by weekday and hour of pickup, per service."""
    return analytics.hourly_demand_profile(trips(spark, root))


def trip_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Duration count, mean, min, max and exact lower median per feed and file month."""
    return analytics.trip_duration_stats(landed_feeds(spark, root))


def tip_rate_by_payment_job(spark: SparkSession, root: str) -> DataFrame:
    """Tips as a share of fares per service and payment type."""
    return analytics.tip_rate_by_payment(trips(spark, root))


def top_zones_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten pickup zones with the highest fare revenue per service and month."""
    return analytics.top_zones_by_revenue(revenue_by_zone_job(spark, root))


def month_over_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Fare change against the preceding calendar month per zone and service."""
    return analytics.month_over_month_revenue(revenue_by_zone_job(spark, root))


def cumulative_revenue_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Running fare total over months per zone and service."""
    return analytics.cumulative_revenue_by_zone(revenue_by_zone_job(spark, root))


def peak_trips_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    """Greatest number of trips under way at once, per service and day."""
    return under_way.peak_trips_under_way(trips(spark, root))


def shared_ride_potential_job(spark: SparkSession, root: str, wait_minutes: float = 5) -> DataFrame:
    """Rides saved per route if two trips that start close together shared one cab."""
    return shared_rides.shared_ride_potential(dedupe_trips_job(spark, root), wait_minutes)


def revenue_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Fare revenue by borough, zone and month with borough subtotals and a grand total."""
    return analytics.revenue_rollup(trips(spark, root), zone_lookup(spark, root))


def zone_rank_in_borough_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of pickup zones by monthly trips within their borough."""
    return analytics.zone_rank_in_borough(trips(spark, root), zone_lookup(spark, root))


def vendor_month_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fare and trip share per vendor for each feed and file month."""
    return analytics.vendor_month_summary(landed_feeds(spark, root))


def airport_trip_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips starting or ending at an airport zone per service and pickup month."""
    return analytics.airport_trip_share(trips(spark, root), zone_lookup(spark, root))


def average_speed_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Average speed (miles per hour) per service and pickup hour."""
    return analytics.average_speed_by_hour(trips(spark, root))


def flat_fare_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Flat-fare (rate code 2) trips and fares per service and pickup month."""
    return analytics.flat_fare_trips(trips(spark, root))


def passenger_count_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips by passenger count per service."""
    return analytics.passenger_count_distribution(trips(spark, root))


def revenue_cube_service_payment_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fares for every subset of service, payment type and vendor."""
    return analytics.revenue_cube_service_payment(trips(spark, root))


# --- raw delivered files -----------------------------------------------------

def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines of the delivered feed files."""
    return read_table(spark, root, FEED_LINES)


def scan_csv_window_job(spark: SparkSession, root: str, service: str = "yellow",
                        end: str = "2024-03", months: int = 3) -> DataFrame:
    """Typed rows of one feed's delivered files over a trailing month window."""
    return landing.scan_window(feed_lines(spark, root), service, end, months)


def infer_csv_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Column types inferred from all data lines of each delivered file."""
    return raw_lines.infer_types(feed_lines(spark, root))


def feed_file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: feed, month, compression, header check and line counts."""
    return raw_lines.file_inventory(feed_lines(spark, root))


def header_schema_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Header fields that differ from the feed's declared column at their position.

    Lands the open months in a fresh area without those that a differing file belongs to.
    """
    land_new_feed_files_job(spark, root, strict_headers=True)
    return raw_lines.header_mismatches(feed_lines(spark, root))


def validate_feed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine failing lines with their reason and land only the passing lines."""
    out = run_folder(spark, "validate_feed_lines")
    landing.quarantine_and_land(spark, feed_lines(spark, root), out)
    return spark.read.parquet(f"{out}/quarantine")


def redelivery_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered data lines against already-landed rows for re-delivered months."""
    return landing.redelivery_reconciliation(feed_lines(spark, root), landed_feeds(spark, root))


# --- landing -----------------------------------------------------------------

def landing_log(spark: SparkSession, root: str) -> DataFrame:
    """The landing job's started/committed events."""
    return read_table(spark, root, LANDING_LOG)


def interrupted_landings_job(spark: SparkSession, root: str) -> DataFrame:
    """Service months whose latest landing event is 'started' (never committed)."""
    return landing.interrupted_landings(landing_log(spark, root))


def missing_months_job(spark: SparkSession, root: str, end: str = "2024-03",
                       months: int = 6) -> DataFrame:
    """Months of a trailing window that are not landed yet, per feed."""
    return landing.missing_months(spark, landing_log(spark, root), end, months)


def land_new_feed_files_job(spark: SparkSession, root: str, log_path: str | None = None,
                            landed_root: str | None = None,
                            strict_headers: bool = False) -> DataFrame:
    """Land every delivered month not yet committed.

    ``log_path`` and ``landed_root`` name the lasting landing log and landed tables to
    update.  By default the run works on a copy of the table root's log and a fresh
    landing area, so that the root's tables are never written.
    """
    out = run_folder(spark, "land_new_feed_files")
    log_path = log_path or publish.copy_table(
        spark, table_path(root, LANDING_LOG), f"{out}/landing_log")
    return landing.land_new_files(spark, feed_lines(spark, root), log_path,
                                  landed_root or f"{out}/landed", strict_headers)


def land_by_parallel_runs_job(spark: SparkSession, root: str, runs: int = 3, patience: float = 6 * 3600,
                              log_path: str | None = None, landed_root: str | None = None) -> DataFrame:
    """Several landing runs that start together and land each open month exactly once.

    A month that another run began less than ``patience`` seconds ago is left to it.
    """
    out = run_folder(spark, "land_by_parallel_runs")
    log_path = log_path or publish.copy_table(
        spark, table_path(root, LANDING_LOG), f"{out}/landing_log")
    return landing.land_in_parallel(spark, feed_lines(spark, root), log_path,
                                    landed_root or f"{out}/landed", runs, patience)


def land_checked_months_job(spark: SparkSession, root: str, log_path: str | None = None,
                            landed_root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land new months whose files have the declared columns; hold the others back.

    The paths name the lasting log, landed tables and quarantine of bad lines to update; by
    default the run works on a copy of the log and fresh tables.
    """
    out = run_folder(spark, "land_checked_months")
    log_path = log_path or publish.copy_table(
        spark, table_path(root, LANDING_LOG), f"{out}/landing_log")
    return checked_landing.land_checked_months(
        spark, feed_lines(spark, root), log_path, landed_root or f"{out}/landed",
        quarantine or f"{out}/quarantine")


def restate_redelivered_months_job(spark: SparkSession, root: str, log_path: str | None = None,
                                   landed_root: str | None = None,
                                   report_path: str | None = None) -> DataFrame:
    """Replace months that were delivered again, and show how every revenue figure changes.

    The paths name the lasting log, the landed tables (by month) and the revenue report to
    update; by default the run works on copies.
    """
    out = run_folder(spark, "restate_redelivered_months")
    log_path = log_path or publish.copy_table(
        spark, table_path(root, LANDING_LOG), f"{out}/landing_log")
    landed_root = landed_root or landing.copy_landed(landed_feeds(spark, root), f"{out}/landed")
    return restate_months(spark, feed_lines(spark, root), log_path, landed_root,
                          zone_lookup(spark, root), report_path or f"{out}/revenue_zones")


def landing_month_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per service month, the runs that landed it or tried to, with start and commit times."""
    return landing.month_history(landing_log(spark, root))


def convert_month_overwrite_job(spark: SparkSession, root: str, service: str = "green",
                                month: str = "2024-02") -> DataFrame:
    """Parse one delivered month of one feed and replace that month of its landed table."""
    out = run_folder(spark, "convert_month_overwrite")
    return landing.convert_month(spark, feed_lines(spark, root), service, month, f"{out}/landed")


def spread_into_n_files_job(spark: SparkSession, root: str, month: str = "2023-01",
                            files: int = 12) -> DataFrame:
    """Rewrite one landed month as a chosen number of evenly sized files."""
    out = run_folder(spark, "spread_into_n_files")
    table = table_path(f"{out}/landed", YELLOW_TRIPS)
    landing.write_month_files(read_table(spark, root, YELLOW_TRIPS), table, month, files)
    month_value = landing.as_month(month)
    return spark.read.parquet(table).where(F.col("source_month") == F.lit(month_value))


# --- facts, reports and publishing ---------------------------------------------

def fact_trips_job(spark: SparkSession, root: str, end: dt.date | str = STANDARD_END,
                   months: int = STANDARD_MONTHS) -> DataFrame:
    """The trip fact of a file-month window, written as Parquet and read back."""
    out = run_folder(spark, "fact_trips")
    trips_w = unify_trips(window_feeds(spark, root, landing.as_month(end), months))
    path = f"{out}/fact_trips"
    publish.sink_overwrite(zones.fact_trips(trips_w, zone_lookup(spark, root)), path)
    return spark.read.parquet(path)


def fact_single_file_export_job(spark: SparkSession, root: str,
                                end: dt.date | str = STANDARD_END,
                                months: int = STANDARD_MONTHS) -> DataFrame:
    """The trip fact of a file-month window exported as exactly one Parquet file."""
    out = run_folder(spark, "fact_single_file_export")
    trips_w = unify_trips(window_feeds(spark, root, landing.as_month(end), months))
    path = f"{out}/fact_trips"
    publish.sink_single_file(zones.fact_trips(trips_w, zone_lookup(spark, root)), path)
    return spark.read.parquet(path)


def trailing_revenue_by_zone_job(spark: SparkSession, root: str, months: int = 6,
                                 sums: str | None = None,
                                 landed_again: tuple[dt.date | str, ...] = ()) -> DataFrame:
    """Revenue per pickup zone over the ``months`` file months up to each landed month.

    ``sums`` names the lasting table of monthly sums.  Only months that it lacks, that
    landed again by the landing log, or that ``landed_again`` names are read from the trips.
    By default a fresh table is filled.
    """
    feeds, sums = landed_feeds(spark, root), sums or run_folder(spark, "monthly_sums")
    monthly_sums.store_sums(feeds, zone_lookup(spark, root), sums, landed_again,
                            read_table(spark, root, LANDING_LOG))
    return monthly_sums.trailing_revenue(
        monthly_sums.read_sums(spark, sums), monthly_sums.landed_file_months(feeds), months)


def revenue_by_zone_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pickup zone, service and hour of day, to size peak-hour supply."""
    return revenue.revenue_by_zone_hour(trips(spark, root), zone_lookup(spark, root))


def revenue_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    """The by-location report, saved once (the save fails if the target exists)."""
    out = run_folder(spark, "revenue_by_location")
    publish.sink_create_only(revenue.revenue_by_location(trips(spark, root)), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def revenue_with_zone_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The by-location report with pickup borough and zone name, saved once."""
    out = run_folder(spark, "revenue_with_zone_names")
    report = revenue.revenue_by_location(trips(spark, root))
    named = zones.revenue_with_zone_names(report, zone_lookup(spark, root))
    publish.sink_create_only(named, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _warehouse_copy(spark: SparkSession, root: str, out: str) -> str:
    source = table_path(root, REVENUE_PUBLISHED)
    return publish.copy_table(spark, source, f"{out}/revenue_published")


def window_report(spark: SparkSession, root: str, end: dt.date | str, months: int,
                  out: str) -> DataFrame:
    """The flagship report over a file-month window, written once under ``out``."""
    trips_w = unify_trips(window_feeds(spark, root, landing.as_month(end), months))
    path = f"{out}/revenue_zones"
    publish.sink_overwrite(revenue.revenue_by_zone(trips_w, zone_lookup(spark, root)), path)
    return spark.read.parquet(path)


def monthly_revenue_batch_job(spark: SparkSession, root: str, end: dt.date | str = STANDARD_END,
                              months: int = STANDARD_MONTHS, out: str | None = None,
                              table: str | None = None) -> DataFrame:
    """The monthly batch: window feeds to fact, report and an append to the warehouse table.

    ``out`` names the folder whose fact and report are replaced, ``table`` the table
    appended to; by default both are fresh, the latter a copy of the root's.
    """
    out = out or run_folder(spark, "monthly_revenue_batch")
    result = run_monthly_batch(spark, landed_feeds(spark, root), zone_lookup(spark, root),
                               end, months, out, table or _warehouse_copy(spark, root, out))
    log.info("monthly batch: %d report rows appended; warehouse table holds %d rows",
             result.rows_appended, result.table_rows)
    return result.report


def monthly_batch_from_delivery_job(spark: SparkSession, root: str, end: str = "2024-03",
                                    months: int = 3) -> DataFrame:
    """Land the delivered months not yet committed, then run the monthly batch on the window.

    Starts from the raw delivered lines, as a scheduled run would: landing,
    unification, zone joins, fact, report and warehouse append in one job.
    """
    from tripmart.plans.monthly_batch import run_from_delivery

    out = run_folder(spark, "monthly_batch_from_delivery")
    log_path = publish.copy_table(spark, table_path(root, LANDING_LOG), f"{out}/landing_log")
    result = run_from_delivery(spark, feed_lines(spark, root), landed_feeds(spark, root),
                               zone_lookup(spark, root), log_path, end, months, out,
                               _warehouse_copy(spark, root, out))
    log.info("batch from delivery: %d report rows appended; warehouse table holds %d rows",
             result.rows_appended, result.table_rows)
    return result.report


def publish_append_job(spark: SparkSession, root: str, end: dt.date | str = STANDARD_END,
                       months: int = STANDARD_MONTHS) -> DataFrame:
    """Append the window report to a copy of the warehouse table; rows appended and total."""
    out = run_folder(spark, "publish_append")
    report = window_report(spark, root, end, months, out)
    return publish.publish_append(spark, report, _warehouse_copy(spark, root, out))


def new_warehouse(spark: SparkSession, root: str, out: str) -> str:
    """A warehouse table under ``out`` that starts with the rows published so far."""
    return warehouse.create(spark, f"{out}/warehouse", read_table(spark, root, REVENUE_PUBLISHED))


def publish_upsert_job(spark: SparkSession, root: str, end: dt.date | str = "2022-03",
                       months: int = 3, table: str | None = None) -> DataFrame:
    """Merge the window report into the warehouse table by zone, month and service.

    ``table`` names a table of ``plans.warehouse``; by default a new one is made.
    """
    out = run_folder(spark, "publish_upsert")
    table = table or new_warehouse(spark, root, out)
    warehouse.publish(spark, table, window_report(spark, root, end, months, out), "keys")
    return warehouse.read(spark, table)


def publish_replace_months_job(spark: SparkSession, root: str, end: dt.date | str = "2022-03",
                               months: int = 3, table: str | None = None) -> DataFrame:
    """Replace the warehouse rows of every month the window report covers."""
    out = run_folder(spark, "publish_replace_months")
    table = table or new_warehouse(spark, root, out)
    warehouse.publish(spark, table, window_report(spark, root, end, months, out), "months")
    return warehouse.read(spark, table)


#: Mode, end month and months of the loads that the undo job publishes.
LOADS = (("months", "2022-03", 3), ("months", "2022-04", 1), ("append", "2022-05", 1))


def undo_report_load_job(spark: SparkSession, root: str, loads: tuple = LOADS, undone: int = 2,
                         table: str | None = None) -> DataFrame:
    """Publish several reports, then take one of them back out of the warehouse table.

    ``undone`` is the place of that load, from 1; every other load stays.
    """
    out = run_folder(spark, "undo_report_load")
    table = table or new_warehouse(spark, root, out)
    numbers = [warehouse.publish(spark, table, window_report(spark, root, end, months, f"{out}/{i}"), mode)
               for i, (mode, end, months) in enumerate(loads)]
    warehouse.undo(spark, table, numbers[undone - 1])
    return warehouse.read(spark, table)


def backfill_monthly_batch_job(spark: SparkSession, root: str, first: dt.date | str = "2022-04",
                               last: dt.date | str = "2023-12", months: int = 1,
                               out: str | None = None, table: str | None = None,
                               job: str | None = None) -> DataFrame:
    """Catch up on unpublished months: the monthly batch for each end month of a range.

    ``out`` and ``table`` name the lasting fact, report and warehouse table; by default
    they are new.  A stopped job goes on if it is started again with the same ``job`` name.
    """
    out = out or run_folder(spark, "backfill_monthly_batch")
    return backfill(spark, landed_feeds(spark, root), zone_lookup(spark, root), first, last, months,
                    out, table or new_warehouse(spark, root, out), job)


def warehouse_dedupe_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The warehouse table with one of each repeated row."""
    table = table or new_warehouse(spark, root, run_folder(spark, "warehouse_dedupe"))
    warehouse.publish(spark, table, warehouse.read(spark, table).dropDuplicates(), "all")
    return warehouse.read(spark, table)


def published_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the warehouse revenue table, repeats included."""
    return publish.published_row_count(spark, table_path(root, REVENUE_PUBLISHED))


# --- approximate aggregates and sampling ----------------------------------------

def approx_distinct_od_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pickup-dropoff pairs per service and pickup month."""
    from tripmart.operators import approx

    return approx.approx_distinct_od_pairs(trips(spark, root))


def approx_fare_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fares per service and pickup month."""
    from tripmart.operators import approx

    return approx.approx_fare_percentiles(trips(spark, root))


def approx_top_pickup_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup locations holding at least 2% of a service month's trips."""
    from tripmart.operators import approx

    return approx.top_pickup_shares(trips(spark, root))


def sampled_revenue_estimate_job(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Monthly fare revenue per service estimated from a 1% Bernoulli sample."""
    from tripmart.operators import approx

    return approx.sampled_revenue_estimate(landed_feeds(spark, root), 0.01, seed)


# --- graphs --------------------------------------------------------------------

def zone_flow_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of locations over the trip graph weighted by trip counts."""
    from tripmart.operators import graph

    return graph.pagerank(trips(spark, root))


def zone_flow_pagerank_by_fare_job(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of locations over the trip graph weighted by fares, to rank money flow."""
    from tripmart.operators import graph

    return graph.pagerank_by_fare(trips(spark, root))


def hops_from_airport_job(spark: SparkSession, root: str, source: int = 161) -> DataFrame:
    """Fewest trip hops from the main airport zone to every reachable location."""
    from tripmart.operators import graph

    return graph.hops_from(trips(spark, root), source)


# --- models ----------------------------------------------------------------------

def fare_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a fare model against a per-rate-code mean baseline."""
    from tripmart.operators import models

    return models.fare_model(landed_feeds(spark, root))


def tip_amount_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a tip model for card trips against the mean-tip baseline."""
    from tripmart.operators import models

    return models.tip_amount_model(landed_feeds(spark, root))


def trip_duration_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a duration-at-pickup model against the mean baseline."""
    from tripmart.operators import models

    return models.trip_duration_model(landed_feeds(spark, root))


def demand_forecast_zone_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup forecast per location for December 2023 from earlier pickups."""
    from tripmart.operators import models

    return models.demand_forecast(trips(spark, root))


def zone_clusters_by_hourly_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones clustered by their 24-hour demand profile."""
    from tripmart.operators import models

    return models.zone_clusters(trips(spark, root), zone_lookup(spark, root))


# --- streams ---------------------------------------------------------------------

def _trip_streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from tripmart.sources.tables import stream_table
    from tripmart.streaming import streams

    return {s: stream_table(spark, root, t, streams.landed_schema(s))
            for s, t in (("green", GREEN_TRIPS), ("yellow", YELLOW_TRIPS))}


def stream_land_feed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivered lines as a stream, then report rows landed per service month."""
    from tripmart.sources.tables import stream_table
    from tripmart.streaming import streams

    out = run_folder(spark, "stream_land_feed_lines")
    lines = stream_table(spark, root, FEED_LINES, streams.LINES_SCHEMA)
    streams.run_to_end(streams.land_feed_lines_stream(spark, lines, f"{out}/landed",
                                                      f"{out}/checkpoint"))
    return streams.landed_month_counts(spark, f"{out}/landed")


def stream_revenue_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """The flagship kept current by a stream over both landed feeds."""
    from tripmart.streaming import streams

    out = run_folder(spark, "stream_revenue_by_zone")
    streams.run_to_end(streams.revenue_by_zone_stream(
        spark, _trip_streams(spark, root), zone_lookup(spark, root), f"{out}/report",
        f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/report")


def stream_hourly_pickups_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone from a stream with an event-time watermark."""
    from tripmart.streaming import streams

    out = run_folder(spark, "stream_hourly_pickups_watermark")
    streams.run_to_end(streams.hourly_pickups_stream(
        spark, _trip_streams(spark, root), f"{out}/hourly", f"{out}/checkpoint"))
    return streams.hourly_pickups(spark, f"{out}/hourly")


def stream_duplicate_drop_job(spark: SparkSession, root: str) -> DataFrame:
    """Unified trips from a stream with repeats within a month of event time removed."""
    from tripmart.streaming import streams

    out = run_folder(spark, "stream_duplicate_drop")
    streams.run_to_end(streams.dedupe_trips_stream(
        spark, _trip_streams(spark, root), f"{out}/trips", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/trips")
