"""Each job against an independent DuckDB statement of the same result.

Runs on the sf0.01 tables and on the small 'odd' copy, which carries extra
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tripmart import jobs
from tripmart.operators import (
    analytics,
    audits,
    cleaning,
    conform,
    fares,
    graph,
    profile,
    reconcile,
    revenue,
    shared_rides,
    under_way,
    zones,
)
from tripmart.plans import landing, monthly_sums, publish
from tripmart.streaming import streams

CASES = {
    "column_profile": (jobs.column_profile_job, profile.COLUMN_PROFILE_SQL),
    "unusual_fares": (jobs.unusual_fares_job, fares.UNUSUAL_FARES_SQL),
    "shared_ride_potential": (jobs.shared_ride_potential_job, shared_rides.SHARED_RIDE_POTENTIAL_SQL),
    "trailing_revenue_by_zone": (jobs.trailing_revenue_by_zone_job,
                                 monthly_sums.TRAILING_REVENUE_BY_ZONE_SQL),
    "peak_trips_under_way": (jobs.peak_trips_under_way_job, under_way.PEAK_TRIPS_UNDER_WAY_SQL),
    "undo_report_load": (jobs.undo_report_load_job, publish.UNDO_REPORT_LOAD_SQL),
    "clean_trips": (jobs.clean_trips_job, cleaning.CLEAN_TRIPS_SQL),
    "published_report_check": (jobs.published_report_check_job, reconcile.PUBLISHED_REPORT_CHECK_SQL),
    "revenue_by_zone_hour": (jobs.revenue_by_zone_hour_job, revenue.REVENUE_BY_ZONE_HOUR_SQL),
    "landing_month_history": (jobs.landing_month_history_job, landing.LANDING_MONTH_HISTORY_SQL),
    "spread_into_n_files": (jobs.spread_into_n_files_job, landing.SPREAD_INTO_N_FILES_SQL),
    "hops_from_airport": (jobs.hops_from_airport_job, graph.HOPS_FROM_AIRPORT_SQL),
    "revenue_by_dropoff_zone": (jobs.revenue_by_dropoff_zone_job,
                                revenue.REVENUE_BY_DROPOFF_ZONE_SQL),
    "revenue_by_service_zone": (jobs.revenue_by_service_zone_job,
                                revenue.REVENUE_BY_SERVICE_ZONE_SQL),
    "stream_revenue_by_zone": (jobs.stream_revenue_by_zone_job, revenue.REVENUE_BY_ZONE_SQL),
    "filter_vendor": (jobs.filter_vendor_job, jobs.FILTER_VENDOR_SQL),
    "stream_land_feed_lines": (jobs.stream_land_feed_lines_job, streams.STREAM_LAND_FEED_LINES_SQL),
    "fact_trips": (jobs.fact_trips_job, zones.FACT_TRIPS_SQL),
    "fact_single_file_export": (jobs.fact_single_file_export_job, zones.FACT_TRIPS_SQL),
    "monthly_revenue_batch": (jobs.monthly_revenue_batch_job, revenue.MONTHLY_REVENUE_BATCH_SQL),
    "revenue_by_location": (jobs.revenue_by_location_job, revenue.REVENUE_BY_LOCATION_SQL),
    "revenue_with_zone_names": (jobs.revenue_with_zone_names_job,
                                revenue.REVENUE_WITH_ZONE_NAMES_SQL),
    "publish_append": (jobs.publish_append_job, publish.PUBLISH_APPEND_SQL),
    "publish_upsert": (jobs.publish_upsert_job, publish.PUBLISH_UPSERT_SQL),
    "publish_replace_months": (jobs.publish_replace_months_job, publish.PUBLISH_REPLACE_MONTHS_SQL),
    "warehouse_dedupe": (jobs.warehouse_dedupe_job, publish.WAREHOUSE_DEDUPE_SQL),
    "published_row_count": (jobs.published_row_count_job, publish.PUBLISHED_ROW_COUNT_SQL),
    "interrupted_landings": (jobs.interrupted_landings_job, landing.INTERRUPTED_LANDINGS_SQL),
    "missing_months": (jobs.missing_months_job, landing.MISSING_MONTHS_SQL),
    "land_new_feed_files": (jobs.land_new_feed_files_job, landing.LAND_NEW_FEED_FILES_SQL),
    "redelivery_reconciliation": (jobs.redelivery_reconciliation_job,
                                  landing.REDELIVERY_RECONCILIATION_SQL),
    "feed_file_inventory": (jobs.feed_file_inventory_job, landing.FEED_FILE_INVENTORY_SQL),
    "header_schema_check": (jobs.header_schema_check_job, landing.HEADER_SCHEMA_CHECK_SQL),
    "unify_trips": (jobs.unify_trips_job, conform.UNIFY_TRIPS_SQL),
    "unify_all_columns": (jobs.unify_all_columns_job, conform.UNIFY_ALL_COLUMNS_SQL),
    "dedupe_trips": (jobs.dedupe_trips_job, conform.DEDUPE_TRIPS_SQL),
    "count_by_service": (jobs.count_by_service_job, conform.COUNT_BY_SERVICE_SQL),
    "sql_count_by_service": (jobs.sql_count_by_service_job, conform.SQL_COUNT_BY_SERVICE_SQL),
    "join_pickup_zone": (jobs.join_pickup_zone_job, zones.JOIN_PICKUP_ZONE_SQL),
    "join_both_zones": (jobs.join_both_zones_job, zones.JOIN_BOTH_ZONES_SQL),
    "revenue_by_zone": (jobs.revenue_by_zone_job, revenue.REVENUE_BY_ZONE_SQL),
    "sql_revenue_by_zone": (jobs.sql_revenue_by_zone_job, revenue.REVENUE_BY_ZONE_SQL),
    "trip_quality_audit": (jobs.trip_quality_audit_job, audits.TRIP_QUALITY_AUDIT_SQL),
    "late_trips": (jobs.late_trips_job, audits.LATE_TRIPS_SQL),
    "exact_duplicate_trips": (jobs.exact_duplicate_trips_job, audits.EXACT_DUPLICATE_TRIPS_SQL),
    "zone_lookup_audit": (jobs.zone_lookup_audit_job, audits.ZONE_LOOKUP_AUDIT_SQL),
    "unmatched_zone_trips": (jobs.unmatched_zone_trips_job, audits.UNMATCHED_ZONE_TRIPS_SQL),
    "total_amount_mismatch": (jobs.total_amount_mismatch_job, audits.TOTAL_AMOUNT_MISMATCH_SQL),
    "refund_trips_by_month": (jobs.refund_trips_by_month_job, audits.REFUND_TRIPS_BY_MONTH_SQL),
    "congestion_charge_summary": (jobs.congestion_charge_summary_job,
                                  audits.CONGESTION_CHARGE_SUMMARY_SQL),
    "revenue_by_borough": (jobs.revenue_by_borough_job, analytics.REVENUE_BY_BOROUGH_SQL),
    "od_zone_matrix": (jobs.od_zone_matrix_job, analytics.OD_ZONE_MATRIX_SQL),
    "daily_trips_by_service": (jobs.daily_trips_by_service_job,
                               analytics.DAILY_TRIPS_BY_SERVICE_SQL),
    "hourly_demand_profile": (jobs.hourly_demand_profile_job, analytics.HOURLY_DEMAND_PROFILE_SQL),
    "trip_duration_stats": (jobs.trip_duration_stats_job, analytics.TRIP_DURATION_STATS_SQL),
    "tip_rate_by_payment": (jobs.tip_rate_by_payment_job, analytics.TIP_RATE_BY_PAYMENT_SQL),
    "top_zones_by_revenue": (jobs.top_zones_by_revenue_job, analytics.TOP_ZONES_BY_REVENUE_SQL),
    "month_over_month_revenue": (jobs.month_over_month_revenue_job,
                                 analytics.MONTH_OVER_MONTH_REVENUE_SQL),
    "cumulative_revenue_by_zone": (jobs.cumulative_revenue_by_zone_job,
                                   analytics.CUMULATIVE_REVENUE_BY_ZONE_SQL),
    "revenue_rollup": (jobs.revenue_rollup_job, analytics.REVENUE_ROLLUP_SQL),
    "zone_rank_in_borough": (jobs.zone_rank_in_borough_job, analytics.ZONE_RANK_IN_BOROUGH_SQL),
    "vendor_month_summary": (jobs.vendor_month_summary_job, analytics.VENDOR_MONTH_SUMMARY_SQL),
    "airport_trip_share": (jobs.airport_trip_share_job, analytics.AIRPORT_TRIP_SHARE_SQL),
    "average_speed_by_hour": (jobs.average_speed_by_hour_job, analytics.AVERAGE_SPEED_BY_HOUR_SQL),
    "flat_fare_trips": (jobs.flat_fare_trips_job, analytics.FLAT_FARE_TRIPS_SQL),
    "passenger_count_distribution": (jobs.passenger_count_distribution_job,
                                     analytics.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "revenue_cube_service_payment": (jobs.revenue_cube_service_payment_job,
                                     analytics.REVENUE_CUBE_SERVICE_PAYMENT_SQL),
}

SCALES = ["sf0.01", "odd"]


def _root(scale: str) -> str:
    if scale == "odd":
        return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_root(scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    root = _root(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck(root), sql)
