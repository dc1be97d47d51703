"""Applying files that deliver a landed month again, and what that changes in revenue.

Only the months delivered again are replaced.  Their old figures are kept before the
write.  The report is then computed once, over the tables as they are now, and what it
was before follows from it: less the new rows of these months, plus the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import checked_sum, exact_total, month_start
from tripmart.operators.conform import unify_trips
from tripmart.operators.revenue import REPORT_KEYS, revenue_by_zone
from tripmart.operators.zones import join_both_zones
from tripmart.plans import landing
from tripmart.plans.publish import sink_overwrite
from tripmart.plans.workspace import run_folder
from tripmart.sources.feeds import FEEDS, PICKUP

#: Trips, fares in cents and trips with a fare: all of them can be added and subtracted.
_FIGURES = ["trips", "cents", "fares"]


def _figures(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The figures of each group of the revenue report."""
    return join_both_zones(trips, zones).groupBy(
        F.col("pickup_Zone").alias("revenue_zone"), month_start(PICKUP).alias("revenue_month"),
        "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(checked_sum(exact_total("fare_amount")), F.lit(0).cast("long")).alias("cents"),
        F.count("fare_amount").alias("fares"))


def redelivered_months(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Service months that are landed and have been delivered (again)."""
    return landing.delivered_months(lines).join(
        landing.landed_months(log), ["service_type", "source_month"])


def restate_months(spark: SparkSession, lines: DataFrame, log_path: str, landed_root: str,
                   zones: DataFrame, report_path: str) -> DataFrame:
    """Replace the landed rows of months delivered again, and the revenue report.

    Months are written and committed as in any landing; one without data lines becomes
    empty.  Returns the report's groups whose trips or fares change, with both figures
    before and after.  A stopped run leaves its months started, so the next landing lands
    them whole.
    """
    def feeds(months: dict[str, list] | None = None) -> DataFrame:
        tables = {s: landing.read_landed(spark, landed_root, s) for s in FEEDS}
        if months is not None:
            tables = {s: t.where(F.col("source_month").isin(months[s])) for s, t in tables.items()}
        return unify_trips(tables)

    log = spark.read.schema(landing.LOG_SCHEMA).parquet(log_path)
    months: dict[str, list] = {s: [] for s in FEEDS}
    for service, month in redelivered_months(lines, log).collect():
        months[service].append(month)
    before = run_folder(spark, "figures_before_restatement")
    _figures(feeds(months), zones).write.parquet(before)
    landing.land_months(spark, log_path, landed_root, lambda log: redelivered_months(lines, log),
                        landing.rows_of(lines))
    sink_overwrite(revenue_by_zone(feeds(), zones), report_path)

    def counted(figures: DataFrame, now: int, earlier: int) -> DataFrame:
        """How often each figure counts in the report as it is now and as it was."""
        return figures.select(*REPORT_KEYS, *((F.col(c) * now).alias(f"{c}_after") for c in _FIGURES),
                              *((F.col(c) * earlier).alias(f"{c}_before") for c in _FIGURES))

    groups = (
        counted(_figures(feeds(), zones), 1, 1)
        .union(counted(_figures(feeds(months), zones), 0, -1))
        .union(counted(spark.read.parquet(before), 0, 1))
        .groupBy(*REPORT_KEYS).agg(*(F.sum(f"{c}_{at}").alias(f"{c}_{at}")
                                     for at in ("before", "after") for c in _FIGURES))
    )
    same = [F.col(f"{c}_before") == F.col(f"{c}_after") for c in ("trips", "cents")]
    # No fare at all is not the same as fares that add up to nothing.
    known = (F.col("fares_before") > 0) == (F.col("fares_after") > 0)
    return groups.where(~(same[0] & same[1] & known)).select(
        *REPORT_KEYS, "trips_before", "trips_after",
        *(F.when(F.col(f"fares_{at}") > 0, F.col(f"cents_{at}") / 100.0).alias(f"fare_{at}")
          for at in ("before", "after")))
