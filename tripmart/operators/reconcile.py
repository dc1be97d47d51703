"""The warehouse revenue table against the report recomputed from landed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.revenue import REPORT_KEYS, REVENUE_BY_ZONE_SQL

TOTAL = "revenue_monthly_total_amount"
#: Totals that differ by less are the same.
TOLERANCE = 0.005


def published_report_check(report: DataFrame, published: DataFrame) -> DataFrame:
    """How far the published rows of each service and month agree with ``report``.

    ``missing``: report keys that were not published; ``repeated``: published rows beyond
    the first of their key; ``unexpected``: published keys that the report lacks;
    ``changed``: keys in both with another total.  So always ``published_rows =
    report_rows - missing + unexpected + repeated``.

    Both tables are stacked and grouped by key.  The least and greatest published total
    of a key tell whether any differs, so no row is joined to its repeats.
    """
    ours = report.select(*REPORT_KEYS, F.lit(True).alias("ours"), F.col(TOTAL).alias("total"))
    theirs = published.select(*REPORT_KEYS, F.lit(False).alias("ours"), F.col(TOTAL).alias("total"))
    mine, other = F.col("ours"), ~F.col("ours")
    keys = ours.union(theirs).groupBy(*REPORT_KEYS).agg(
        F.count_if(mine).alias("reported"), F.count_if(other).alias("published"),
        F.max(F.when(mine, F.col("total"))).alias("total"),
        F.min(F.when(other, F.col("total"))).alias("least"),
        F.max(F.when(other, F.col("total"))).alias("most"),
        F.count_if(other & F.col("total").isNull()).alias("nulls"))
    far = F.greatest(F.abs(F.col("least") - F.col("total")), F.abs(F.col("most") - F.col("total")))
    differs = F.when(F.col("total").isNull(), F.col("least").isNotNull()).otherwise(
        (F.col("nulls") > 0) | (far >= TOLERANCE))
    both = (F.col("reported") > 0) & (F.col("published") > 0)
    return keys.groupBy("service_type", "revenue_month").agg(
        F.sum("reported").alias("report_rows"), F.sum("published").alias("published_rows"),
        F.count_if(F.col("published") == 0).alias("missing"),
        F.sum(F.greatest(F.col("published") - 1, F.lit(0))).alias("repeated"),
        F.count_if(F.col("reported") == 0).alias("unexpected"),
        F.count_if(both & differs).alias("changed"))


# DuckDB: the same comparison by an outer join of the keys.
PUBLISHED_REPORT_CHECK_SQL = f"""
WITH r AS ({REVENUE_BY_ZONE_SQL}),
p AS (SELECT revenue_zone, revenue_month, service_type, COUNT(*) AS n,
        list({TOTAL}) FILTER ({TOTAL} IS NOT NULL) AS totals,
        COUNT(*) FILTER ({TOTAL} IS NULL) AS nulls
      FROM revenue_published GROUP BY revenue_zone, revenue_month, service_type),
k AS (SELECT coalesce(r.service_type, p.service_type) AS service_type,
        CASE WHEN r.service_type IS NULL THEN p.revenue_month ELSE r.revenue_month END AS revenue_month,
        r.service_type IS NOT NULL AS ours, coalesce(p.n, 0) AS n, r.{TOTAL} AS total,
        coalesce(p.totals, []) AS totals, p.nulls
      FROM r FULL JOIN p ON r.service_type = p.service_type
        AND r.revenue_zone IS NOT DISTINCT FROM p.revenue_zone
        AND r.revenue_month IS NOT DISTINCT FROM p.revenue_month)
SELECT service_type, revenue_month, COUNT(*) FILTER (ours) AS report_rows,
  CAST(SUM(n) AS BIGINT) AS published_rows, COUNT(*) FILTER (n = 0) AS missing,
  CAST(SUM(greatest(n - 1, 0)) AS BIGINT) AS repeated, COUNT(*) FILTER (NOT ours) AS unexpected,
  COUNT(*) FILTER (ours AND n > 0 AND CASE WHEN total IS NULL THEN len(totals) > 0
    ELSE nulls > 0 OR len(list_filter(totals, lambda x: abs(x - total) >= 0.005)) > 0 END) AS changed
FROM k GROUP BY service_type, revenue_month
"""
