"""Data-quality audits over the landed trips and the zone lookup.

Each audit is one scan and one aggregate: rule flags are computed per row as
columns and counted in a single hash aggregate, so every rule costs a few
instructions per row and one shuffle of per-group partial counts.  Zone
membership is tested against the *distinct* integer zone IDs, broadcast after
a size check, so an ID listed twice in the lookup never multiplies trips here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import exact_sum, exact_total, month_of_date, month_start
from tripmart.operators.conform import FEED_ROWS_SQL, UNIFIED_TRIPS_SQL, tag_feed_rows
from tripmart.operators.zones import ZONE_DIMENSION_SQL, is_small, zone_dimension
from tripmart.sources.feeds import DROPOFF, PICKUP

_AUDIT_COLUMNS = [
    "source_month", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "VendorID", "RatecodeID",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "payment_type",
    "congestion_surcharge",
]


def feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Both landed tables, tagged with their service, in the audit columns."""
    return tag_feed_rows(feeds, _AUDIT_COLUMNS)


def zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct integer IDs of the lookup, broadcast when the lookup is small."""
    ids = zone_dimension(zones).select("zone_id").distinct()
    return F.broadcast(ids) if is_small(zones) else ids


def flag_known_zone(df: DataFrame, zones: DataFrame, id_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``id_column`` match some zone row?"""
    ids = zone_ids(zones).withColumnRenamed("zone_id", f"_{flag}_id")
    joined = df.join(ids, df[id_column] == ids[f"_{flag}_id"], "left")
    return joined.withColumn(flag, F.col(f"_{flag}_id").isNotNull()).drop(f"_{flag}_id")


def trip_quality_audit(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per feed and file month: trips and the count of each data-quality rule."""
    rows = flag_known_zone(feed_rows(feeds), zones, "PULocationID", "pickup_known")
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return rows.groupBy("service_type", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(pickup.isNull()).alias("null_pickup"),
        F.count_if(dropoff < pickup).alias("dropoff_before_pickup"),
        F.count_if(pickup.isNotNull() & (month_of_date(pickup) != F.col("source_month")))
        .alias("pickup_outside_month"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(~F.col("pickup_known")).alias("unknown_pickup_zone"),
        F.count_if(F.col("payment_type").isNull()).alias("null_payment_type"),
    )


def late_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trips whose pickup month differs from the month of the file they came in."""
    rows = feed_rows(feeds).where(F.col(PICKUP).isNotNull())
    rows = rows.withColumn("pickup_month", month_of_date(PICKUP))
    return (
        rows.where(F.col("pickup_month") != F.col("source_month"))
        .groupBy("service_type", "source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def exact_duplicate_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and surplus copies per feed and file month.

    Distinct rows are counted by grouping on every column; the partial
    aggregate collapses copies inside each task, so even a row repeated a
    billion times shuffles as one row per task.
    """
    parts = []
    for service, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.groupBy("source_month")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(service).alias("service_type"), "source_month", "rows",
                    "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_lookup_audit(zones: DataFrame) -> DataFrame:
    """One row per lookup row and issue: repeated, non-numeric or untidy IDs, missing values."""
    trimmed = F.regexp_replace("LocationID", r"^\s+|\s+$", "")
    repeats = zones.groupBy(trimmed.alias("_trimmed")).agg(F.count(F.lit(1)).alias("_n"))
    rows = zones.withColumn("_trimmed", trimmed).join(repeats, "_trimmed", "left")
    text_cols = ["LocationID", "Borough", "Zone", "service_zone"]
    untidy = F.lit(False)
    for c in text_cols:
        untidy = untidy | F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    missing = F.lit(False)
    for c in ["Borough", "Zone", "service_zone"]:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    issues = F.array(
        F.when(F.col("_n") > 1, F.lit("repeated_id")),
        F.when(~F.col("_trimmed").rlike("^[0-9]+$"), F.lit("non_numeric_id")),
        F.when(untidy, F.lit("untrimmed_text")),
        F.when(missing, F.lit("missing_value")),
    )
    return rows.select(
        *text_cols, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips each zone join would drop, by service, role and location ID.

    Both roles are stacked in one pass over the trips, then a single broadcast
    anti join against the distinct zone IDs keeps the unmatched (null IDs never
    match) before the count.
    """
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
    ))
    stacked = trips.select("service_type", roles.alias("r")).select("service_type", "r.*")
    ids = zone_ids(zones)
    unmatched = stacked.join(ids, stacked["location_id"] == ids["zone_id"], "left_anti")
    return unmatched.groupBy("service_type", "role", "location_id").agg(
        F.count(F.lit(1)).alias("trips"))


_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge"]


def total_amount_mismatch(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows whose total differs from the sum of its charges, per feed and file month.

    The comparison runs in integer cents, so the 0.005 tolerance means "any
    whole-cent difference" and no float rounding can flip a verdict.
    """
    rows = feed_rows(feeds)
    comparable = F.lit(True)
    for c in _CHARGES + ["total_amount"]:
        comparable = comparable & F.col(c).isNotNull()
    charge_cents = exact_total(F.coalesce(F.col("congestion_surcharge"), F.lit(0.0)))
    for c in _CHARGES:
        charge_cents = charge_cents + exact_total(c)
    diff = exact_total("total_amount") - charge_cents
    rows = rows.where(comparable).withColumn("_diff", diff)
    mismatch = F.abs(F.col("_diff")) > 0
    return rows.groupBy("service_type", "source_month").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(mismatch).alias("mismatched"),
        (F.coalesce(F.sum(F.when(mismatch, F.col("_diff"))), F.lit(0)) / 100.0)
        .alias("mismatch_amount"),
    )


def refund_trips_by_month(trips: DataFrame) -> DataFrame:
    """Refunds (negative totals) per service and pickup month, with their exact amount."""
    refunds = trips.where(F.col("total_amount") < 0)
    return refunds.groupBy("service_type", month_start(PICKUP).alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("refunds"), exact_sum("total_amount").alias("refund_total"))


def congestion_charge_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Congestion surcharge collected and missing per feed and file month."""
    cs = F.col("congestion_surcharge")
    return feed_rows(feeds).groupBy("service_type", "source_month").agg(
        F.count_if(cs > 0).alias("charged"),
        exact_sum(cs).alias("congestion_total"),
        F.count_if(cs.isNull()).alias("missing"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the audits above, used as independent test oracles.

TRIP_QUALITY_AUDIT_SQL = f"""
WITH r AS ({FEED_ROWS_SQL}), z AS (SELECT DISTINCT zone_id FROM ({ZONE_DIMENSION_SQL}))
SELECT service_type, source_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
  COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL
                   AND CAST(date_trunc('month', pickup_datetime) AS DATE) <> source_month)
    AS pickup_outside_month,
  COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
  COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  COUNT(*) FILTER (WHERE z.zone_id IS NULL) AS unknown_pickup_zone,
  COUNT(*) FILTER (WHERE payment_type IS NULL) AS null_payment_type
FROM r LEFT JOIN z ON r.PULocationID = z.zone_id
GROUP BY ALL
"""

LATE_TRIPS_SQL = f"""
SELECT service_type, source_month,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips
FROM ({FEED_ROWS_SQL}) r
WHERE pickup_datetime IS NOT NULL
  AND CAST(date_trunc('month', pickup_datetime) AS DATE) <> source_month
GROUP BY ALL
"""

EXACT_DUPLICATE_TRIPS_SQL = """
WITH y AS (SELECT source_month, COUNT(*) AS c FROM yellow_trips GROUP BY ALL),
yd AS (SELECT source_month, COUNT(*) AS c FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL),
g AS (SELECT source_month, COUNT(*) AS c FROM green_trips GROUP BY ALL),
gd AS (SELECT source_month, COUNT(*) AS c FROM (SELECT DISTINCT * FROM green_trips) GROUP BY ALL)
SELECT 'yellow' AS service_type, y.source_month, y.c AS rows, yd.c AS distinct_rows,
  y.c - yd.c AS surplus
FROM y JOIN yd USING (source_month)
UNION ALL
SELECT 'green', g.source_month, g.c, gd.c, g.c - gd.c FROM g JOIN gd USING (source_month)
"""

ZONE_LOOKUP_AUDIT_SQL = r"""
WITH z AS (
  SELECT *, regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS t FROM taxi_zones),
c AS (SELECT t, COUNT(*) AS n FROM z GROUP BY t)
SELECT LocationID, Borough, Zone, service_zone, 'repeated_id' AS issue
FROM z JOIN c USING (t) WHERE c.n > 1
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'non_numeric_id' FROM z
WHERE NOT regexp_full_match(t, '[0-9]+')
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'untrimmed_text' FROM z
WHERE regexp_matches(LocationID, '^\s|\s$') OR coalesce(regexp_matches(Borough, '^\s|\s$'), false)
   OR coalesce(regexp_matches(Zone, '^\s|\s$'), false)
   OR coalesce(regexp_matches(service_zone, '^\s|\s$'), false)
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'missing_value' FROM z
WHERE Borough IS NULL OR Borough = '' OR Zone IS NULL OR Zone = ''
   OR service_zone IS NULL OR service_zone = ''
"""

UNMATCHED_ZONE_TRIPS_SQL = f"""
WITH t AS ({UNIFIED_TRIPS_SQL}), z AS (SELECT DISTINCT zone_id FROM ({ZONE_DIMENSION_SQL})),
s AS (SELECT service_type, 'pickup' AS role, PULocationID AS location_id FROM t
      UNION ALL SELECT service_type, 'dropoff', DOLocationID FROM t)
SELECT service_type, role, location_id, COUNT(*) AS trips
FROM s WHERE location_id IS NULL OR location_id NOT IN (SELECT zone_id FROM z)
GROUP BY ALL
"""

TOTAL_AMOUNT_MISMATCH_SQL = f"""
WITH r AS (
  SELECT service_type, source_month,
    CAST(total_amount AS DECIMAL(18,2)) - (CAST(fare_amount AS DECIMAL(18,2))
      + CAST(extra AS DECIMAL(18,2)) + CAST(mta_tax AS DECIMAL(18,2))
      + CAST(tip_amount AS DECIMAL(18,2)) + CAST(tolls_amount AS DECIMAL(18,2))
      + CAST(improvement_surcharge AS DECIMAL(18,2))
      + CAST(coalesce(congestion_surcharge, 0) AS DECIMAL(18,2))) AS d
  FROM ({FEED_ROWS_SQL}) x
  WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
    AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL)
SELECT service_type, source_month, COUNT(*) AS compared,
  COUNT(*) FILTER (WHERE abs(d) > 0.005) AS mismatched,
  CAST(coalesce(SUM(d) FILTER (WHERE abs(d) > 0.005), 0) AS DOUBLE) AS mismatch_amount
FROM r GROUP BY ALL
"""

REFUND_TRIPS_BY_MONTH_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
  COUNT(*) AS refunds, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS refund_total
FROM ({UNIFIED_TRIPS_SQL}) t WHERE total_amount < 0 GROUP BY ALL
"""

CONGESTION_CHARGE_SUMMARY_SQL = f"""
SELECT service_type, source_month,
  COUNT(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
  CAST(SUM(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS congestion_total,
  COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing
FROM ({FEED_ROWS_SQL}) r GROUP BY ALL
"""
