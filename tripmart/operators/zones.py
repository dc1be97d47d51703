"""Attaching zone attributes to trips.

The zone lookup is one small dimension used in two roles, pickup and
drop-off.  Its ``LocationID`` is text; an ID matches a trip's integer location
when, trimmed, it is that integer.  Non-numeric IDs match nothing, and an ID
listed twice multiplies the trips it matches (inner-join semantics).

The dimension is broadcast so the trip side never shuffles for the join, but
only after its size is checked: above ``max_broadcast_rows`` the join falls
back to a shuffle join that Spark (with AQE skew handling) plans itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import zone_id
from tripmart.sources.feeds import ZONE_ATTRIBUTES

# Largest dimension (in rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows of a constant column, so the check
    stays cheap (and bounded) even when the frame turns out to be large.
    """
    return len(df.select(F.lit(1).alias("_one")).take(max_rows + 1)) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``max_rows`` rows, else leave
    the join strategy to Spark (shuffle join, with AQE skew splitting)."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The lookup keyed by its integer zone ID; rows without one are dropped."""
    return (
        zones.select(zone_id("LocationID").alias("zone_id"), *ZONE_ATTRIBUTES)
        .where(F.col("zone_id").isNotNull())
    )


def role_dimension(zones: DataFrame, role: str, attributes=ZONE_ATTRIBUTES) -> DataFrame:
    """The dimension in one role: key ``<role>_zone_id``, attributes prefixed ``<role>_``.

    The prefix keeps the attribute names' case, as in ``pickup_Zone``.
    """
    dim = zone_dimension(zones)
    return dim.select(
        F.col("zone_id").alias(f"{role}_zone_id"),
        *[F.col(a).alias(f"{role}_{a}") for a in attributes],
    )


def _attach(trips: DataFrame, dim: DataFrame, trip_key: str, dim_key: str,
            broadcast: bool) -> DataFrame:
    dim = F.broadcast(dim) if broadcast else dim
    return trips.join(dim, trips[trip_key] == dim[dim_key], "inner").drop(dim_key)


def join_pickup_zone(trips: DataFrame, zones: DataFrame, attributes=ZONE_ATTRIBUTES,
                     max_rows: int = MAX_BROADCAST_ROWS,
                     broadcast: bool | None = None) -> DataFrame:
    """Trips with their pickup zone's attributes; unmatched or null pickups drop out.

    The lookup is broadcast when it has at most ``max_rows`` rows (checked
    here unless the caller passes ``broadcast``).
    """
    if broadcast is None:
        broadcast = is_small(zones, max_rows)
    return _attach(trips, role_dimension(zones, "pickup", attributes), "PULocationID",
                   "pickup_zone_id", broadcast)


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, attributes=ZONE_ATTRIBUTES,
                      max_rows: int = MAX_BROADCAST_ROWS,
                      broadcast: bool | None = None) -> DataFrame:
    if broadcast is None:
        broadcast = is_small(zones, max_rows)
    return _attach(trips, role_dimension(zones, "dropoff", attributes), "DOLocationID",
                   "dropoff_zone_id", broadcast)


def join_both_zones(trips: DataFrame, zones: DataFrame,
                    max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Trips enriched as pickup and as drop-off; a trip survives only if both match.

    Output: the trip columns, then ``pickup_Borough``, ``pickup_Zone``,
    ``pickup_service_zone``, ``dropoff_Borough``, ``dropoff_Zone``,
    ``dropoff_service_zone``.  No ``LocationID`` column is kept.  The lookup's
    size is checked once for both roles.
    """
    broadcast = is_small(zones, max_rows)
    with_pickup = join_pickup_zone(trips, zones, broadcast=broadcast)
    return join_dropoff_zone(with_pickup, zones, broadcast=broadcast)


def fact_trips(trips: DataFrame, zones: DataFrame,
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The trip fact: enriched trips without the two location IDs."""
    return join_both_zones(trips, zones, max_rows).drop("PULocationID", "DOLocationID")


def revenue_with_zone_names(report: DataFrame, zones: DataFrame,
                            max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach pickup borough and zone name to a report keyed by location ID."""
    dim = role_dimension(zones, "pickup", ["Borough", "Zone"])
    dim = F.broadcast(dim) if is_small(zones, max_rows) else dim
    return report.join(dim, report["revenue_zone"] == dim["pickup_zone_id"], "inner").drop(
        "pickup_zone_id"
    )


# DuckDB SQL stating the zone matching rule independently of the code above:
# the lookup keyed by its trimmed integer ID; non-numeric IDs are dropped.
ZONE_DIMENSION_SQL = r"""
SELECT zone_id, Borough, Zone, service_zone FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(LocationID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)
           AS zone_id, Borough, Zone, service_zone
  FROM taxi_zones) z
WHERE zone_id IS NOT NULL
"""


def _enriched_sql(select: str, where: str = "") -> str:
    from tripmart.operators.conform import unified_trips_sql

    return f"""
WITH trips AS ({unified_trips_sql(where)}), zones AS ({ZONE_DIMENSION_SQL})
SELECT {select}
FROM trips t
JOIN zones pz ON t.PULocationID = pz.zone_id
JOIN zones dz ON t.DOLocationID = dz.zone_id
"""


_TRIP_COLUMNS = ("t.VendorID, t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, "
                 "t.RatecodeID, {ids}t.passenger_count, t.trip_distance, t.fare_amount, t.extra, "
                 "t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, "
                 "t.total_amount, t.payment_type, t.congestion_surcharge, t.service_type")
_ZONE_COLUMNS = ("pz.Borough AS pickup_Borough, pz.Zone AS pickup_Zone, "
                 "pz.service_zone AS pickup_service_zone, dz.Borough AS dropoff_Borough, "
                 "dz.Zone AS dropoff_Zone, dz.service_zone AS dropoff_service_zone")

JOIN_BOTH_ZONES_SQL = _enriched_sql(
    _TRIP_COLUMNS.format(ids="t.PULocationID, t.DOLocationID, ") + ", " + _ZONE_COLUMNS)

# The trip fact of the standard window: file months 2022-10 to 2023-03.
STANDARD_WINDOW_SQL = "source_month BETWEEN DATE '2022-10-01' AND DATE '2023-03-01'"
FACT_TRIPS_SQL = _enriched_sql(_TRIP_COLUMNS.format(ids="") + ", " + _ZONE_COLUMNS,
                               STANDARD_WINDOW_SQL)
JOIN_BOTH_ZONES_WINDOW_SQL = _enriched_sql(
    _TRIP_COLUMNS.format(ids="t.PULocationID, t.DOLocationID, ") + ", " + _ZONE_COLUMNS,
    "{where}")


def _pickup_sql() -> str:
    from tripmart.operators.conform import UNIFIED_TRIPS_SQL

    return f"""
WITH trips AS ({UNIFIED_TRIPS_SQL}), zones AS ({ZONE_DIMENSION_SQL})
SELECT {_TRIP_COLUMNS.format(ids="t.PULocationID, t.DOLocationID, ")},
  pz.Borough AS pickup_Borough, pz.Zone AS pickup_Zone, pz.service_zone AS pickup_service_zone
FROM trips t JOIN zones pz ON t.PULocationID = pz.zone_id
"""


JOIN_PICKUP_ZONE_SQL = _pickup_sql()
