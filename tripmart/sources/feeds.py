"""Feed descriptions: each trip feed is data, not code.

A feed is named by its service ('yellow' or 'green'), carries its declared
column order and types (the order in which a delivered CSV file binds its
fields, by position), and names its own pickup and drop-off columns.  Adding a
third feed means adding one more ``Feed`` value here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"


@dataclass(frozen=True)
class Feed:
    """One delivered trip feed."""

    service: str
    columns: tuple[tuple[str, T.DataType], ...]
    pickup_column: str
    dropoff_column: str

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def header(self) -> str:
        """The header line a well-formed delivered file starts with."""
        return ",".join(self.names)

    @property
    def renames(self) -> dict[str, str]:
        return {self.pickup_column: PICKUP, self.dropoff_column: DROPOFF}


# Yellow feed: 18 columns in delivered-file order.
YELLOW = Feed(
    service="yellow",
    columns=(
        ("VendorID", INT),
        ("tpep_pickup_datetime", TIMESTAMP),
        ("tpep_dropoff_datetime", TIMESTAMP),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", INT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("payment_type", INT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
)

# Green feed: 20 columns in delivered-file order; adds ehail_fee and trip_type.
GREEN = Feed(
    service="green",
    columns=(
        ("VendorID", INT),
        ("lpep_pickup_datetime", TIMESTAMP),
        ("lpep_dropoff_datetime", TIMESTAMP),
        ("store_and_fwd_flag", STRING),
        ("RatecodeID", INT),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("ehail_fee", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("payment_type", INT),
        ("trip_type", INT),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
)

FEEDS: dict[str, Feed] = {YELLOW.service: YELLOW, GREEN.service: GREEN}

# Landed table name of each feed.
LANDED_TABLES: dict[str, str] = {"yellow": "yellow_trips", "green": "green_trips"}

# The columns both feeds share, in the unified order (green's order, with the
# pickup and drop-off times renamed).
SHARED_COLUMNS: list[str] = [
    "VendorID",
    PICKUP,
    DROPOFF,
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "congestion_surcharge",
]

# The charges that the revenue reports sum, with their report column names.
CHARGE_COLUMNS: list[tuple[str, str]] = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

ZONE_ATTRIBUTES: list[str] = ["Borough", "Zone", "service_zone"]


def feed(service: str) -> Feed:
    try:
        return FEEDS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; known: {sorted(FEEDS)}") from None
