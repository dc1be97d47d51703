"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict text forms accepted when raw CSV fields are typed.
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A zone ID as text: an integer with optional surrounding white space.
ZONE_ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the first instant of its month.

    Works on the calendar date, so the result never depends on the session
    time zone; a null timestamp gives null.
    """
    return F.trunc(_c(ts).cast("date"), "month").cast(T.TimestampNTZType())


def month_of_date(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a ``date``."""
    return F.trunc(_c(ts).cast("date"), "month")


def checked_sum(units: Column) -> Column:
    """Sum of a bigint column; a total beyond 64 bits is an error, never a null.

    Costs less than ``sum``, which checks for overflow at every row.
    """
    overflow = F.raise_error(F.lit("sum beyond the 64-bit range"))
    return F.coalesce(F.try_sum(units), F.when(F.count(units) > 0, overflow))


def exact_sum(c: str | Column, scale: int = 2) -> Column:
    """Sum of a money column without floating-point drift.

    Values are summed as whole units of ``10**-scale`` (cents by default) in
    64-bit integers, so the total does not depend on row order or partitioning,
    and the exact total is returned as a double.  Nulls are skipped and an
    all-null group gives null.  A total beyond the 64-bit range (9.2e16 currency
    units at cent scale) raises an error.
    """
    factor = 10**scale
    units = F.rint(_c(c) * F.lit(float(factor))).cast(T.LongType())
    return checked_sum(units) / F.lit(float(factor))


def exact_mean(c: str | Column, scale: int = 6) -> Column:
    """Mean of a numeric column that does not depend on row order or partitioning.

    Values are summed as integers of ``10**-scale`` units (micro-units by
    default, so each value moves by at most half a micro-unit) and divided by
    the count of non-null values; null when there are none.
    """
    factor = float(10**scale)
    units = F.rint(_c(c) * F.lit(factor)).cast(T.LongType())
    return checked_sum(units) / F.count(_c(c)) / F.lit(factor)


def exact_total(c: str | Column, scale: int = 2) -> Column:
    """Per-row money value as an integer number of ``10**-scale`` units."""
    return F.rint(_c(c) * F.lit(float(10**scale))).cast(T.LongType())


def zone_id(text: str | Column) -> Column:
    """Zone ID text as an integer: trimmed digits with optional sign, else null."""
    digits = F.regexp_extract(_c(text), ZONE_ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def parse_int(text: str | Column) -> Column:
    """Optional sign and digits within 32-bit range; anything else is null."""
    t = _c(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast(T.IntegerType()))


def parse_bigint(text: str | Column) -> Column:
    t = _c(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast(T.LongType()))


def parse_double(text: str | Column) -> Column:
    """A plain decimal number (no exponent, no padding); anything else is null."""
    t = _c(text)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast(T.DoubleType()))


def parse_timestamp(text: str | Column) -> Column:
    """A valid ``YYYY-MM-DD HH:MM:SS`` wall-clock time; anything else is null."""
    t = _c(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast(T.TimestampNTZType()))


def parse_string(text: str | Column) -> Column:
    """Text kept as is; an empty field is null."""
    t = _c(text)
    return F.when(t != "", t)


def parse_as(text: str | Column, data_type: T.DataType) -> Column:
    """Type one raw CSV field by the declared type of its column."""
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.LongType):
        return parse_bigint(text)
    if isinstance(data_type, T.DoubleType):
        return parse_double(text)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(text)
    if isinstance(data_type, T.StringType):
        return parse_string(text)
    raise TypeError(f"no raw-field parser for {data_type!r}")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` of two wall-clock times (negative when
    ``end`` is earlier); independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1_000_000.0)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` (seconds / 60)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def utc_instant(ts: str | Column) -> Column:
    """A wall-clock ``timestamp_ntz`` read as UTC, as a zoned ``timestamp``.

    Event-time watermarks need a zoned timestamp; reading the wall clock as
    UTC keeps event-time arithmetic independent of the session time zone.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _c(ts)))


def hour_start(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, still a ``timestamp_ntz``."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    hours = F.floor(F.timestamp_diff("MICROSECOND", epoch, _c(ts)) / F.lit(3_600_000_000))
    return F.timestamp_add("HOUR", hours.cast("int"), epoch)
