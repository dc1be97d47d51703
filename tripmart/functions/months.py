"""Month arithmetic: trailing windows of calendar months.

A window is the ``n`` calendar months ending at (and including) an end month,
across year boundaries; ``n <= 0`` gives no months.  As a DataFrame it is a
small derived table built with ``spark.range``; as a filter it is a
``between`` on ``source_month`` that Spark turns into partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_value(year: int, month: int) -> dt.date:
    """First day of a month; rejects a month outside 1..12."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be in 1..12, got {month}")
    return dt.date(year, month, 1)


def as_month(value: dt.date | str) -> dt.date:
    """Accept a date or 'YYYY-MM' / 'YYYY-MM-DD' text; return its month's first day."""
    if isinstance(value, str):
        parts = value.split("-")
        return month_value(int(parts[0]), int(parts[1]))
    return dt.date(value.year, value.month, 1)


def add_months(month: dt.date, k: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) + k
    return dt.date(index // 12, index % 12 + 1, 1)


def window_months(end: dt.date | str, n: int) -> list[dt.date]:
    """The ``n`` months ending at ``end``, newest first."""
    end = as_month(end)
    return [add_months(end, -k) for k in range(max(n, 0))]


def window_bounds(end: dt.date | str, n: int) -> tuple[dt.date, dt.date]:
    """First and last month of the window; an empty window gives an empty range."""
    end = as_month(end)
    if n <= 0:
        return end, add_months(end, -1)
    return add_months(end, -(n - 1)), end


def month_window(spark: SparkSession, end: dt.date | str, n: int) -> DataFrame:
    """The window as a one-column DataFrame ``source_month`` (date), newest first."""
    end = as_month(end)
    return spark.range(max(n, 0)).select(
        F.add_months(F.lit(end), -F.col("id").cast("int")).alias("source_month"))
