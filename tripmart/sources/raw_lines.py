"""Delivered raw CSV files, held one row per physical line.

``feed_lines`` has ``source_file`` (e.g. ``yellow/2024/yellow_tripdata_2024-02_0000.csv.gz``),
``line_no`` (1-based) and ``line``.  Line 1 of each file is its header.  From
this table the jobs here derive, all inside Spark:

* each file's service, month and compression, parsed from its path;
* its *data lines*: every line but line 1, blank lines and repeats of line 1;
* typed rows, binding fields **by position** to the feed's declared columns
  (``from_csv`` splits on commas with double-quoted fields; short lines are
  padded with nulls and extra fields dropped), with strict typing: integers
  are an optional sign and digits within 32-bit range, doubles plain decimal
  numbers, timestamps valid ``YYYY-MM-DD HH:MM:SS``; anything else is null.

Headers are matched to their lines with a broadcast join on ``source_file``
(one row per file, size-checked), so no file's lines are ever gathered into
one task, however large a single file is.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import (
    INT_PATTERN,
    parse_as,
    parse_double,
    parse_int,
    parse_timestamp,
)
from tripmart.operators.zones import broadcast_if_small
from tripmart.sources.feeds import FEEDS, Feed

SERVICE_PATTERN = r"^([^/]+)/"
MONTH_PATTERN = r"tripdata_([0-9]{4}-[0-9]{2})"
# Split on commas outside double quotes.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Headers kept as one row per file; larger header sets are shuffle-joined.
MAX_BROADCAST_FILES = 100_000


def file_service(path: str | Column = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, SERVICE_PATTERN, 1)


def of_service(service: str) -> Column:
    """Whether a line is from a service's files, as a filter that scans can skip data by."""
    return F.col("source_file").startswith(f"{service}/")


def file_month(path: str | Column = "source_file") -> Column:
    """First day of the month named after 'tripdata_' in the path, as a date."""
    p = F.col(path) if isinstance(path, str) else path
    ym = F.regexp_extract(p, MONTH_PATTERN, 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def with_file_attributes(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "service_type": file_service(),
        "source_month": file_month(),
    })


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and its header line (line 1).

    Copies of a file's line 1 collapse to one row, so they never multiply the
    file's lines when headers are joined back.
    """
    return lines.where(F.col("line_no") == 1).select(
        "source_file", F.col("line").alias("header")).dropDuplicates(["source_file"])


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each line's file header; files without a line 1 get a null header."""
    h = broadcast_if_small(headers(lines), MAX_BROADCAST_FILES)
    return lines.join(h, "source_file", "left")


def is_blank(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def data_line_flag() -> Column:
    """True for a data line: not line 1, not blank, not a copy of the header."""
    return ((F.col("line_no") != 1) & ~is_blank("line")
            & (F.col("header").isNull() | (F.col("line") != F.col("header"))))


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of every file, with service and month; repeats kept."""
    return with_file_attributes(with_headers(lines)).where(data_line_flag())


def split_fields(line: str | Column = "line") -> Column:
    """Fields of a CSV line as an array of text, enclosing quotes removed.

    Splits on commas outside double quotes; an empty field is ''.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, FIELD_SPLIT, -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def field_count(line: str | Column = "line") -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(c, r'"[^"]*"', ""), ",", -1))


def _text_schema(feed: Feed) -> str:
    return ", ".join(f"`{name}` string" for name in feed.names)


def bind_fields(lines: DataFrame, feed: Feed, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of ``feed`` from its data lines, bound by position.

    Returns the feed's declared columns (typed), then ``keep`` columns.
    """
    keep = keep or []
    parsed = lines.select(*keep, F.from_csv("line", _text_schema(feed)).alias("_f"))
    typed = [parse_as(F.col(f"_f.`{name}`"), t).alias(name) for name, t in feed.columns]
    return parsed.select(*typed, *keep)


def typed_rows(lines: DataFrame, service: str) -> DataFrame:
    """The typed rows of one service's data lines, with ``source_month``."""
    feed = FEEDS[service]
    rows = data_lines(lines).where(of_service(service))
    return bind_fields(rows, feed, keep=["source_month"])


# --- validation --------------------------------------------------------------

def _declared_array() -> Column:
    """Per-row array literal of the declared column names of the row's service."""
    expr = None
    for service, feed in FEEDS.items():
        arr = F.array(*[F.lit(n) for n in feed.names])
        cond = F.col("service_type") == service
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def _bad_value(feed: Feed) -> Column:
    """Whether a non-empty field of the line is no valid value of its declared type.

    The line is parsed once: its fields are the variable that the checks refer to.
    """
    def bad(fields: Column) -> Column:
        checks = [(fields.getField(name), data_type) for name, data_type in feed.columns
                  if not isinstance(data_type, T.StringType)]
        return reduce(operator.or_, (
            raw.isNotNull() & (raw != "") & parse_as(raw, data_type).isNull()
            for raw, data_type in checks))
    return F.exists(F.array(F.from_csv("line", _text_schema(feed))), bad)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Failing lines with the first reason that applies.

    Reasons, in order: 'blank', 'repeated_header', 'field_count' (number of
    fields differs from the declared columns), 'bad_value' (a non-empty field
    is not a valid value of its declared type).  Line 1 is never reported;
    passing lines are not returned.
    """
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line but line 1, with its file attributes and ``reason`` (null if it passes).

    The reason is a deterministic function of the line and its file header,
    so quarantining and landing can both be derived from it without joining
    lines back against the quarantine.
    """
    rows = with_file_attributes(with_headers(lines)).where(F.col("line_no") != 1)
    declared = F.lit(None).cast("int")
    bad = F.lit(False)
    for service, feed in FEEDS.items():
        cond = F.col("service_type") == service
        declared = F.when(cond, F.lit(len(feed.names))).otherwise(declared)
        bad = F.when(cond, _bad_value(feed)).otherwise(bad)
    reason = (
        F.when(is_blank("line"), "blank")
        .when(F.col("header").isNotNull() & (F.col("line") == F.col("header")), "repeated_header")
        .when(declared.isNull() | (field_count("line") != declared), "field_count")
        .when(bad, "bad_value")
    )
    return rows.withColumn("reason", reason)


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Header fields that differ from the declared column at their position.

    One row per file and position where the header (split on commas) and the
    declared names differ, exactly: ``expected`` is null past the declared
    count and ``found`` null past the header's count.
    """
    h = with_file_attributes(headers(lines))
    h = h.withColumns({"_found": F.split("header", ",", -1), "_expected": _declared_array()})
    h = h.withColumn("_expected", F.coalesce("_expected", F.array().cast("array<string>")))
    width = F.greatest(F.size("_found"), F.size("_expected"))
    pos = h.select("source_file", "_found", "_expected",
                   F.explode(F.sequence(F.lit(1), width)).alias("position"))
    out = pos.select(
        "source_file", F.col("position").cast("int").alias("position"),
        F.try_element_at("_expected", F.col("position")).alias("expected"),
        F.try_element_at("_found", F.col("position")).alias("found"),
    )
    return out.where(~F.col("expected").eqNullSafe(F.col("found")))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per delivered file: feed, month, compression, header check, line counts."""
    rows = with_file_attributes(with_headers(lines))
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(data_line_flag()).alias("data_lines"),
    )
    h = with_file_attributes(headers(lines))
    expected = None
    for service, feed in FEEDS.items():
        cond = F.col("service_type") == service
        expected = (F.when(cond, F.lit(feed.header)) if expected is None
                    else expected.when(cond, F.lit(feed.header)))
    h = h.select("source_file", "service_type", "source_month",
                 F.coalesce(F.col("header") == expected, F.lit(False)).alias("header_ok"))
    out = per_file.join(h, "source_file", "left")
    return out.select(
        "source_file", file_service().alias("service_type"), file_month().alias("source_month"),
        F.col("source_file").endswith(".gz").alias("compressed"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "total_lines", "data_lines",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Column types inferred from all data lines of each file.

    One row per file and header field: ``position``, ``column_name`` and
    ``inferred_type``, the narrowest of int, bigint, double, timestamp that
    every non-empty field at that position satisfies, else string (also when
    no field is non-empty).  Fields past the header's count are ignored.

    Header widths are computed once per file; data lines are split by
    ``from_csv`` at the widest header's width (one small aggregate), then
    exploded into (position, value) pairs that a partial aggregate reduces
    to four flags per file and position.
    """
    cols = headers(lines).select("source_file", F.posexplode(split_fields("header"))
                                 .alias("_p", "column_name"))
    widths = cols.groupBy("source_file").agg(F.count(F.lit(1)).alias("_w"))
    widest = widths.agg(F.max("_w")).first()[0] or 0
    if widest == 0:
        return cols.select("source_file", (F.col("_p") + 1).cast("int").alias("position"),
                           "column_name", F.lit("string").alias("inferred_type"))
    schema = ", ".join(f"`f{i}` string" for i in range(widest))
    h = broadcast_if_small(headers(lines).join(widths, "source_file"), MAX_BROADCAST_FILES)
    data = lines.join(h, "source_file", "left").where(data_line_flag())
    parsed = data.select("source_file", "_w", F.from_csv("line", schema).alias("_f"))
    fields = parsed.select("source_file", "_w", F.posexplode(F.array(
        *[F.col(f"_f.f{i}") for i in range(widest)])).alias("_p", "_v"))
    fields = fields.where((F.col("_p") < F.col("_w")) & F.col("_v").isNotNull()
                          & (F.col("_v") != ""))
    v = F.col("_v")
    stats = fields.groupBy("source_file", (F.col("_p") + 1).alias("position")).agg(
        F.bool_and(parse_int(v).isNotNull()).alias("_int"),
        F.bool_and(v.rlike(INT_PATTERN)).alias("_bigint"),
        F.bool_and(parse_double(v).isNotNull()).alias("_double"),
        F.bool_and(parse_timestamp(v).isNotNull()).alias("_ts"),
    )
    cols = cols.select("source_file", (F.col("_p") + 1).alias("position"), "column_name")
    joined = cols.join(stats, ["source_file", "position"], "left")
    inferred = (F.when(F.col("_int"), "int").when(F.col("_bigint"), "bigint")
                .when(F.col("_double"), "double").when(F.col("_ts"), "timestamp")
                .otherwise("string"))
    return joined.select("source_file", F.col("position").cast("int").alias("position"),
                         "column_name", inferred.alias("inferred_type"))
