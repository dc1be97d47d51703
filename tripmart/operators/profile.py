"""What the columns of a table hold: missing, distinct and frequent values, and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.tables import GREEN_TRIPS, TAXI_ZONES, YELLOW_TRIPS, table_schema

PROFILED = [YELLOW_TRIPS, GREEN_TRIPS, TAXI_ZONES]
_TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _value(field: T.StructField) -> Column:
    """A column's value as text that equal values share, and as a number or time."""
    value = F.col(f"`{field.name}`")
    number = moment = F.lit(None)
    if isinstance(field.dataType, T.NumericType):
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            # -0.0 equals 0.0 but is written otherwise.
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        number = value
    elif isinstance(field.dataType, _TIMES):
        moment = value
    return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                    number.cast("double").alias("number"), moment.cast("timestamp_ntz").alias("time"))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, which is called ``name`` in the result.

    ``distinct_values`` is exact, and ``top_rows`` counts the rows of the most frequent
    value; nulls are no value.  Ranges are given for numbers and times (a date as its first
    instant).  The table is read once: rows are counted per column and value, within each
    task first, so that a frequent value costs one row per task.
    """
    columns = table.sparkSession.createDataFrame(
        [(name, c) for c in table.columns], "table_name string, column_name string")
    values = (
        table.select(F.inline(F.array(*(_value(f) for f in table.schema.fields))))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("number").alias("number"), F.max("time").alias("time"))
    )
    known = F.col("value").isNotNull()
    counts = values.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(~known, F.col("rows"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.max(F.when(known, F.col("rows"))).alias("top_rows"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    # One row per column, so always small.
    return columns.join(F.broadcast(counts), "column_name", "left").fillna(
        0, ["rows", "nulls", "distinct_values", "top_rows"]).select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "top_rows",
        "min_number", "max_number", "min_time", "max_time")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The columns of several tables, by name."""
    return reduce(DataFrame.union, (profile_columns(t, name) for name, t in tables.items()))


def _profile_sql(tables: dict[str, T.StructType]) -> str:
    def one(table: str, field: T.StructField) -> str:
        column, ends = f'"{field.name}"', {"number": "NULL::DOUBLE", "time": "NULL::TIMESTAMP"}
        if isinstance(field.dataType, T.NumericType):
            ends["number"] = f"{column}::DOUBLE"
        elif isinstance(field.dataType, _TIMES):
            ends["time"] = f"{column}::TIMESTAMP"
        return f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS rows,
  COUNT(*) - COUNT({column}) AS nulls, COUNT(DISTINCT {column}) AS distinct_values,
  COALESCE((SELECT MAX(n) FROM (SELECT COUNT({column}) AS n FROM {table} GROUP BY {column}) g), 0) AS top_rows,
  MIN({ends['number']}) AS min_number, MAX({ends['number']}) AS max_number,
  MIN({ends['time']}) AS min_time, MAX({ends['time']}) AS max_time
FROM {table}"""
    return "\nUNION ALL".join(one(t, f) for t, schema in tables.items() for f in schema.fields)


# DuckDB: the profile of the landed tables and the zone lookup, one plain aggregate per column.
COLUMN_PROFILE_SQL = _profile_sql({name: table_schema(name) for name in PROFILED})
