"""Appending the revenue report to plain tables, and file sinks.

A plain table is a Parquet dataset, a catalog table or a JDBC table that takes
one report after the other.  The *whole* report is appended, however it is
partitioned, in parallel; no rows pass through the driver.  A rerun appends the
same rows again.  Loads that replace rows or can be undone need the versioned
table of ``plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.revenue import REPORT_COLUMNS
from tripmart.plans.workspace import run_folder


def sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def sink_create_only(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``; fail if the target already exists."""
    df.write.mode("errorifexists").parquet(path)


def in_one_partition(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in one partition that reads them from compressed Parquet parts.

    All work upstream runs in parallel and ends in the parts, under the shared folder.
    Their columns take a fraction of the bytes that the rows take in a shuffle, so one
    task can read them where ``repartition(1)`` would send it every row in full.
    """
    spark = df.sparkSession
    parts = run_folder(spark, "one_partition")
    df.write.option("compression", "zstd").parquet(parts)
    return spark.read.schema(df.schema).parquet(parts).coalesce(1)


def sink_single_file(df: DataFrame, path: str) -> None:
    """Replace ``path`` with exactly one Parquet data file."""
    in_one_partition(df).write.mode("overwrite").parquet(path)


def sink_n_files(df: DataFrame, path: str, n: int) -> None:
    """Replace ``path`` with ``n`` files of round-robin spread rows."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def _report_columns(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_COLUMNS)


def publish_append(spark: SparkSession, report: DataFrame, table: str,
                   format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Append the whole report; returns (rows_appended, table_rows) as one row.

    ``table`` is a path for file formats; for ``format="jdbc"`` pass the
    connection in ``options`` (url, dbtable, ...).  ``report`` is read twice
    (to count and to append), so pass a written report read back from
    storage rather than a recomputed plan.
    """
    options = options or {}
    appended = report.count()
    writer = _report_columns(report).write.format(format).options(**options).mode("append")
    reader = spark.read.format(format).options(**options)
    if format == "jdbc":
        writer.save()
        total = reader.load().count()
    else:
        writer.save(table)
        total = reader.load(table).count()
    return spark.createDataFrame([(appended, total)], "rows_appended bigint, table_rows bigint")


def publish_append_catalog(spark: SparkSession, report: DataFrame, table: str,
                           path: str | None = None) -> DataFrame:
    """Append the whole report to a catalog table; returns (rows_appended, table_rows).

    The table is created on first use; with ``path`` it is an external table
    stored there.  As with ``publish_append``, pass a written report.
    """
    appended = report.count()
    writer = _report_columns(report).write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    total = spark.table(table).count()
    return spark.createDataFrame([(appended, total)], "rows_appended bigint, table_rows bigint")


def published_row_count(spark: SparkSession, table: str) -> DataFrame:
    """The warehouse table's row count, repeats included, as one row."""
    return spark.read.parquet(table).agg(F.count(F.lit(1)).alias("table_rows"))


def copy_table(spark: SparkSession, source: str, target: str) -> str:
    """Seed a writable table at ``target`` with the rows at ``source``."""
    spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    return target


# ---------------------------------------------------------------------------
# DuckDB statements of the warehouse results, used as test oracles; the
# reports are the standard window (publish_append) and three months ending
# 2022-03 (upsert and replace-months).

def _report(first: str, last: str) -> str:
    from tripmart.operators.revenue import revenue_by_zone_window_sql

    return revenue_by_zone_window_sql(first, last)


PUBLISH_APPEND_SQL = f"""
WITH r AS ({_report('2022-10-01', '2023-03-01')})
SELECT CAST(COUNT(*) AS BIGINT) AS rows_appended,
  CAST(COUNT(*) + (SELECT COUNT(*) FROM revenue_published) AS BIGINT) AS table_rows FROM r
"""

PUBLISH_UPSERT_SQL = f"""
WITH r AS ({_report('2022-01-01', '2022-03-01')})
SELECT * FROM revenue_published p WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.revenue_zone IS NOT DISTINCT FROM p.revenue_zone
    AND r.revenue_month IS NOT DISTINCT FROM p.revenue_month
    AND r.service_type IS NOT DISTINCT FROM p.service_type)
UNION ALL SELECT * FROM r
"""

PUBLISH_REPLACE_MONTHS_SQL = f"""
WITH r AS ({_report('2022-01-01', '2022-03-01')})
SELECT * FROM revenue_published p WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.revenue_month IS NOT DISTINCT FROM p.revenue_month)
UNION ALL SELECT * FROM r
"""

# Of three loads, months replaced by 2022-01 to 2022-03, by 2022-04, and 2022-05 appended,
# the second is undone.
UNDO_REPORT_LOAD_SQL = f"{PUBLISH_REPLACE_MONTHS_SQL} UNION ALL ({_report('2022-05-01', '2022-05-01')})"

WAREHOUSE_DEDUPE_SQL = "SELECT DISTINCT * FROM revenue_published"

PUBLISHED_ROW_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS table_rows FROM revenue_published"
