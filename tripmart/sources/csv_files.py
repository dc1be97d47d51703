"""Reading delivered feed files directly as CSV.

Files are laid out as ``<root>/<service>/<YYYY>/<service>_tripdata_<YYYY>-<MM>*.csv[.gz]``
(the template is a parameter); a month may come in several files.  Spark's CSV reader decompresses gzip by file
suffix; a gzip file is read by a single task, a plain file is split.  The
feed's declared schema binds fields by position (``enforceSchema``), or in
strict mode the header must match the declared names.  Unparseable fields
become null (PERMISSIVE); ragged lines are padded or truncated.  Repeated header
lines are not data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.months import window_months
from tripmart.operators.zones import broadcast_if_small
from tripmart.sources.feeds import FEEDS, Feed
from tripmart.sources.raw_lines import MAX_BROADCAST_FILES, MONTH_PATTERN, file_month, is_blank

PATH_TEMPLATE = "{root}/{service}/{year:04d}/{service}_tripdata_{year:04d}-{month:02d}*.csv*"
CORRUPT = "_corrupt_record"


class MissingFilesError(RuntimeError):
    """Raised when a month window names files that do not exist."""


def window_paths(root: str, service: str, end: dt.date | str, n: int,
                 template: str = PATH_TEMPLATE) -> list[str]:
    """A path pattern for each month of the window, newest first.

    It matches all of a month's files, numbered or not, gzip or plain.
    """
    return [template.format(root=root.rstrip("/"), service=service, year=m.year, month=m.month)
            for m in window_months(end, n)]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return bool(found)


def missing_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths or patterns that no file matches."""
    return [p for p in paths if not _exists(spark, p)]


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``service_type`` and ``source_month`` of the feed files below ``root``.

    Only names are read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*_tripdata_*.csv*").load(root).select("path"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", F.substring_index(name, "_tripdata_", 1).alias("service_type"),
                        file_month(name).alias("source_month"))


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The data lines of delivered files as ``source_file`` and ``line``.

    These are all lines but the first, its repeats, and blank ones.  First lines are found
    where a file begins, so a plain file is still read in parts by many tasks.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("begins"))
    first = lines.where("begins = 0").withColumn("place", F.monotonically_increasing_id()).groupBy(
        "source_file").agg(F.min_by("line", "place").alias("header"))
    return lines.join(broadcast_if_small(first, MAX_BROADCAST_FILES), "source_file").where(
        ~is_blank("line") & (F.col("line") != F.col("header"))).select("source_file", "line")


def _is_header(feed: Feed) -> Column:
    """Whether a row that failed to parse holds nothing but column names."""
    names = F.array(*(F.lit(name.lower()) for name in feed.names))
    fields = F.transform(F.split(F.lower(CORRUPT), ","), lambda x: F.btrim(x, F.lit(' "\r')))
    only_names = F.size(F.array_except(fields, names)) == 0
    return F.col(feed.names[0]).isNull() & F.coalesce(only_names, F.lit(False))


def read_feed_csv(spark: SparkSession, paths: list[str], service: str,
                  strict: bool = False) -> DataFrame:
    """Typed rows of a feed's CSV files, with ``source_month`` from each file's name.

    Fails naming every missing path.  ``strict`` rejects a file whose header
    differs from the declared column names instead of binding by position;
    Spark checks the header when the file's columns are read, so a count that
    reads no column does not trigger it.
    """
    absent = missing_files(spark, paths)
    if absent:
        raise MissingFilesError("missing feed files: " + ", ".join(absent))
    feed = FEEDS[service]
    df = (spark.read.schema(T.StructType([*feed.schema, T.StructField(CORRUPT, T.StringType())]))
          .option("columnNameOfCorruptRecord", CORRUPT)
          .option("header", True)
          .option("enforceSchema", not strict)
          .option("mode", "PERMISSIVE")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
          .csv(paths))
    ym = F.regexp_extract(F.col("_metadata.file_name"), MONTH_PATTERN, 1)
    return df.withColumn("source_month", F.to_date(F.concat(ym, F.lit("-01")))).where(
        ~_is_header(feed)).drop(CORRUPT)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A lookup file with a header: names from the header, every value a string."""
    return spark.read.option("header", True).csv(path)


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Spark's inferred column types of a CSV file, as (position, name, type) rows."""
    schema = (spark.read.option("header", True).option("inferSchema", True)
              .option("samplingRatio", sampling_ratio).csv(path).schema)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("inferred_type", T.StringType()),
    ]))
