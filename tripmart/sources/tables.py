"""Reading the landed tables by name.

A table root holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files, partitioned or not).  Partition
columns such as ``source_month`` are discovered by Spark, so month filters
prune whole directories when the landed tables are laid out by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

YELLOW_TRIPS = "yellow_trips"
GREEN_TRIPS = "green_trips"
FEED_LINES = "feed_lines"
TAXI_ZONES = "taxi_zones"
LANDING_LOG = "landing_log"
REVENUE_PUBLISHED = "revenue_published"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> T.StructType | None:
    """The declared schema of a known table (so reads skip schema inference)."""
    from tripmart.sources.feeds import FEEDS, LANDED_TABLES

    text = T.StringType()
    by_table = {LANDED_TABLES[s]: T.StructType(
        FEEDS[s].schema.fields + [T.StructField("source_month", T.DateType())]) for s in FEEDS}
    by_table[FEED_LINES] = T.StructType([
        T.StructField("source_file", text), T.StructField("line_no", T.LongType()),
        T.StructField("line", text)])
    by_table[TAXI_ZONES] = T.StructType([
        T.StructField(c, text) for c in ("LocationID", "Borough", "Zone", "service_zone")])
    by_table[LANDING_LOG] = T.StructType([
        T.StructField("log_id", T.LongType()), T.StructField("run_id", T.LongType()),
        T.StructField("service_type", text), T.StructField("source_month", T.DateType()),
        T.StructField("event", text), T.StructField("logged_at", T.TimestampNTZType())])
    money = [f"revenue_monthly_{m}" for m in ("fare", "extra", "mta_tax", "tip_amount",
                                              "tolls_amount", "improvement_surcharge",
                                              "total_amount", "congestion_surcharge")]
    by_table[REVENUE_PUBLISHED] = T.StructType(
        [T.StructField("revenue_zone", text), T.StructField("revenue_month", T.TimestampNTZType()),
         T.StructField("service_type", text)]
        + [T.StructField(c, T.DoubleType()) for c in money]
        + [T.StructField("avg_monthly_passenger_count", T.DoubleType()),
           T.StructField("avg_monthly_trip_distance", T.DoubleType())])
    return by_table.get(name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table by name; known tables are read with their declared schema."""
    schema = table_schema(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, service: str) -> DataFrame:
    """The landed table of one feed ('yellow' or 'green')."""
    from tripmart.sources.feeds import LANDED_TABLES

    return read_table(spark, root, LANDED_TABLES[service])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None):
    """A file stream of one table: its folder's files, or the single file under ``root``."""
    path = table_path(root, name)
    if is_directory(spark, path):
        folder, pattern = path, "*.parquet"
    else:
        folder, pattern = root, f"{name}.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
