"""Structured Streaming versions of the landing and reporting jobs.

* ``land_feed_lines_stream``: raw feed lines arrive as files; each micro-batch
  is parsed like the batch landing and written into the feed's landed table
  under partitions ``source_month`` / ``load_batch``.  The batch id is part of
  the partition path and the write replaces exactly that batch's partitions,
  so a batch replayed after a failure rewrites its own rows instead of adding
  them twice; progress lives in the checkpoint.  Lines that come before their
  file's line 1 wait for it, since copies of that line aren't data.
* ``revenue_by_zone_stream``: both landed feeds arrive as streams, the zone
  lookup is static; the flagship aggregate is kept in state with no
  watermark (no row is late) and the complete result replaces the report
  table after every micro-batch, which is idempotent on replay.
* ``hourly_pickups_stream``: hourly pickup counts per zone with an event-time
  watermark; rows behind the watermark are dropped; append mode into a
  Parquet file sink (exactly once through the sink's commit log).
* ``dedupe_trips_stream``: drops repeated trip rows within a bounded
  event-time horizon (``dropDuplicatesWithinWatermark``), so state stays
  bounded however long the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.columns import hour_start, utc_instant
from tripmart.operators.conform import conform_feed, unify_trips
from tripmart.operators.revenue import revenue_by_zone
from tripmart.operators.zones import broadcast_if_small
from tripmart.sources import raw_lines
from tripmart.sources.feeds import FEEDS, LANDED_TABLES, PICKUP, SHARED_COLUMNS
from tripmart.sources.tables import table_path

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def landed_schema(service: str) -> T.StructType:
    return T.StructType(FEEDS[service].schema.fields
                        + [T.StructField("source_month", T.DateType())])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- landing -----------------------------------------------------------------

def _kept_so_far(rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Add a batch's ``rows`` to the table at ``path``, and read those up to this batch."""
    rows = rows.withColumn("batch", F.lit(batch_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("batch") <= batch_id)


def land_lines_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landed_root: str,
                     headers_path: str, waiting_path: str) -> None:
    """Land one micro-batch of feed lines; replaying the same ``batch_id`` is idempotent.

    The batch's file headers are added to ``headers_path`` and its lines of files without
    a header so far to ``waiting_path`` (partition ``batch=<id>`` of each).  The other
    lines, and earlier ones whose header came with this batch, replace the partitions
    ``source_month`` / ``load_batch=<id>`` of each feed's landed table.
    """
    batch.persist()
    # A header that arrives again doesn't release its file's lines again.
    known = _kept_so_far(raw_lines.headers(batch), batch_id, headers_path).groupBy("source_file").agg(
        F.min(F.struct("batch", "header")).alias("first"))
    known = known.select("source_file", "first.header", (F.col("first.batch") == batch_id).alias("is_new"))
    known = broadcast_if_small(known, raw_lines.MAX_BROADCAST_FILES)
    early = _kept_so_far(batch.join(known, "source_file", "left_anti"), batch_id, waiting_path)
    released = early.drop("batch").join(known.where("is_new"), "source_file")
    rows = batch.join(known, "source_file").unionByName(released)
    data = raw_lines.with_file_attributes(rows).where(raw_lines.data_line_flag())
    for service, feed in FEEDS.items():
        typed = raw_lines.bind_fields(data.where(F.col("service_type") == service), feed,
                                      keep=["source_month"])
        (typed.withColumn("load_batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month", "load_batch")
         .parquet(table_path(landed_root, LANDED_TABLES[service])))
    batch.unpersist()


def land_feed_lines_stream(spark: SparkSession, lines: DataFrame, landed_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land arriving feed lines into month-partitioned landed tables, each line once.

    Headers seen so far are kept in a small table beside the checkpoint, so a
    file whose lines span several micro-batches is still parsed correctly.  Beside it,
    ``<checkpoint>_waiting`` holds lines that came before their file's line 1.
    """
    beside = checkpoint.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        land_lines_batch(spark, batch, batch_id, landed_root, f"{beside}_headers", f"{beside}_waiting")

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_month_counts(spark: SparkSession, landed_root: str) -> DataFrame:
    """Rows per service and file month in the stream-landed tables."""
    parts = []
    for service in FEEDS:
        path = table_path(landed_root, LANDED_TABLES[service])
        schema = T.StructType(landed_schema(service).fields
                              + [T.StructField("load_batch", T.LongType())])
        try:
            df = spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        parts.append(df.groupBy("source_month").agg(F.count(F.lit(1)).alias("rows_landed"))
                     .select(F.lit(service).alias("service_type"), "source_month",
                             "rows_landed"))
    if not parts:
        return spark.createDataFrame([], "service_type string, source_month date, "
                                         "rows_landed bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reports -----------------------------------------------------------------

def revenue_by_zone_stream(spark: SparkSession, feeds: dict[str, DataFrame], zones: DataFrame,
                           report_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the flagship report current as trips arrive; complete output replaces the table."""
    report = revenue_by_zone(unify_trips(feeds), zones)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(report_path)

    writer = (report.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


#: Lateness that lets a delivered month arrive in any number of batches.
ONE_MONTH = "31 days"


def trips_in_file_time(feeds: dict[str, DataFrame]) -> DataFrame:
    """Unified trips with ``_event``, the pickup time held within the month of its file.

    Pickups may lie decades off.  Held within the month that was delivered, they can't
    push the watermark past good trips; a null pickup counts as the month's start.
    """
    columns = SHARED_COLUMNS + ["source_month"]
    trips = reduce(DataFrame.unionByName, [
        conform_feed(df, FEEDS[service], columns) for service, df in feeds.items()])
    first = F.col("source_month").cast("timestamp_ntz")
    last = F.add_months("source_month", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    held = F.coalesce(F.least(F.greatest(F.col(PICKUP), first), last), first)
    return trips.withColumn("_event", utc_instant(held)).drop("source_month")


def hourly_pickups_stream(spark: SparkSession, feeds: dict[str, DataFrame], out_path: str,
                          checkpoint: str, lateness: str = ONE_MONTH,
                          available_now: bool = True) -> StreamingQuery:
    """Count hourly pickups per service and zone; rows later than ``lateness`` are dropped.

    Each batch writes the counts that it changed, open hours included, to its own folder
    below ``out_path``, also when it is repeated.  ``hourly_pickups`` gives the result.
    """
    trips = trips_in_file_time(feeds).where(F.col(PICKUP).isNotNull())
    trips = trips.withColumn("hour_start", hour_start(PICKUP))
    counts = (trips.withWatermark("_event", lateness)
              .groupBy(F.window("_event", "1 hour"), *HOURLY_KEYS)
              .agg(F.count(F.lit(1)).alias("trips"))
              .select(F.col("window.start").alias("counted_in"), *HOURLY_KEYS, "trips"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


HOURLY_KEYS = ["hour_start", "service_type", "PULocationID"]


def hourly_pickups(spark: SparkSession, out_path: str) -> DataFrame:
    """Pickups so far, one row per hour, service and zone.

    Counts only grow, so the greatest one written is the latest.  Pickups outside their
    file's month are counted apart until here.
    """
    return (spark.read.parquet(out_path).groupBy("counted_in", *HOURLY_KEYS)
            .agg(F.max("trips").alias("trips"))
            .groupBy(*HOURLY_KEYS).agg(F.sum("trips").alias("trips")))


def dedupe_trips_stream(spark: SparkSession, feeds: dict[str, DataFrame], out_path: str,
                        checkpoint: str, horizon: str = ONE_MONTH,
                        available_now: bool = True) -> StreamingQuery:
    """Unified trips without repeated rows, comparing rows within ``horizon`` of event time."""
    trips = trips_in_file_time(feeds)
    columns = [c for c in trips.columns if c != "_event"]
    deduped = (trips.withWatermark("_event", horizon).dropDuplicatesWithinWatermark(columns)
               .drop("_event"))
    writer = (deduped.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    _run(query)



def _stream_landing_sql() -> str:
    from tripmart.plans.landing import LAND_NEW_FEED_FILES_SQL

    return LAND_NEW_FEED_FILES_SQL.replace("FROM landing_log GROUP BY ALL",
                                           "FROM landing_log WHERE false GROUP BY ALL")


# DuckDB: every delivered service month with its data lines (no landing log).
STREAM_LAND_FEED_LINES_SQL = _stream_landing_sql()
