"""Landing delivered feed files as month-partitioned Parquet tables.

Layout: each feed's landed table is ``<landed_root>/<table>.parquet`` with one
``source_month=YYYY-MM-DD`` partition per file month.  A month is replaced with
dynamic partition overwrite, so writing one month never touches the others.

Completion is recorded in the landing log (``landing_log``: log_id, run_id,
service_type, source_month, event, logged_at).  A run appends a 'started'
event per month, writes the months, and appends 'committed' only after the
write has succeeded.  A month counts as landed when its latest event (by
``logged_at``, then ``log_id``) is 'committed'; a month whose latest event is
'started' was interrupted and is landed again by the next run.  Reruns are
therefore safe: committed months are skipped, interrupted ones rewritten.

Runs may also work at the same time.  A run claims a month before it starts it, by
creating a file below ``<log>/_claims`` that only one run can create.  With ``patience``,
in seconds, a run leaves months that were claimed or started more recently to the run
that did so; it must exceed the time a month takes to land.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import exact_sum
from tripmart.functions.months import as_month, window_months
from tripmart.operators.zones import broadcast_if_small
from tripmart.plans.workspace import run_folder
from tripmart.sources.csv_files import delivered_files, read_lines
from tripmart.sources.feeds import FEEDS, LANDED_TABLES
from tripmart.sources.raw_lines import (
    bind_fields,
    data_lines,
    file_month,
    file_service,
    header_mismatches,
    classify_lines,
    of_service,
    typed_rows,
)
from tripmart.sources.small_files import age_seconds, claim, move, names
from tripmart.sources.tables import table_path

logger = logging.getLogger(__name__)

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("source_month", T.DateType()),
    T.StructField("event", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


class MissingMonthsError(RuntimeError):
    """Raised when a window names months that have no delivered file."""


# --- landing log -------------------------------------------------------------

def latest_events(log: DataFrame) -> DataFrame:
    """The latest event of each service month, ordered by logged_at then log_id.

    A single aggregate: ``max`` over a struct compares its fields in order.
    """
    last = F.max(F.struct("logged_at", "log_id", "event", "run_id")).alias("_last")
    return log.groupBy("service_type", "source_month").agg(last).select(
        "service_type", "source_month",
        F.col("_last.event").alias("event"),
        F.col("_last.logged_at").alias("logged_at"),
        F.col("_last.run_id").alias("run_id"),
        F.col("_last.log_id").alias("log_id"),
    )


def landed_months(log: DataFrame) -> DataFrame:
    """Service months whose latest event is 'committed'."""
    return latest_events(log).where(F.col("event") == "committed").select(
        "service_type", "source_month")


def interrupted_landings(log: DataFrame) -> DataFrame:
    """Service months whose latest event is 'started': begun and never committed."""
    return latest_events(log).where(F.col("event") == "started").select(
        "service_type", "source_month", F.col("logged_at").alias("started_at"), "run_id")


def month_history(log: DataFrame) -> DataFrame:
    """The runs that started or committed each service month, with their times.

    ``landing_no`` numbers the runs that committed a month by commit time, then run; it is
    null for runs that never did.
    """
    def logged(event: str) -> Column:
        return F.when(F.col("event") == event, F.col("logged_at"))

    runs = log.where(F.col("event").isin("started", "committed")).groupBy(
        "service_type", "source_month", "run_id").agg(
        F.min(logged("started")).alias("started_at"),
        F.max(logged("committed")).alias("committed_at"))
    committed = F.col("committed_at").isNotNull()
    order = Window.partitionBy("service_type", "source_month", committed).orderBy(
        "committed_at", "run_id")
    return runs.withColumn("landing_no", F.when(committed, F.row_number().over(order)))


def missing_months(spark: SparkSession, log: DataFrame, end: dt.date | str, n: int,
                   services: tuple[str, ...] = ("yellow", "green")) -> DataFrame:
    """Months of the trailing window that are not landed yet, per service.

    Every (service, window month) pair comes from one ``spark.range`` by
    arithmetic on its id; the landed months are removed with an anti join.
    """
    end = as_month(end)
    k = len(services)
    wanted = spark.range(max(n, 0) * k).select(
        F.element_at(F.array(*[F.lit(s) for s in services]),
                     (F.col("id") % k + 1).cast("int")).alias("service_type"),
        F.add_months(F.lit(end), -(F.floor(F.col("id") / k)).cast("int")).alias("source_month"))
    return wanted.join(landed_months(log), ["service_type", "source_month"], "left_anti")


def log_events(spark: SparkSession, events: list[tuple[str, dt.date]], event: str,
               run_id: int, first_id: int, not_before: dt.datetime | None = None) -> DataFrame:
    """Log rows for ``events`` (service, month), numbered from ``first_id``.

    Stamped with the local wall-clock time, as the log's other events, or with
    ``not_before`` if the clock is behind it: new events never sort before logged ones.
    """
    now = dt.datetime.now().replace(microsecond=0)
    now = max(now, not_before or now)
    rows = [(first_id + i, run_id, s, m, event, now) for i, (s, m) in enumerate(events)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


# --- scans of delivered files ------------------------------------------------

def delivered_months(lines: DataFrame) -> DataFrame:
    """Distinct (service_type, source_month) of the delivered files."""
    return lines.select(file_service().alias("service_type"),
                        file_month().alias("source_month")).distinct()


def scan_window(lines: DataFrame, service: str, end: dt.date | str, n: int) -> DataFrame:
    """Typed rows of one feed's delivered files whose month is in the window.

    Fails, naming every window month of the feed that has no file.
    """
    months = window_months(end, n)
    files = lines.select(file_service().alias("s"), file_month().alias("m")).where(
        (F.col("s") == service) & F.col("m").isin(months)).select("m").distinct()
    present = {r[0] for r in files.collect()}
    absent = [m for m in months if m not in present]
    if absent:
        names = ", ".join(m.strftime("%Y-%m") for m in sorted(absent))
        raise MissingMonthsError(f"no delivered {service} file for: {names}")
    rows = typed_rows(lines, service)
    return rows.where(F.col("source_month").isin(months))


def refused_files(lines: DataFrame) -> DataFrame:
    """Files whose header differs from their feed's declared columns, with feed and month."""
    return header_mismatches(lines).select(
        "source_file", file_service().alias("service_type"),
        file_month().alias("source_month")).distinct()


# --- writes ------------------------------------------------------------------

def write_months(rows: DataFrame, path: str, compression: str = "zstd",
                 months: list[dt.date] | None = None, files_per_month: int | None = None) -> None:
    """Replace the ``source_month`` partitions present in ``rows``; keep all others.

    Of ``months``, those without any row are left with an empty partition.  With
    ``files_per_month``, each of ``months`` gets that many files, fewer only if it has fewer
    rows; by default every task writes its own.
    """
    months = months or []
    if files_per_month:
        rows = _dealt(rows, months, files_per_month)
    written = Observation()
    if months:
        rows = rows.observe(written, *(
            F.count_if(F.col("source_month") == F.lit(m)).alias(m.isoformat()) for m in months))
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy("source_month")
     .parquet(path))
    for month in months:
        count = written.get[month.isoformat()]
        if not count:
            replace_month(rows.limit(0), path, month, compression)
        elif files_per_month:
            _complete_files(rows.sparkSession, path, month, min(files_per_month, count), compression)


def _dealt(rows: DataFrame, months: list[dt.date], k: int) -> DataFrame:
    """Rows in ``k`` partitions for each month, dealt in turn as they are read."""
    place = F.array_position(F.array(*(F.lit(m) for m in months)), F.col("source_month")) - 1
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(k))
    return _one_partition_each(rows.withColumn("_bucket", place * k + turn), len(months) * k)


def _complete_files(spark: SparkSession, path: str, month: dt.date, k: int, compression: str) -> None:
    """Spread a month anew over ``k`` files if dealing left it with fewer.

    That can only happen to a month of few rows.
    """
    folder = f"{path}/source_month={month.isoformat()}"
    if sum(n.endswith(".parquet") for n in names(spark, folder)) < k:
        copy = run_folder(spark, "spread_month")
        spark.read.parquet(folder).write.parquet(copy)
        replace_month(spread_evenly(spark.read.parquet(copy), k), path, month, compression)


def replace_month(rows: DataFrame, table: str, month: dt.date, compression: str = "zstd") -> str:
    """Make ``rows`` the whole content of one month partition of ``table``."""
    path = f"{table.rstrip('/')}/source_month={month.isoformat()}"
    rows.drop("source_month").write.mode("overwrite").option(
        "compression", compression).parquet(path)
    return path


def copy_landed(feeds: dict[str, DataFrame], landed_root: str) -> str:
    """Landed tables by month under a new ``landed_root``, with the rows of ``feeds``."""
    for service, rows in feeds.items():
        write_months(rows.repartition("source_month"), table_path(landed_root, LANDED_TABLES[service]))
    return landed_root


def read_landed(spark: SparkSession, landed_root: str, service: str) -> DataFrame:
    feed = FEEDS[service]
    schema = T.StructType(feed.schema.fields + [T.StructField("source_month", T.DateType())])
    return spark.read.schema(schema).parquet(table_path(landed_root, LANDED_TABLES[service]))


def convert_month(spark: SparkSession, lines: DataFrame, service: str, month: dt.date | str,
                  landed_root: str, compression: str = "zstd") -> DataFrame:
    """Parse one delivered month of one feed and replace that month of its landed table.

    The landing log is not consulted.  Returns the month's landed rows, read back.
    """
    month = as_month(month)
    rows = typed_rows(lines, service).where(F.col("source_month") == F.lit(month))
    path = table_path(landed_root, LANDED_TABLES[service])
    replace_month(rows, path, month, compression)
    return read_landed(spark, landed_root, service).where(F.col("source_month") == F.lit(month))


def open_months(delivered: DataFrame, log: DataFrame) -> DataFrame:
    """Delivered service months that the log doesn't hold as committed."""
    named = F.col("source_month").isNotNull() & F.col("service_type").isin(*FEEDS)
    return delivered.where(named).join(
        landed_months(log), ["service_type", "source_month"], "left_anti")


#: Log records that one run may write; the ids of different runs never meet.
EVENTS_PER_RUN = 2**20


def _append_events(log_path: str, events: DataFrame) -> None:
    """Add records to the log as one file, which appears whole; other runs may do the same."""
    spark, aside = events.sparkSession, f"{log_path}/_writing/{uuid.uuid4().hex}"
    events.coalesce(1).write.parquet(aside)
    part = next(n for n in names(spark, aside) if n.endswith(".parquet"))
    move(spark, f"{aside}/{part}", f"{log_path}/{part}")


def _claimed(spark: SparkSession, path: str, patience: float) -> bool:
    """Whether this run may take what ``path`` names; claims older than ``patience`` are void."""
    attempt = 1
    while not claim(spark, f"{path}.{attempt}"):
        if age_seconds(spark, f"{path}.{attempt}") < patience:
            return False
        attempt += 1
    return True


def land_months(spark: SparkSession, log_path: str, landed_root: str,
                due: Callable[[DataFrame], DataFrame],
                read: Callable[[str, list[dt.date]], DataFrame], compression: str = "zstd",
                files_per_month: int | None = None, patience: float = 0,
                at_once: int | None = None) -> list[tuple[str, dt.date]]:
    """Land the service months that are ``due`` by the log, and return those that this run landed.

    ``read`` gives a service's rows of some months.  Months are claimed, started, written
    and committed ``at_once`` at a time, by default all together.
    """
    def logged() -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)

    def waiting() -> dict[tuple[str, dt.date], int]:
        """Months due that no other run is at work on, with their latest record."""
        latest = latest_events(logged()).select("service_type", "source_month", "event", "logged_at", "log_id")
        since = dt.datetime.now() - dt.timedelta(seconds=patience)
        rows = due(logged()).join(latest, ["service_type", "source_month"], "left").collect()
        return {(r.service_type, r.source_month): r.log_id or 0 for r in rows
                if not (patience and r.event == "started" and r.logged_at > since)}

    todo = sorted(waiting().items())
    if not todo:
        return []
    last = logged().agg(F.max("run_id").alias("r"), F.max("logged_at").alias("t")).first()
    run_id = (last["r"] or 0) + 1
    while not claim(spark, f"{log_path}/_claims/run-{run_id}"):
        run_id += 1
    log_id, landed = run_id * EVENTS_PER_RUN, []
    # Runs that start together begin with different months.
    first = run_id % len(todo)
    for some in batched(todo[first:] + todo[:first], at_once or len(todo)):
        mine = [(s, m) for (s, m), latest in some if _claimed(
            spark, f"{log_path}/_claims/{s}-{m.isoformat()}-{latest}", patience)]
        if patience and mine:
            still = waiting()
            mine = [x for x in mine if x in still]
        if not mine:
            continue
        mine.sort()
        _append_events(log_path, log_events(spark, mine, "started", run_id, log_id, last["t"]))
        for service in sorted({s for s, _ in mine}):
            months = [m for s, m in mine if s == service]
            write_months(read(service, months), table_path(landed_root, LANDED_TABLES[service]),
                         compression, months, files_per_month)
        _append_events(log_path, log_events(
            spark, mine, "committed", run_id, log_id + len(mine), last["t"]))
        log_id += 2 * len(mine)
        landed += mine
    return landed


def rows_of(lines: DataFrame) -> Callable[[str, list[dt.date]], DataFrame]:
    """Typed rows of some months of a service's delivered lines."""
    data = data_lines(lines)

    def read(service: str, months: list[dt.date]) -> DataFrame:
        mine = data.where(of_service(service) & F.col("source_month").isin(months))
        return bind_fields(mine, FEEDS[service], keep=["source_month"])
    return read


def land_new_files(spark: SparkSession, lines: DataFrame, log_path: str, landed_root: str,
                   strict_headers: bool = False, compression: str = "zstd",
                   files_per_month: int | None = None, patience: float = 0,
                   at_once: int | None = None) -> DataFrame:
    """Land every delivered service month that is not committed yet.

    Appends 'started' events, writes each feed's months as their own
    partitions, then appends 'committed' events.  Returns one row per month
    landed by this run with ``rows_landed``, counted from the written data.

    With ``strict_headers``, files whose header differs from the declared columns are
    refused and named in the log output.  Their months stay open, so that a corrected
    delivery lands them whole; all other months land.
    """
    delivered = delivered_months(lines)
    if strict_headers:
        refused = refused_files(lines)
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
        for row in refused.join(open_months(delivered, log), ["service_type", "source_month"]).select(
                "source_file").toLocalIterator():
            logger.warning("refused, header differs from the declared columns: %s", row[0])
        delivered = delivered.join(refused, ["service_type", "source_month"], "left_anti")
    landed = land_months(spark, log_path, landed_root, lambda log: open_months(delivered, log),
                         rows_of(lines), compression, files_per_month, patience, at_once)
    return landed_counts(spark, landed_root, landed)


def land_csv_files(spark: SparkSession, root: str, log_path: str, landed_root: str,
                   compression: str = "gzip", files_per_month: int | None = 12) -> DataFrame:
    """Land the CSV files below ``root`` whose service months are not committed yet.

    The same protocol and rows as ``land_new_files``.  A month may come in several files,
    gzip or plain.  Returns for each month landed the number of ``files`` it came in,
    ``rows_landed``, ``null_pickups`` and the exact ``total_amount``.
    """
    files = delivered_files(spark, root)
    counts = {(r.service_type, r.source_month): r["count"] for r in files.groupBy(
        "service_type", "source_month").count().collect()}

    def read(service: str, months: list[dt.date]) -> DataFrame:
        paths = [r.path for r in files.where((F.col("service_type") == service) & F.col(
            "source_month").isin(months)).select("path").collect()]
        lines = read_lines(spark, paths).withColumn("source_month", file_month("source_file"))
        return bind_fields(lines, FEEDS[service], keep=["source_month"])

    due = files.select("service_type", "source_month").distinct()
    landed = land_months(spark, log_path, landed_root, lambda log: open_months(due, log), read,
                         compression, files_per_month)
    figures = [spark.createDataFrame([], LANDED_FIGURES)]
    for service in sorted({s for s, _ in landed}):
        months = [m for s, m in landed if s == service]
        named = spark.createDataFrame([(service, m, counts[service, m]) for m in months],
                                      "service_type string, source_month date, files bigint")
        pickup = F.col(FEEDS[service].pickup_column)
        rows = read_landed(spark, landed_root, service).where(F.col("source_month").isin(months))
        sums = rows.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("rows_landed"), F.count_if(pickup.isNull()).alias("null_pickups"),
            exact_sum("total_amount").alias("total_amount"))
        figures.append(named.join(sums, "source_month", "left").fillna(
            0, ["rows_landed", "null_pickups"]).select(
            "service_type", "source_month", "files", "rows_landed", "null_pickups", "total_amount"))
    return reduce(DataFrame.union, figures)


#: What a landing of CSV files reports.
LANDED_FIGURES = ("service_type string, source_month date, files bigint, rows_landed bigint, "
                  "null_pickups bigint, total_amount double")


def land_in_parallel(spark: SparkSession, lines: DataFrame, log_path: str, landed_root: str,
                     runs: int, patience: float) -> DataFrame:
    """Several landing runs on one delivery that start together and share the months.

    Returns each month they landed with its ``rows_landed`` and its ``commits``, which is 1.
    """
    before = spark.read.schema(LOG_SCHEMA).parquet(log_path).agg(F.max("run_id")).first()[0] or 0
    with ThreadPoolExecutor(runs) as pool:
        started = [pool.submit(land_new_files, spark, lines, log_path, landed_root, patience=patience,
                               at_once=1) for _ in range(runs)]
        for run in started:
            run.result()
    commits = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(
        (F.col("run_id") > before) & (F.col("event") == "committed")).groupBy(
        "service_type", "source_month").agg(F.count(F.lit(1)).alias("commits"))
    months = [(r.service_type, r.source_month) for r in commits.collect()]
    return landed_counts(spark, landed_root, months).join(commits, ["service_type", "source_month"])


def landed_counts(spark: SparkSession, landed_root: str,
                  months: list[tuple[str, dt.date]]) -> DataFrame:
    """Rows in the landed partitions of the given service months (0 when empty)."""
    if not months:
        return spark.createDataFrame([], "service_type string, source_month date, rows_landed bigint")
    wanted = spark.createDataFrame(months, "service_type string, source_month date")
    parts = []
    for service in sorted({s for s, _ in months}):
        mlist = [m for s, m in months if s == service]
        landed = read_landed(spark, landed_root, service).where(F.col("source_month").isin(mlist))
        parts.append(landed.groupBy("source_month").count()
                     .select(F.lit(service).alias("service_type"), "source_month",
                             F.col("count").alias("rows_landed")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = wanted.join(counts, ["service_type", "source_month"], "left")
    return out.select("service_type", "source_month",
                      F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"))


def quarantine_and_land(spark: SparkSession, lines: DataFrame, out: str,
                        compression: str = "zstd") -> None:
    """Write failing lines to ``<out>/quarantine`` and land the rest under ``<out>/landed``.

    Each line's reason is computed by the same deterministic classification
    in both writes, so every line lands or is quarantined, never both, and no
    line is shuffled to match the two.
    """
    root = out.rstrip("/")
    classified = classify_lines(lines)
    (classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
     .write.mode("errorifexists").parquet(f"{root}/quarantine"))
    passing = classified.where(F.col("reason").isNull())
    for service, feed in FEEDS.items():
        rows = bind_fields(passing.where(F.col("service_type") == service), feed,
                           keep=["source_month"])
        write_months(rows, table_path(f"{root}/landed", LANDED_TABLES[service]), compression)


def redelivery_reconciliation(lines: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Delivered data lines against landed rows for each re-delivered service month.

    The delivered months come from file names alone (one small distinct), so
    the landed tables are scanned only for those months and the delivered
    lines are parsed once, for their counts.
    """
    months = delivered_months(lines).where(F.col("source_month").isNotNull())
    months = broadcast_if_small(months)
    parts = []
    for service, df in feeds.items():
        wanted = months.where(F.col("service_type") == service).select("source_month")
        landed = df.select("source_month").join(wanted, "source_month", "left_semi")
        parts.append(landed.groupBy("source_month").agg(F.count(F.lit(1)).alias("landed_rows"))
                     .withColumn("service_type", F.lit(service)))
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p)
    delivered = data_lines(lines).groupBy("service_type", "source_month").agg(
        F.count(F.lit(1)).alias("delivered_rows"))
    # Files without data lines still count as delivered.
    out = landed.join(delivered, ["service_type", "source_month"], "left").fillna(
        0, ["delivered_rows"])
    return out.select("service_type", "source_month", "landed_rows", "delivered_rows",
                      (F.col("delivered_rows") - F.col("landed_rows")).alias("difference"))


def _one_partition_each(rows: DataFrame, k: int) -> DataFrame:
    """Rows by their ``_bucket``, 0 to ``k`` - 1, each in a partition of its own.

    A bucket goes by a key that hash partitioning sends to its own partition.
    """
    candidates = rows.sparkSession.range(0, 64 * k + 64).select(
        F.col("id").alias("_key"), F.pmod(F.hash("id"), F.lit(k)).cast("long").alias("_bucket"))
    keys = broadcast_if_small(candidates.groupBy("_bucket").agg(F.min("_key").alias("_key")))
    return rows.withColumn("_bucket", F.col("_bucket").cast("long")).join(keys, "_bucket").repartition(
        k, "_key").drop("_bucket", "_key")


def spread_evenly(df: DataFrame, k: int) -> DataFrame:
    """Rows of ``df`` in exactly ``k`` partitions whose sizes differ by at most one.

    Every row gets a global position from per-partition counts (a tiny
    aggregate) plus its place within its partition; position mod ``k`` picks
    its output partition.
    """
    tagged = df.withColumns({
        "_pid": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    })
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    offsets = broadcast_if_small(offsets.select("_pid", "_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    positioned = tagged.join(offsets, "_pid").withColumn(
        "_bucket", F.pmod(F.col("_offset") + local, F.lit(k)))
    return _one_partition_each(positioned.drop("_pid", "_mono", "_offset"), k)


def write_month_files(df: DataFrame, table: str, month: dt.date | str, k: int,
                      compression: str = "zstd") -> str:
    """Replace one month partition of ``table`` with ``k`` evenly sized files."""
    month = as_month(month)
    rows = df.where(F.col("source_month") == F.lit(month))
    return replace_month(spread_evenly(rows, k), table, month, compression)


# ---------------------------------------------------------------------------
# DuckDB statements of the landing results, used as test oracles.

_LATEST_SQL = """
SELECT service_type, source_month,
  arg_max(event, (logged_at, log_id)) AS event,
  arg_max(logged_at, (logged_at, log_id)) AS logged_at,
  arg_max(run_id, (logged_at, log_id)) AS run_id
FROM landing_log GROUP BY ALL
"""

LANDING_MONTH_HISTORY_SQL = """
WITH runs AS (
  SELECT service_type, source_month, run_id,
    MIN(logged_at) FILTER (event = 'started') AS started_at,
    MAX(logged_at) FILTER (event = 'committed') AS committed_at
  FROM landing_log WHERE event IN ('started', 'committed') GROUP BY ALL)
SELECT *, CAST(CASE WHEN committed_at IS NOT NULL THEN
  ROW_NUMBER() OVER (PARTITION BY service_type, source_month
                     ORDER BY committed_at NULLS LAST, run_id NULLS FIRST) END AS INTEGER)
  AS landing_no
FROM runs
"""

INTERRUPTED_LANDINGS_SQL = f"""
SELECT service_type, source_month, logged_at AS started_at, run_id
FROM ({_LATEST_SQL}) l WHERE event = 'started'
"""

MISSING_MONTHS_SQL = f"""
WITH w AS (SELECT CAST(DATE '2024-03-01' - INTERVAL (k) MONTH AS DATE) AS source_month
           FROM range(6) t(k)),
s AS (SELECT * FROM (VALUES ('yellow'), ('green')) v(service_type)),
done AS (SELECT service_type, source_month FROM ({_LATEST_SQL}) l WHERE event = 'committed')
SELECT s.service_type, w.source_month FROM s CROSS JOIN w
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.service_type = s.service_type
                  AND d.source_month = w.source_month)
"""

_FILES_SQL = r"""
SELECT l.source_file, l.line_no, l.line, h.line AS header,
  regexp_extract(l.source_file, '^([^/]+)/', 1) AS service_type,
  TRY_CAST(regexp_extract(l.source_file, 'tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE)
    AS source_month
FROM feed_lines l LEFT JOIN (SELECT source_file, line FROM feed_lines WHERE line_no = 1) h
  USING (source_file)
"""

_DATA_LINES_SQL = f"""
SELECT * FROM ({_FILES_SQL}) f
WHERE line_no <> 1 AND NOT regexp_full_match(line, '\\s*')
  AND (header IS NULL OR line <> header)
"""

LAND_NEW_FEED_FILES_SQL = f"""
WITH done AS (SELECT service_type, source_month FROM ({_LATEST_SQL}) l WHERE event = 'committed'),
delivered AS (SELECT DISTINCT service_type, source_month FROM ({_FILES_SQL}) f
              WHERE service_type IN ('yellow', 'green') AND source_month IS NOT NULL),
todo AS (SELECT * FROM delivered d WHERE NOT EXISTS (
  SELECT 1 FROM done WHERE done.service_type = d.service_type
    AND done.source_month = d.source_month)),
counts AS (SELECT service_type, source_month, COUNT(*) AS n FROM ({_DATA_LINES_SQL}) x GROUP BY ALL)
SELECT t.service_type, t.source_month, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_landed
FROM todo t LEFT JOIN counts c USING (service_type, source_month)
"""

REDELIVERY_RECONCILIATION_SQL = f"""
WITH d AS (SELECT service_type, source_month, COUNT(*) AS delivered_rows
           FROM ({_DATA_LINES_SQL}) x GROUP BY ALL),
l AS (SELECT 'yellow' AS service_type, source_month, COUNT(*) AS landed_rows
      FROM yellow_trips GROUP BY ALL
      UNION ALL SELECT 'green', source_month, COUNT(*) FROM green_trips GROUP BY ALL)
SELECT service_type, source_month, landed_rows, delivered_rows,
  delivered_rows - landed_rows AS difference
FROM l JOIN d USING (service_type, source_month)
"""

FEED_FILE_INVENTORY_SQL = f"""
SELECT source_file, any_value(service_type) AS service_type,
  any_value(source_month) AS source_month, source_file LIKE '%.gz' AS compressed,
  coalesce(any_value(header) = CASE any_value(service_type)
      WHEN 'yellow' THEN '{FEEDS["yellow"].header}'
      WHEN 'green' THEN '{FEEDS["green"].header}' END, false) AS header_ok,
  COUNT(*) AS total_lines,
  COUNT(*) FILTER (WHERE line_no <> 1 AND NOT regexp_full_match(line, '\\s*')
                   AND (header IS NULL OR line <> header)) AS data_lines
FROM ({_FILES_SQL}) f GROUP BY source_file
"""

HEADER_SCHEMA_CHECK_SQL = f"""
WITH h AS (
  SELECT source_file, string_split(line, ',') AS found,
    CASE regexp_extract(source_file, '^([^/]+)/', 1)
      WHEN 'yellow' THEN {[n for n in FEEDS["yellow"].names]}
      WHEN 'green' THEN {[n for n in FEEDS["green"].names]}
      ELSE []::VARCHAR[] END AS expected
  FROM feed_lines WHERE line_no = 1),
p AS (SELECT source_file, found, expected,
        unnest(range(1, greatest(len(found), len(expected)) + 1)) AS position FROM h)
SELECT source_file, CAST(position AS INTEGER) AS position,
  CASE WHEN position <= len(expected) THEN expected[position] END AS expected,
  CASE WHEN position <= len(found) THEN found[position] END AS found
FROM p
WHERE (CASE WHEN position <= len(expected) THEN expected[position] END) IS DISTINCT FROM
      (CASE WHEN position <= len(found) THEN found[position] END)
"""

# DuckDB: the rows that spreading yellow 2023-01 over files must keep, as a bag.
SPREAD_INTO_N_FILES_SQL = "SELECT * FROM yellow_trips WHERE source_month = DATE '2023-01-01'"
