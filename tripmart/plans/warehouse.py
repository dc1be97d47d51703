"""The revenue warehouse: a table of report loads that changes in one step.

Every load's rows lie in a folder of their own, ``data/load=<number>``, and are never
changed.  A version, one small file, lists the loads that count and how each was
published.  A load or undo first writes its rows, then the next version.  Readers use
the latest version, so they see the table before or after a change, and a stop at any
moment leaves one of the two.

A load can replace earlier rows.  Nothing is rewritten for that: a row counts unless a
later load covers its month or key.  Hence any load can be undone at any time, and the
others then count as if it had never run.

One publisher may write at a time; readers need not wait.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.revenue import REPORT_COLUMNS, REPORT_KEYS
from tripmart.operators.zones import broadcast_if_small
from tripmart.sources.small_files import names, put_text, read_text
from tripmart.sources.tables import REVENUE_PUBLISHED, table_schema

#: What a load replaces: nothing, rows of its months, rows with its keys, or everything.
COVERS = {"append": None, "months": ["revenue_month"], "keys": REPORT_KEYS, "all": []}


@dataclass
class Load:
    """One published report; ``notes`` are the publisher's own."""

    number: int
    mode: str = "append"
    notes: dict = field(default_factory=dict)


@dataclass
class _Version:
    number: int = 0
    last_load: int = -1
    loads: list[Load] = field(default_factory=list)


def _version(spark: SparkSession, table: str) -> _Version | None:
    known = [n for n in names(spark, f"{table}/versions") if n.endswith(".json")]
    if not known:
        return None
    found = json.loads(read_text(spark, f"{table}/versions/{known[-1]}"))
    return _Version(found["number"], found["last_load"], [Load(**x) for x in found["loads"]])


def _latest(spark: SparkSession, table: str) -> _Version:
    version = _version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no warehouse table at {table}")
    return version


def _switch(spark: SparkSession, table: str, old: _Version, loads: list[Load], last_load: int) -> None:
    new = _Version(old.number + 1, last_load, loads)
    put_text(spark, f"{table}/versions/{new.number:010d}.json", json.dumps(asdict(new)))


def exists(spark: SparkSession, table: str) -> bool:
    return _version(spark, table) is not None


def loads(spark: SparkSession, table: str) -> list[Load]:
    """The loads that count, in order."""
    return _latest(spark, table).loads


def _add(spark: SparkSession, table: str, old: _Version, rows: DataFrame, mode: str, notes: dict) -> int:
    if mode not in COVERS:
        raise ValueError(f"unknown mode {mode!r}; known: {sorted(COVERS)}")
    number = old.last_load + 1
    # Rows that a stopped load left under this number are replaced.
    rows.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{table}/data/load={number}")
    _switch(spark, table, old, [*old.loads, Load(number, mode, notes)], number)
    return number


def create(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """A new warehouse table that holds ``rows`` as its first load."""
    if exists(spark, table):
        raise FileExistsError(table)
    _add(spark, table, _Version(), rows, "append", {})
    return table


def publish(spark: SparkSession, table: str, report: DataFrame, mode: str = "append",
            notes: dict | None = None) -> int:
    """Publish a report and return the number of its load.

    ``mode`` says which earlier rows it replaces: 'append' none, 'months' those of every
    month in the report (a null month is one), 'keys' those with the report's zone, month
    and service, 'all' the whole table.
    """
    return _add(spark, table, _latest(spark, table), report, mode, notes or {})


def undo(spark: SparkSession, table: str, number: int) -> None:
    """Take one load back, as if it had never run and all others had."""
    old = _latest(spark, table)
    left = [x for x in old.loads if x.number != number]
    if len(left) == len(old.loads):
        raise ValueError(f"no load {number} in {table}")
    _switch(spark, table, old, left, old.last_load)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as of now; later changes don't reach the result."""
    counted = loads(spark, table)
    replaced = max((i for i, x in enumerate(counted) if x.mode == "all"), default=0)
    counted = counted[replaced:]
    schema = T.StructType([*table_schema(REVENUE_PUBLISHED).fields, T.StructField("load", T.IntegerType())])
    data = spark.read.schema(schema).parquet(f"{table}/data")
    rows = data.where(F.col("load").isin([x.number for x in counted]))
    for mode in ("months", "keys"):
        covering = [x.number for x in counted if x.mode == mode]
        if covering:
            keys = COVERS[mode]
            last = broadcast_if_small(data.where(F.col("load").isin(covering)).groupBy(
                *(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max("load").alias("_last")))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            rows = rows.join(last, [*same, F.col("load") < F.col("_last")], "left_anti")
    return rows.select(*REPORT_COLUMNS)
