"""Shards of equal size or fixed capacity by best-fit-decreasing bin packing of indivisible groups.

Groups of equal texts stay together.  Large groups are packed one by one; small
ones are first gathered in lots by hash, so that the number of things to pack
depends on the number of shards and not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.text import saved

#: Lots per shard: shards differ by about one part in so many.
LOTS_PER_SHARD = 200
#: Parts in which a shard's rows are numbered.
SLOT_PARTS = 64
#: Shards of fixed capacity that one task packs.
SHARDS_PER_REGION = 500


def even_capacity(sizes: list[int], bins: int) -> int:
    """Room per bin that makes ``bins`` equal, apart from those that one size overfills."""
    left = sum(sizes)
    for size in sorted(sizes, reverse=True):
        if bins == 1 or size * bins <= left:
            break
        left, bins = left - size, bins - 1
    return max(1, -(-left // bins))


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int | None = None) -> list[int]:
    """The bin of each size.

    Largest first, each enters the bin with the least room that still holds it.  Where
    none does, a new bin opens; with a fixed number of ``bins``, the emptiest takes it.
    Bins are kept in order of their room and found by binary search.
    """
    room = [(capacity, b) for b in range(bins or 0)]
    opened, where = len(room), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        elif bins:
            left, b = room.pop()
        else:
            left, b, opened = capacity, opened, opened + 1
        where[i] = b
        insort(room, (left - sizes[i], b))
    return where


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return saved(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("g1"),
        F.xxhash64(F.lit("second"), text).alias("g2"),
        F.monotonically_increasing_id().alias("row")), "sharding")


def _with_units(rows: DataFrame, capacity: int, lots: int, hint: Callable) -> DataFrame:
    """Rows with the ``unit`` that they are packed in: a large group, a part of one, or a lot."""
    lot = max(1, capacity // LOTS_PER_SHARD)
    # At most total / lot groups are this large.
    large = (
        rows.groupBy("g1", "g2").agg(F.sum("size").alias("bytes")).where(F.col("bytes") >= lot)
        .select("g1", "g2", F.when(F.col("bytes") > capacity, F.ceil(F.col("bytes") / lot))
                .otherwise(1).cast("long").alias("pieces"))
    )
    return rows.join(hint(large), ["g1", "g2"], "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), F.pmod("g1", F.lit(lots)))
        .otherwise(F.xxhash64("g1", "g2", F.pmod(F.xxhash64("row"), "pieces"))))


def _with_slots(units: DataFrame, places: DataFrame, hint: Callable) -> DataFrame:
    placed = units.join(hint(places), "unit").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(SLOT_PARTS)))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part")
    counts = counts.select("shard", "part", (F.sum("count").over(before) - F.col("count"))
                           .alias("before"))
    in_part = Window.partitionBy("shard", "part").orderBy("row")
    return placed.withColumn("number", F.row_number().over(in_part)).join(
        hint(counts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("before") + F.col("number") - 1).alias("slot"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 bytes plus 8.  Rows with equal texts share a shard
    unless together they exceed a whole shard; such a group is split evenly.  Slots
    number a shard's rows from 0 without gaps.  Null texts equal empty ones; an empty table gives no rows.
    """
    rows = _measured(docs)
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Units depend on the number of shards only, so they and their places are few.
    units = _with_units(rows, max(1, -(-total // shards)), shards * LOTS_PER_SHARD, F.broadcast)
    sizes = units.groupBy("unit").agg(F.sum("size").alias("bytes")).orderBy("unit").collect()
    room = even_capacity([r.bytes for r in sizes], shards)
    where = best_fit_decreasing([r.bytes for r in sizes], room, shards)
    places = docs.sparkSession.createDataFrame(
        [(r.unit, shard) for r, shard in zip(sizes, where)], "unit long, shard int")
    return _with_slots(units, places, F.broadcast)


def fill_shards(docs: DataFrame, capacity: int) -> DataFrame:
    """As few shards as best fit needs, none with more than ``capacity`` bytes.

    Columns, sizes and odd rows are as in ``assign_shards``.  Only a row that is larger
    than ``capacity`` has a fuller shard, to itself.  The number of shards grows with the
    corpus, so they are packed region by region in tasks of their own; each region leaves
    at most a few shards partly empty.
    """
    if capacity < 1:
        raise ValueError("a shard needs room")
    rows = _measured(docs)
    total = rows.agg(F.sum("size")).first()[0] or 0
    lots = max(1, total * LOTS_PER_SHARD // capacity)
    units = saved(_with_units(rows, capacity, lots, lambda df: df), "sharding-units")
    # Rows that were dealt into one unit by chance and overfill a shard are packed singly.
    over = units.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("size").alias("n")).where(
        (F.col("bytes") > capacity) & (F.col("n") > 1)).select("unit", F.lit(True).alias("over"))
    units = saved(units.join(over, "unit", "left").withColumn(
        "unit", F.when(F.col("over"), F.xxhash64("unit", "row")).otherwise(F.col("unit"))), "sharding-units")

    def pack(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("unit")
        return region.assign(shard=best_fit_decreasing(region["bytes"].tolist(), capacity))[
            ["region", "unit", "shard"]]

    regions = max(1, total // capacity // SHARDS_PER_REGION)
    local = saved(
        units.groupBy("unit").agg(F.sum("size").alias("bytes"))
        .withColumn("region", F.pmod(F.xxhash64("unit"), F.lit(regions)))
        .groupBy("region").applyInPandas(pack, "region long, unit long, shard long"), "sharding-places")
    used = local.groupBy("region").agg((F.max("shard") + 1).alias("used"))
    first = used.select("region", (F.sum("used").over(Window.orderBy("region")) - F.col("used")).alias("first"))
    places = local.join(first, "region").select("unit", (F.col("first") + F.col("shard")).alias("shard"))
    return _with_slots(units, places, lambda df: df)
