"""Pack documents into training sequences by best fit under conflicts.

A sequence should not show a model the same text twice, nor one source only.
Open sequences are ordered by the room left and carry two bitmaps: the duplicate
clusters and the sources they hold.  A document goes to the sequence with the
least sufficient room; where the bitmaps conflict, the search moves on to the next
larger room until it finds the tightest compatible sequence.

Documents are packed in stretches that follow each other, so sequences keep the order in
which the documents came, give or take a stretch.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections import Counter
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.text import WORD, saved
from tripmart.operators.zones import broadcast_if_small

#: Words of a sequence.
CAPACITY = 2048
#: Words packed together, about.
STRETCH_WORDS = 200_000

PIECES = "sequence_id long, place int, doc_id long, doc_start long, n_words long, text string"


def _bits(keys: list, allowed: dict) -> list[int]:
    """A bit for each key's bitmap entry, none for keys that occur once.

    A key that ``allowed`` lets into a sequence k times has k bits, used in turn.
    """
    count, seen, first = Counter(keys), Counter(), {}
    bits, free = [], 0
    for key in keys:
        if count[key] == 1:
            bits.append(0)
            continue
        width = allowed.get(key, 1)
        if key not in first:
            first[key], free = free, free + width
        bits.append(1 << (first[key] + seen[key] % width))
        seen[key] += 1
    return bits


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence of each size (1 to ``capacity``), largest first.

    No sequence holds two members of a cluster.  Of a source it holds one; of a source
    with more documents than there are sequences, up to twice its even share.
    """
    least = max(1, math.ceil(sum(sizes) / capacity))
    allowed = {s: math.ceil(2 * n / least) for s, n in Counter(sources).items()}
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    source_bit = _bits([sources[i] for i in order], allowed)
    cluster_bit = _bits([clusters[i] for i in order], {})
    rooms: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Clusters that all sequences with this room hold, or some of these clusters.
    common = [0] * (capacity + 1)
    held_sources: list[int] = []
    held_clusters: list[int] = []
    where = [0] * len(sizes)
    for i, source, cluster in zip(order, source_bit, cluster_bit):
        size = sizes[i]
        found = None
        for at in range(bisect_left(rooms, size), len(rooms)):
            room = rooms[at]
            if common[room] & cluster:
                continue
            found = next(((room, k) for k, b in enumerate(by_room[room])
                          if not (held_sources[b] & source or held_clusters[b] & cluster)), None)
            if found:
                break
            common[room] = reduce(and_, (held_clusters[b] for b in by_room[room]))
        if found:
            room, k = found
            b = by_room[room].pop(k)
            if not by_room[room]:
                rooms.remove(room)
        else:
            room, b = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[b] |= source
        held_clusters[b] |= cluster
        left = room - size
        if left:
            if not by_room[left]:
                insort(rooms, left)
                common[left] = held_clusters[b]
            common[left] &= held_clusters[b]
            by_room[left].append(b)
        where[i] = b
    return where


def _pieces(text: str | None, starts: range) -> list[str | None]:
    """The text in parts that begin behind so many words; together they are the text."""
    if text is None or len(starts) == 1:
        return [text] * len(starts)
    ends = [0, *(m.end() for m in re.finditer(WORD, text))]
    places = [*(ends[start] for start in starts), len(text)]
    return [text[a:b] for a, b in zip(places, places[1:])]


def pack_documents(docs: DataFrame, size: Column, source: str, cluster: Column,
                   capacity: int = CAPACITY, order: tuple[Column, Column] | None = None,
                   text: Column | None = None) -> DataFrame:
    """One row per piece of a document: ``sequence_id``, ``place`` in the sequence,
    ``doc_id``, ``doc_start``, ``n_words`` and ``text``, the piece itself.

    ``order`` has the part of the table that a row is in and its place there; sequences are
    numbered in that order.  Without it rows are taken as they come.  Without ``text``
    pieces have none.

    Documents longer than a sequence fill whole sequences; only their last piece is
    packed with others.  Documents without words get one row without a sequence.  Rows
    with null clusters conflict with none; a null source is one source; repeated rows
    are packed apart if their clusters say so.
    """
    part, place = order or (F.spark_partition_id(), F.monotonically_increasing_id())
    rows = saved(docs.select(
        "doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.col(source).cast("string").alias("source"), F.xxhash64(cluster).alias("cluster"),
        cluster.isNull().alias("alone"), part.alias("part"), place.alias("row"),
        (F.lit(None).cast("string") if text is None else text).alias("text")), "packing")
    # One row for each part, which is a file or what one task read.
    parts = rows.groupBy("part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.orderBy("part")) - F.col("words")
    parts = broadcast_if_small(parts.select("part", before.alias("before")))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("upto").reset_index()
        clusters = [("row", i) if alone else c
                    for i, alone, c in zip(group.index, group.alone, group.cluster)]
        tails = ((group["size"] - 1) % capacity + 1).tolist()
        where = best_fit(tails, group.source.tolist(), clusters, capacity)
        full, made = max(where) + 1, []
        for i, (doc, n, tail, b, text) in enumerate(zip(group.doc_id, group["size"], tails, where, group.text)):
            starts = range(0, n, capacity)
            for start, piece in zip(starts, _pieces(text, starts)):
                last = start == n - tail
                made.append((b if last else full, i, doc, start, tail if last else capacity, piece))
                full += not last
        out = pd.DataFrame(made, columns=["sequence_id", "i", "doc_id", "doc_start", "n_words", "text"])
        # Sequences come in the order of their documents.
        turn = out.groupby("sequence_id").i.mean().rank(method="first").astype("int64") - 1
        out["sequence_id"] = (int(group.stretch[0]) << 32) + out.sequence_id.map(turn)
        out["place"] = out.groupby("sequence_id").cumcount()
        return out[[c.split()[0] for c in PIECES.split(", ")]].astype({"doc_id": "Int64"})

    so_far = F.sum("size").over(Window.partitionBy("part").orderBy("row"))
    packed = (
        rows.where("size > 0").withColumn("so_far", so_far).join(parts, "part")
        .withColumn("upto", F.col("before") + F.col("so_far"))
        .withColumn("stretch", F.floor((F.col("upto") - F.col("size")) / STRETCH_WORDS))
        .groupBy("stretch").applyInPandas(pack, PIECES)
    )
    empty = rows.where("size = 0").selectExpr(
        "CAST(NULL AS LONG)", "CAST(NULL AS INT)", "doc_id", "0L", "0L", "text")
    return packed.union(empty)
