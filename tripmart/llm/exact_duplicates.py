"""Exact duplicates by Grace hashing: complete contents meet in tables of bounded size.

Spark deals contents out by hash.  A task fills one hash table, which compares
whole contents, up to a number of bytes; contents that no longer fit go to spill
files by another hash, and each file is treated the same way in turn.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import SPACE_CLASS

#: Bytes of content in a hash table, at most.
TABLE_BYTES = 64 * 2**20
#: Spill files per level.
FANOUT = 16

Record = tuple[bytes, int | None, int]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+", " ")


def _smaller(a: int | None, b: int | None) -> int | None:
    return a if b is None else b if a is None else min(a, b)


def merge(records: Iterable[Record], folder: Path, table_bytes: int = TABLE_BYTES,
          level: int = 0) -> Iterator[Record]:
    """One record per distinct content: its smallest id and its number of rows.

    ``folder`` takes the spill files.  A content is either in the table or, always,
    in the same file, and every level settles a table full, so this ends.
    """
    table: dict[bytes, tuple[int | None, int]] = {}
    held, spilled = 0, {}
    for content, first, rows in records:
        if content in table:
            known, n = table[content]
            table[content] = _smaller(known, first), n + rows
        elif held < table_bytes:
            table[content] = first, rows
            held += len(content)
        else:
            bucket = xxhash.xxh3_64_intdigest(content, seed=level) % FANOUT
            if bucket not in spilled:
                spilled[bucket] = tempfile.NamedTemporaryFile(dir=folder)
            pickle.dump((content, first, rows), spilled[bucket])
    yield from ((content, *found) for content, found in table.items())
    table.clear()
    for file in spilled.values():
        file.seek(0)
        yield from merge(_unpickled(file), folder, table_bytes, level + 1)
        file.close()


def _unpickled(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes in the first column."""
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[0])
        if held >= size or len(part) >= 50_000:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        contents, ids, rows = (c.to_pylist() for c in batch.columns)
        yield from zip(contents, ids, rows)


_CONTENTS = pa.schema([("content", pa.binary()), ("keep_id", pa.int64()), ("rows", pa.int64())])
_GROUPS = pa.schema([("sha256", pa.string()), ("keep_id", pa.int64()), ("rows", pa.int64())])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge copies within a task first, so that a content of many copies travels once
    per task and not once per copy."""
    table: dict[bytes, tuple[int | None, int]] = {}
    held = 0
    for content, first, rows in _records(batches):
        known = table.get(content)
        table[content] = (_smaller(known[0], first), known[1] + rows) if known else (first, rows)
        held += 0 if known else len(content)
        if held > TABLE_BYTES:
            yield from _batches(((c, *x) for c, x in table.items()), _CONTENTS, 2**22)
            table, held = {}, 0
    yield from _batches(((c, *x) for c, x in table.items()), _CONTENTS, 2**22)


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryDirectory() as folder:
        groups = merge(_records(batches), Path(folder))
        yield from _batches(((hashlib.sha256(content).hexdigest(), keep, rows)
                             for content, keep, rows in groups), _GROUPS, 2**22)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (the smallest id with that text),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null texts equal empty ones.  Rows without an id stay only where no equal row has
    one.  Repeated rows count in ``group_size`` and share one verdict.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    groups = (
        rows.select(F.col("content").cast("binary").alias("content"), "doc_id",
                    F.lit(1).cast("long").alias("rows"))
        .mapInArrow(_combine, "content binary, keep_id long, rows long")
        .repartition(F.xxhash64("content"))
        .mapInArrow(_group, "text_sha256 string, keep_id long, group_size long")
    )
    return (
        rows.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
