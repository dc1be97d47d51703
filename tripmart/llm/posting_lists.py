"""An index of texts by their terms, in shards of compressed blocks.

A shard covers consecutive documents.  Each of its terms has a list of the documents
that hold it, in blocks of BLOCK entries packed into bytes.  A block's header, its last
document, highest count and shortest text, bounds what the block can add to a score
without unpacking it, whatever statistics the score uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Entries of a block.
BLOCK = 128
#: Terms, repeats counted, and documents after which a shard is closed.
SHARD_ENTRIES = 2_000_000

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: One row per term of a shard.  The row without a term describes the shard: how many
#: documents have terms, how many terms these are, and all ids and lengths as ``blocks``.
INDEX = ("shard long, term binary, documents long, occurrences long, last_entry array<int>, "
         "highest_count array<int>, shortest_text array<int>, blocks array<binary>")


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes, 7 bits in each, and where each number ends."""
    width = 1 + sum((values >> bits > 0).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(width)
    made = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(width.max(initial=0))):
        has = width > k
        more = (width[has] > k + 1).astype(np.uint8) << 7
        made[(ends - width)[has] + k] = (values[has] >> 7 * k & 127).astype(np.uint8) | more
    return made, ends


def unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(raw < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    shift = 7 * (np.arange(len(raw)) - np.repeat(starts, ends - starts))
    return np.add.reduceat((raw & 127).astype(np.int64) << shift, starts)


class _Codes(dict):
    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code


class _Shard:
    def __init__(self, number: int) -> None:
        self.number, self.size = number, 0
        self.codes, self.found, self.ids = _Codes(), [], []

    def add(self, doc_id: int, text: bytes | None) -> None:
        held = terms(text)
        self.found.append(np.fromiter(map(self.codes.__getitem__, held), np.int64, len(held)))
        self.ids.append(doc_id)
        self.size += len(held)

    def rows(self) -> pa.RecordBatch:
        lengths = np.array([len(f) for f in self.found], np.int64)
        entries, counts = np.unique(
            np.concatenate(self.found) << 32 | np.repeat(np.arange(len(lengths)), lengths),
            return_counts=True)
        term, doc = entries >> 32, entries & 2**32 - 1
        held = np.bincount(term, minlength=len(self.codes))
        first = np.cumsum(held) - held
        blocks = -(-held // BLOCK)
        upto = np.cumsum(blocks)
        start = np.repeat(first, blocks) + BLOCK * (
            np.arange(blocks.sum()) - np.repeat(upto - blocks, blocks))
        end = np.concatenate([start[1:], [len(doc)]]) if len(start) else start
        steps = np.diff(doc, prepend=0)
        steps[first] = doc[first] + 1
        data, ends = packed(np.column_stack([steps - 1, counts - 1]).ravel())
        own = np.array([len(self.ids), len(self.ids)]), [
            np.array(self.ids, np.int64).tobytes(), lengths.astype(np.int32).tobytes()]
        limits = np.concatenate([[0], ends[2 * end - 1]]) if len(start) else np.zeros(1, np.int64)
        payload = pa.Array.from_buffers(pa.binary(), len(start), [
            None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(data)])
        offsets = pa.array(np.concatenate([[0, 0], upto]).astype(np.int32))

        def header(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))

        some = len(start) > 0
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(held) + 1, self.number)), pa.array([None, *self.codes], pa.binary()),
            pa.array(np.concatenate([[np.count_nonzero(lengths)], held])),
            pa.array(np.concatenate([[self.size], np.bincount(term, counts, len(held)).astype(np.int64)])),
            header(doc[end - 1]), header(np.maximum.reduceat(counts, start) if some else counts),
            header(np.minimum.reduceat(lengths[doc], start) if some else counts),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0, 2], upto + 2]).astype(np.int32)),
                                     pa.concat_arrays([pa.array(own[1], pa.binary()), payload])),
        ], [c.split()[0] for c in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    shard = _Shard(number)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                batch.column("text").cast(pa.large_binary())):
            shard.add(doc_id, text.as_py())
            if shard.size + len(shard.ids) >= SHARD_ENTRIES:
                yield shard.rows()
                number += 1
                shard = _Shard(number)
    if shard.ids:
        yield shard.rows()


def index_texts(docs: DataFrame) -> DataFrame:
    """The index (INDEX) of all rows of ``docs`` that have a ``doc_id``."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_index, INDEX)
