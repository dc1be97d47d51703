"""The best documents for each query, by MaxScore over blocks of posting lists.

Scores add up over a query's terms (BM25 in whole numbers).  Each shard is searched by
itself for its best documents:

1. A term's list has an upper bound.  Lists that together stay below the score of the
   k-th best document so far cannot lift a new one above it.  Only the others, the
   essential ones, bring candidates.
2. In the remaining lists, the header of the block where a candidate would be tells the
   most it can still gain.  Candidates that fall short go before the block is unpacked.

The shards' results are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.posting_lists import index_texts, terms, unpacked
from tripmart.llm.text import saved

#: Documents returned for a query.
BEST = 20
#: Documents scored at a time; the bar to pass rises from one lot to the next.
LOT = 1024
#: Terms of the queries that are answered in one pass over the index.
QUERY_TERMS = 200_000


def term_weight(documents: int, holders: int) -> int:
    """The rarer a term, the more it weighs."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Lists:
    """What a shard's texts gain from each term."""

    def __init__(self, lengths: np.ndarray, documents: int, occurrences: int) -> None:
        self.documents, self.occurrences = documents, max(1, occurrences)
        self.norms = self.norm(lengths)

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths.astype(np.int64) * self.documents // self.occurrences

    @staticmethod
    def gain(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + 12 * norms)


class PostingList:
    """One term's documents in a shard; blocks are unpacked when first needed."""

    def __init__(self, lists: Lists, last_entry: np.ndarray, highest_count: np.ndarray,
                 shortest_text: np.ndarray, blocks: list[bytes]) -> None:
        self.lists, self.last_entry, self.blocks = lists, last_entry, blocks
        most = lists.gain(highest_count.astype(np.int64), lists.norm(shortest_text))
        #: The most a document can gain in each block, and 0 behind the last.
        self.bounds = np.append(most, 0)
        self.bound = int(most.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's documents and what they gain."""
        if number not in self.known:
            steps, counts = unpacked(self.blocks[number]).reshape(-1, 2).T + 1
            before = self.last_entry[number - 1] if number else -1
            docs = before + np.cumsum(steps)
            self.known[number] = docs, self.lists.gain(counts, self.lists.norms[docs])
        return self.known[number]

    def add_all(self, scores: np.ndarray, start: int, weight: int) -> None:
        """Add the gains of all documents from ``start`` on that ``scores`` has room for."""
        first, last = np.searchsorted(self.last_entry, [start, start + len(scores) - 1])
        for number in range(first, min(last + 1, len(self.blocks))):
            docs, gains = self.block(number)
            low, high = np.searchsorted(docs, [start, start + len(scores)])
            scores[docs[low:high] - start] += weight * gains[low:high]

    def gains(self, docs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """What ``docs`` gain, each looked up in its block."""
        found = np.zeros(len(docs), np.int64)
        for number in np.unique(numbers[numbers < len(self.blocks)]):
            own = numbers == number
            held, gains = self.block(number)
            place = np.searchsorted(held, docs[own])
            found[own] = np.where(held[place] == docs[own], gains[place], 0)
        return found


def best_of_shard(lists: list[tuple[PostingList, int]], ids: np.ndarray,
                  best: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``best`` documents for weighted lists, in no order."""
    lists = sorted(lists, key=lambda x: x[0].bound * x[1])
    limits = np.cumsum([0, *(x.bound * weight for x, weight in lists)])
    top_docs, top_scores, bar = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for start in range(0, len(ids), LOT):
        essential = int(np.searchsorted(limits[1:], bar))
        if essential == len(lists):
            break
        scores = np.zeros(min(LOT, len(ids) - start), np.int64)
        for held, weight in lists[essential:]:
            held.add_all(scores, start, weight)
        docs = np.flatnonzero((scores > 0) & (scores + limits[essential] >= bar))
        for i in reversed(range(essential)):
            held, weight = lists[i]
            numbers = np.searchsorted(held.last_entry, docs + start)
            able = scores[docs] + weight * held.bounds[numbers] + limits[i] >= bar
            docs, numbers = docs[able], numbers[able]
            if not len(docs):
                break
            scores[docs] += weight * held.gains(docs + start, numbers)
        docs = docs[scores[docs] >= bar]
        top_docs = np.concatenate([top_docs, docs + start])
        top_scores = np.concatenate([top_scores, scores[docs]])
        order = np.lexsort([ids[top_docs], -top_scores])[:best]
        top_docs, top_scores = top_docs[order], top_scores[order]
        if len(order) == best:
            bar = max(1, int(top_scores[-1]))
    return ids[top_docs], top_scores


def _query_lots(queries: DataFrame) -> Iterator[list[tuple[int, int, Counter]]]:
    """Queries as number, id and counted terms, so many at once as QUERY_TERMS allows."""
    lot, size = [], 0
    for number, row in enumerate(queries.select("item_id", "text").toLocalIterator()):
        counts = Counter(terms((row.text or "").encode()))
        lot.append((number, row.item_id, counts))
        size += len(counts)
        if size >= QUERY_TERMS:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _answers(index: DataFrame, lot: list[tuple[int, int, Counter]], documents: int,
             occurrences: int, best: int) -> DataFrame:
    """The best documents of every shard for the queries of one lot."""
    asked = sorted({term for _, _, counts in lot for term in counts})
    # At most QUERY_TERMS terms and those of one query.
    asked = F.broadcast(index.sparkSession.createDataFrame([(t,) for t in asked], "term binary"))
    lists = index.join(asked, "term", "left_semi")
    weights = {bytes(r.term): term_weight(documents, r.holders) for r in lists.groupBy("term").agg(
        F.sum("documents").alias("holders")).toLocalIterator()}
    lot = [(number, item, {t: n * weights[t] for t, n in counts.items() if weights.get(t)})
           for number, item, counts in lot]

    def search(shard: pa.Table) -> pa.Table:
        rows = {r["term"]: r for r in shard.to_pylist()}
        ids, lengths = rows.pop(None)["blocks"]
        ids, own = np.frombuffer(ids, np.int64), Lists(
            np.frombuffer(lengths, np.int32), documents, occurrences)
        held = {t: PostingList(own, *(np.array(r[c]) for c in (
            "last_entry", "highest_count", "shortest_text")), r["blocks"]) for t, r in rows.items()}
        found = []
        for number, item, counts in lot:
            docs, scores = best_of_shard(
                [(held[t], weight) for t, weight in counts.items() if t in held], ids, best)
            found.append(pa.table({
                "query": np.full(len(docs), number), "item_id": pa.array([item] * len(docs), pa.int64()),
                "doc_id": docs, "score": scores}))
        return pa.concat_tables(found)

    return index.where("term IS NULL").union(lists.select(index.columns)).groupBy("shard").applyInArrow(
        search, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's best documents.

    ``queries`` has ``item_id`` and ``text``; a term that it repeats counts as often.
    Equal scores rank by ``doc_id``; documents that score nothing are never returned.
    Null and empty texts have no terms: as documents they are not found, as queries they
    find nothing.  Documents without an id can't be named and are left out.  Each row of
    either table counts by itself, also a repeated one.
    """
    index = saved(index_texts(docs), "posting-lists")
    total = index.where("term IS NULL").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")).first()
    found = index.sparkSession.createDataFrame([], "query long, item_id long, doc_id long, score long")
    for lot in _query_lots(queries):
        found = found.union(_answers(index, lot, total.documents or 0, total.occurrences or 0, best))
    # Each task sends its best rows only.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")
