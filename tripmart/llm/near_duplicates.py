"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each distinct shingle set gets a MinHash signature.
2. The forest's trees are sorted orders of the signatures, each by other values
   first.  A set's neighbours in an order share the longest prefix with it: few
   values where sets are sparse, many in crowded regions.  Neighbours that share
   BASE_DEPTH values or more, and whose signatures agree well, are candidates.
3. In a crowd of sets that are somewhat alike, others stand between two that are nearly
   equal.  Sets that meet many such strangers go through further trees, with more
   neighbours compared, until a round of trees finds no set another match.
4. Candidates that hang together form a region.  All links within a region are
   found on the full shingle sets, so a region's result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.text import saved
from tripmart.llm.word_runs import WordHashes

SHINGLE_WORDS = 5
#: Jaccard similarity of linked documents, in percent.
MIN_PERCENT = 80
#: Values of a signature.
VALUES = 96
TREES = 32
#: Values that neighbours must share, and values by which a tree sorts.
BASE_DEPTH, FULL_DEPTH = 5, 12
#: Neighbours looked at on either side, and in a crowd.
REACH, CROWD_REACH = 3, 16
#: Share of equal signature values below which a pair is not a candidate; four
#: standard deviations under the similarity looked for.
MIN_AGREEMENT = 0.64
#: Shingles whose links one task finds; larger regions are compared block by block.
BLOCK_SHINGLES = 2_000_000

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, (VALUES, 1), dtype=np.uint32)
_ORDERS = np.stack([_RNG.permutation(VALUES)[:FULL_DEPTH] for _ in range(TREES)])


def shingles(text: bytes | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` lower-cased words.

    A shorter text is one shingle; without words there is none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    many = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        many = (many ^ one[k:k + len(many)]) * np.uint64(0x9E3779B97F4A7C15)
        many ^= many >> np.uint64(32)
    return np.unique(many)


def signature(found: np.ndarray) -> np.ndarray:
    """The set's MinHash values, 16 bits each."""
    low = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (_FACTORS * low[at:at + 2048] + _OFFSETS).min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype(">u2")


def _texts(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    return batch.column(name).cast(pa.binary()).to_pylist()


def _sketch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(t, size, hashes) for t in _texts(batch, "text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                     pa.binary()),
            pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ], ["doc_id", "text_hash", "n_shingles", "set_id", "signature"])


def _fixed(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long binary values as rows of bytes."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(column), width)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    kind = pa.binary(rows.shape[1])
    return pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each tree: its number and the signature's values in its order."""
    for batch in batches:
        if not len(batch):
            continue
        values = _fixed(batch.column("signature"), 2 * VALUES).reshape(-1, VALUES, 2)
        sets = _fixed(batch.column("set_id"), 16)
        for tree, order in enumerate(_ORDERS):
            label = values[:, order].reshape(len(values), -1)
            number = np.full((len(values), 1), tree, np.uint8)
            yield pa.RecordBatch.from_arrays(
                [_binary(np.hstack([number, label])), _binary(sets)], ["label", "set_id"])


def _neighbours(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of a sorted order that share the base prefix."""
    shared = 1 + 2 * BASE_DEPTH
    labels, sets = np.empty((0, shared), np.uint8), np.empty((0, 16), np.uint8)
    for batch in batches:
        if not len(batch):
            continue
        labels = np.vstack([labels, _fixed(batch.column("label"), 1 + 2 * FULL_DEPTH)[:, :shared]])
        sets = np.vstack([sets, _fixed(batch.column("set_id"), 16)])
        pairs = []
        for reach in range(1, most + 1):
            same = (labels[reach:] == labels[:-reach]).all(axis=1)
            pairs.append(np.hstack([sets[reach:][same], sets[:-reach][same]]))
        found = np.unique(np.vstack(pairs).view("V32").ravel()).view(np.uint8).reshape(-1, 32)
        yield pa.RecordBatch.from_arrays(
            [_binary(found[:, :16]), _binary(found[:, 16:])], ["a", "b"])
        labels, sets = labels[-most:], sets[-most:]


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the signatures of each pair agree well."""
    for batch in batches:
        if len(batch):
            a, b = (_fixed(batch.column(c), 2 * VALUES).reshape(-1, VALUES, 2)
                    for c in ("signature_a", "signature_b"))
            near = (a == b).all(axis=2).mean(axis=1) >= MIN_AGREEMENT
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"])


def candidate_links(sketches: DataFrame, reach: int = REACH) -> DataFrame:
    """Pairs (``a``, ``b``) of set ids that are neighbours in a tree and agree well."""
    forest = sketches.mapInArrow(_plant, "label binary, set_id binary")
    ordered = forest.repartitionByRange("label", "set_id").sortWithinPartitions("label", "set_id")
    pairs = ordered.mapInArrow(partial(_neighbours, reach), "a binary, b binary").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    signed = sketches.select("set_id", "signature")
    judged = saved(
        pairs.join(signed.withColumnsRenamed({"set_id": "a", "signature": "signature_a"}), "a")
        .join(signed.withColumnsRenamed({"set_id": "b", "signature": "signature_b"}), "b")
        .mapInArrow(_judged, "a binary, b binary, near boolean"), "neighbours")
    # One stranger in each tree, on average, makes a crowd.
    crowded = judged.where("NOT near").select(F.explode(F.array("a", "b")).alias("set_id")).groupBy(
        "set_id").count().where(F.col("count") >= TREES).select("set_id")
    return judged.where("near").select("a", "b").union(
        _links_in_crowds(saved(signed.join(crowded, "set_id"), "crowded-sets")))


def _plant_more(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of another TREES trees, with half of each signature value to compare."""
    rng = np.random.default_rng(turn)
    orders = [rng.permutation(VALUES)[:FULL_DEPTH] for _ in range(TREES)]
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            values = _fixed(part.column("signature"), 2 * VALUES).reshape(-1, VALUES, 2)
            sets = _fixed(part.column("set_id"), 16)
            for tree, order in enumerate(orders):
                number = np.full((len(values), 1), tree, np.uint8)
                label = np.hstack([number, values[:, order].reshape(len(values), -1)])
                yield pa.RecordBatch.from_arrays(
                    [_binary(label), _binary(sets), _binary(values[:, :, 1])], ["label", "set_id", "low"])


def _near_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of a sorted order whose signatures agree well."""
    lows, sets = np.empty((0, VALUES), np.uint8), np.empty((0, 16), np.uint8)
    for batch in batches:
        for at in range(0, len(batch), 8192):
            part = batch.slice(at, 8192)
            lows = np.vstack([lows, _fixed(part.column("low"), VALUES)])
            sets = np.vstack([sets, _fixed(part.column("set_id"), 16)])
            pairs = []
            for reach in range(1, min(CROWD_REACH, len(sets) - 1) + 1):
                near = (lows[reach:] == lows[:-reach]).mean(axis=1) >= MIN_AGREEMENT
                pairs.append(np.hstack([sets[reach:][near], sets[:-reach][near]]))
            found = np.vstack([np.empty((0, 32), np.uint8), *pairs])
            yield pa.RecordBatch.from_arrays([_binary(found[:, :16]), _binary(found[:, 16:])], ["a", "b"])
            lows, sets = lows[-CROWD_REACH:], sets[-CROWD_REACH:]


def _links_in_crowds(crowded: DataFrame) -> DataFrame:
    """Links among ``crowded`` sets (``set_id``, ``signature``), from as many trees as it takes."""
    links, matched = crowded.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0), 0
    turn = 0 if crowded.isEmpty() else 1
    while turn:
        found = (
            crowded.mapInArrow(partial(_plant_more, turn), "label binary, set_id binary, low binary")
            .repartitionByRange("label", "set_id").sortWithinPartitions("label", "set_id")
            .mapInArrow(_near_neighbours, "a binary, b binary").where("a <> b")
        )
        links = links.union(saved(found.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-in-crowds"))
        now = links.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().count()
        turn, matched = (turn + 1 if now > matched else 0), now
    return links


def link_sets(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the first member of its component, exact for the sets given.

    An inverted list gives a set's overlap with all others at once.  After a few
    sets most of a region hangs together; only sets outside that part still have
    to be held against all others.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(codes, kind="stable")
    holders, starts = owners[by_code], np.searchsorted(codes[by_code], np.arange(codes.max() + 2))
    own = np.split(codes, np.cumsum(sizes)[:-1])
    root = np.arange(n)

    def compare(i: int) -> None:
        shared = np.bincount(np.concatenate(
            [holders[starts[c]:starts[c + 1]] for c in own[i]]), minlength=n)
        linked = 100 * shared >= min_percent * (sizes + sizes[i] - shared)
        joined = np.isin(root, np.unique(root[linked]))
        root[joined] = root[joined].min()

    first = range(0, n, max(1, n // 8))
    for i in first:
        compare(i)
    main = np.bincount(root).argmax()
    for i in np.flatnonzero(root != main):
        compare(i)
    return root


def _link_block(size: int, min_percent: int, group: pd.DataFrame) -> pd.DataFrame:
    hashes = WordHashes()
    sets = [shingles(t.encode(), size, hashes) for t in group.text]
    ids = group.set_id.to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[link_sets(sets, min_percent)]})


def _links_within(docs: DataFrame, sketches: DataFrame, regions: DataFrame, size: int,
                  min_percent: int) -> DataFrame:
    """True links inside each region, as one link per set to its component's first.

    ``whole`` marks links of regions that one task compared: they are final components.
    """
    members = sketches.join(regions.withColumnRenamed("node", "set_id"), "set_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "component").select(
        F.col("doc_id").alias("member"), "text_hash", "set_id", "component", "blocks",
        F.pmod(F.xxhash64("set_id"), "blocks").alias("block"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return _link_block(size, min_percent, group).assign(whole=group.blocks.iloc[0] == 1)

    # A block meets every other block of its region once.
    return (
        texts.join(members.hint("shuffle_hash"), (F.col("doc_id").eqNullSafe(F.col("member")))
                   & (texts.text_hash == members.text_hash))
        .dropDuplicates(["member", "set_id"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "blocks", "set_id", "text")
        .groupBy("component", "low", "high")
        .applyInPandas(link, "a binary, b binary, whole boolean")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``set_id``,
    ``component_id`` (the smallest id among all documents reachable over links) and
    ``kept``.

    Two documents are linked when their sets of ``shingle_words``-word shingles (A-Z
    in lower case) have a Jaccard similarity of ``min_percent`` or more.  Documents
    with equal sets are one node, however many there are.  Null and empty texts have
    no set and stand alone; rows without an id never name a component unless it has
    no other; repeated rows give repeated results; an empty table gives no rows.
    """
    narrow = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = saved(narrow.mapInArrow(
        partial(_sketch, shingle_words),
        "doc_id long, text_hash long, n_shingles long, set_id binary, signature binary"),
        "near-duplicates")
    # The smallest document speaks for all with the same set.
    nodes = saved(
        sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("of"),
            F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
        .select("set_id", "of.doc_id", "of.text_hash", "signature", "n_shingles"),
        "near-duplicate-sets")
    regions = connected_components(candidate_links(nodes))
    links = saved(_links_within(docs, nodes, regions, shingle_words, min_percent),
                  "near-duplicate-links")
    groups = links.where("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = groups.union(connected_components(links.where("NOT whole").select("a", "b")))
    named = (
        nodes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .select("set_id", "component", "doc_id", "text_hash")
    )
    keepers = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("keeper"))
    named = named.join(keepers, "component").select("set_id", "keeper")
    alone = F.col("set_id").isNull()
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", "set_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
                  & (F.col("text_hash") == F.col("keeper.text_hash")))).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest id.

    Of repeated rows (same id and text) one stays.  Documents without words stay.
    """
    kept = near_duplicate_groups(docs, shingle_words, min_percent).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"),
                       F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    return (rows.join(kept.hint("shuffle_hash"), same, "left_semi")
            .dropDuplicates(["row_id", "row_hash"]).select("document.*"))
