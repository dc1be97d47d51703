"""Remove long passages that an earlier document has already.

Windows of words are compared level by level, each of twice the length of the one
before.  A wanted window can only repeat if the shorter ones in it do, so windows that
repeat at one length alone go on to the next, until the wanted length is reached or no
candidate survives.

A shorter level need not compare all of its windows: the one with the least hash within
each wanted window speaks for it.  Equal passages have the same speakers, so no repeat
is lost, and about one window in fourteen is compared at half the wanted length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import SPACE_CLASS, saved, strip_space
from tripmart.llm.word_runs import WordHashes, run_hashes, second_hashes, sliding_least

#: Words of a passage that may stand in one document only.
WINDOW = 50
#: Levels start with windows of this many words or more.
LEAST_LENGTH = 20

_ROW = ["doc_id", "h1", "h2"]
_CANDIDATES = "doc_id long, h1 long, h2 long, hashes array<long>"
_WINDOWS = _CANDIDATES + ", seconds array<long>, places array<int>"


def levels(window: int) -> list[int]:
    """Lengths compared, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * LEAST_LENGTH:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    if kind == pa.int64():
        values = values.astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype())))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py()


def _speakers(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each wanted window the least hash of the windows of ``length`` words in it."""
    return sliding_least(run_hashes(words, length), window - length + 1)


def _begin(length: int, window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct speakers of every text that has a wanted window."""
    hashes = WordHashes()
    for batch in batches:
        words = [hashes.of(t) for t in _texts(batch)]
        long = np.array([len(w) >= window for w in words], bool)
        found = [np.unique(_speakers(w, length, window)) for w in words if len(w) >= window]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).filter(pa.array(long)) for c in _ROW), _lists(found, pa.int64())],
            [*_ROW, "hashes"])


def _extend(shorter: int, length: int, window: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Speakers of ``length`` words for the wanted windows whose shorter ones repeat.

    At full length a window speaks for itself, and its place is given too.
    """
    hashes = WordHashes()
    for batch in batches:
        found, seconds, places = [], [], []
        for text, alive in zip(_texts(batch), batch.column("alive").to_numpy(zero_copy_only=False)):
            words = hashes.of(text)
            on = np.isin(_speakers(words, shorter, window), alive.astype(np.int64).view(np.uint64))
            speakers = _speakers(words, length, window)[on]
            if length == window:
                seconds.append(run_hashes(second_hashes(words), length)[on])
                places.append(np.flatnonzero(on))
            else:
                speakers = np.unique(speakers)
            found.append(speakers)
        columns = [*(batch.column(c) for c in _ROW), _lists(found, pa.int64())]
        names = [*_ROW, "hashes"]
        if length == window:
            columns += [_lists(seconds, pa.int64()), _lists(places, pa.int32())]
            names += ["seconds", "places"]
        yield pa.RecordBatch.from_arrays(columns, names)


def _in_several(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that several documents hold, with the smallest id among these, ``holder``.

    Written out, so that Spark can split a common key when the rows are joined to it.
    """
    return saved(
        rows.groupBy(keys).agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
        .where("holder < last").drop("last"), "repeated-hashes")


def repeated_windows(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``h1``, ``h2`` and ``place`` of each window that a smaller id has too."""
    lengths = levels(window)
    for shorter, length in pairwise(lengths):
        hashes = candidates.select("doc_id", "h1", "h2", F.explode("hashes").alias("hash"))
        alive = hashes.join(_in_several(hashes, ["hash"]), "hash").groupBy(_ROW).agg(
            F.collect_set("hash").alias("alive"))
        candidates = saved(
            texts.join(alive.hint("shuffle_hash"), _ROW).mapInArrow(
                partial(_extend, shorter, length, window),
                _WINDOWS if length == window else _CANDIDATES), "repeated-passages")
        if length < window and candidates.isEmpty():
            return candidates.select(*_ROW, F.lit(0).alias("place"))
    windows = candidates.select(
        *_ROW, F.inline(F.arrays_zip("hashes", "seconds", "places"))).withColumnRenamed("places", "place")
    return (windows.join(_in_several(windows, ["hashes", "seconds"]), ["hashes", "seconds"])
            .where("doc_id > holder").select(*_ROW, "place"))


def _between(starts: Column, window: int) -> Column:
    """Runs of words (``start``, ``length``) outside windows with these sorted starts.

    The last run is open: it ends with the text.
    """
    ends = F.concat(starts, F.array(F.lit(2**31 - 1)))
    runs = F.transform(ends, lambda end, i: F.struct(
        F.coalesce(F.get(starts, i - 1) + window, F.lit(0)).alias("start"), end.alias("end")))
    return F.transform(F.filter(runs, lambda r: r["end"] > r["start"]), lambda r: F.struct(
        r["start"].alias("start"), (r["end"] - r["start"]).alias("length")))


def _one_level(length: int, window: int, texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(partial(_begin, length, window), _CANDIDATES)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per input row: ``document`` (its columns), ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay, joined by one space.

    A word goes if it lies in ``window`` consecutive words that also stand in a document
    with a smaller ``doc_id``, whatever that one loses itself.  Words are equal only
    letter by letter.  Null and empty texts have no words.  Rows with one id are one
    document and never take words from each other; rows without an id have no place in
    the order, so they stay whole and take nothing.
    """
    if window < 2 * LEAST_LENGTH:
        raise ValueError(f"a passage has {2 * LEAST_LENGTH} words or more")
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("second"), "text").alias("h2")]
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", *hashes)
    candidates = saved(_one_level(levels(window)[0], window, texts), "passages")
    # Of equal texts only the first is searched; the others go as a whole.
    first = candidates.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"))
    copies = candidates.select(_ROW).distinct().join(first, _ROW, "left_anti").select(
        *_ROW, F.array().cast("array<struct<start:int,length:int>>").alias("keep"))
    originals = candidates.join(first, _ROW, "left_semi")
    parts = repeated_windows(texts, originals, window).groupBy(_ROW).agg(
        F.sort_array(F.collect_set("place")).alias("starts")).select(
        *_ROW, _between(F.col("starts"), window).alias("keep"))
    verdicts = copies.union(parts).toDF("found_id", "found_h1", "found_h2", "keep")

    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), F.col("text"),
                       *hashes)
    same = ((F.col("row_id") == F.col("found_id")) & (F.col("h1") == F.col("found_h1"))
            & (F.col("h2") == F.col("found_h2")))
    plain = strip_space(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE_CLASS}]+", " "))
    words = F.split("plain", " ")
    kept = F.flatten(F.transform("keep", lambda r: F.slice(words, r["start"] + 1, r["length"])))
    return (
        rows.join(verdicts.hint("shuffle_hash"), same, "left")
        .select("document", "keep", plain.alias("plain"))
        .select("document", _words(F.col("plain")).alias("n_words"), "plain", F.when(
            F.col("keep").isNotNull(), F.array_join(kept, " ")).otherwise(F.col("plain")).alias("kept_text"))
        .select("document", "n_words", (F.col("n_words") - _words(F.col("kept_text"))).alias("n_removed"),
                "kept_text")
    )


def _words(text: Column) -> Column:
    """Number of words of a text that has one space between them."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(text == "", 0).otherwise(spaces + 1).cast("long")
