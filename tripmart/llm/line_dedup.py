"""Remove lines that several documents repeat, keeping each in one document.

Line hashes are range-partitioned and sorted by document, so one pass over the
sorted stream meets a line's last document first and counts the rest.  Decisions
come back as run-length keep maps per document; text moves only when a keep map
is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.text import ascii_lower, saved, strip_space

#: Shorter lines are never removed.
MIN_CHARS = 20
#: Lines in so many documents or more are removed from all but one.
MIN_DOCUMENTS = 3
#: Rows per line hash in the sorted stream, at most, however many documents have it.
BLOCKS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes held by ``min_documents`` documents or more, with the ``keeper``, the
    largest document id.

    Documents are first counted in blocks, so that a line of half the corpus adds
    BLOCKS rows to the sorted stream.
    """
    blocks = (
        lines.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block"))
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
    )
    of_line = Window.partitionBy("h1", "h2")
    stream = of_line.orderBy(F.col("last_id").desc_nulls_last(), "block")
    return (
        blocks.repartitionByRange("h1", "h2")
        .sortWithinPartitions("h1", "h2", F.col("last_id").desc_nulls_last(), "block")
        .withColumn("place", F.row_number().over(stream))
        .withColumn("documents", F.sum("documents").over(
            stream.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where((F.col("place") == 1) & (F.col("documents") >= min_documents))
        .select("h1", "h2", F.col("last_id").alias("keeper"))
    )


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of kept lines (``start``, ``length``) between sorted dropped places."""
    ends = F.concat(dropped, F.array(n_lines))
    runs = F.transform(ends, lambda end, i: F.struct(
        F.coalesce(F.get(dropped, i - 1) + 1, F.lit(0)).alias("start"),
        (end - F.coalesce(F.get(dropped, i - 1) + 1, F.lit(0))).alias("length")))
    return F.filter(runs, lambda r: r["length"] > 0)


def keep_maps(docs: DataFrame, min_chars: int = MIN_CHARS,
              min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For documents that lose lines: ``doc_id``, ``text_hash``, ``n_dropped`` and
    ``keep`` (runs of kept lines, counted from 0).

    Lines are equal when they are so without white space at both ends and with A-Z
    in lower case.  Rows with one id are one document; rows without an id are one
    document too, which keeps a line only if no other holds it.
    """
    key = ascii_lower(strip_space(F.col("line")))
    lines = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.size(_lines(F.col("text"))).alias("n_lines"),
                    F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .withColumn("key", key)
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "n_lines", "place", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit("second"), "key").alias("h2")), "line-dedup")
    repeated = repeated_lines(lines, min_documents)
    return (
        lines.join(repeated, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
        .select("doc_id", "text_hash", F.size("dropped").cast("long").alias("n_dropped"),
                kept_runs(F.col("dropped"), F.col("n_lines")).alias("keep"))
    )


def keep_lines(text: Column, keep: Column) -> Column:
    """The text's lines in the runs ``keep``; the whole text where that is null."""
    lines = _lines(text)
    kept = F.flatten(F.transform(keep, lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    return F.when(keep.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per input row: ``document`` (its columns, ``text`` as it was),
    ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text is one empty line; a null text without dropped lines stays
    null.  Repeated rows lose the same lines; an empty table gives no rows.
    """
    maps = keep_maps(docs, min_chars, min_documents).select(
        F.col("doc_id").alias("map_id"), F.col("text_hash").alias("map_hash"),
        "n_dropped", "keep")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"),
                       F.col("text").alias("row_text"), F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("map_id")) & (F.col("row_hash") == F.col("map_hash"))
    return (
        rows.join(maps.hint("shuffle_hash"), same, "left")
        .select("document", F.size(_lines(F.col("row_text"))).cast("long").alias("n_lines"),
                F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
                keep_lines(F.col("row_text"), F.col("keep")).alias("kept_text"))
    )
