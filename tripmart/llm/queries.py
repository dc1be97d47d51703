"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder that holds ``documents.parquet``
and the tables beside it, and returns one row per document (or per packed piece)
with what the operator decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import line_dedup, line_frequency, mixing
from tripmart.llm.co_training import classify, good_labels
from tripmart.llm.exact_duplicates import duplicate_groups, normalised
from tripmart.llm.fill_middle import move_middle, restore
from tripmart.llm.license_scan import scan_licenses
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.packing import pack_documents
from tripmart.llm.passage_dedup import drop_repeated_passages
from tripmart.llm.ranked_search import search
from tripmart.llm.sharding import assign_shards
from tripmart.llm.text import saved, word_count


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


#: Schedules of weight 5, 2 and 1: early, even, and for the end of training.
CURRICULUM = (
    ((0.0, 7.0), (1.0, 3.0)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)),
)


def curriculum(docs: DataFrame) -> DataFrame:
    """The schedules of CURRICULUM in turn for the sources in code-point order, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    early, even, late = (mixing.schedule(x) for x in CURRICULUM)
    return docs.select("source").distinct().withColumn(
        "knots", F.when(turn == 0, early).when(turn == 1, even).otherwise(late))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of weights 5, 2 and 1 takes from each document, in training order."""
    docs = saved(read(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words")), "source-mix")
    mixed = mixing.mix_sources(docs, F.col("words"), "source", curriculum(docs), ["doc_id"])
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", "taken", "moments",
        F.get("moments", F.lit(0)).alias("first_moment"),
    ).orderBy(F.col("first_moment").asc_nulls_last(), "doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep what is left
    of it without boilerplate."""
    docs = read(spark, root, "documents")
    judged = line_frequency.judge_documents(docs, "source", ["doc_id"])
    return judged.withColumn(
        "kept_sha256", F.sha2(F.coalesce("kept_text", F.lit("")), 256)).drop("kept_text")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because later documents repeat them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, on two-word shingles."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document states, and where."""
    return scan_licenses(read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    return duplicate_groups(read(spark, root, "documents"))


#: Shards of the sharding query.
SHARDS = 24


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot for each document, the shards being of equal size."""
    placed = assign_shards(read(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of documents; copies of a text are kept apart."""
    return pack_documents(read(spark, root, "documents"), word_count(F.col("text")), "source",
                          F.xxhash64(normalised(F.col("text")))).drop("text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good and harmless, by two classifiers taught together."""
    docs = read(spark, root, "documents")
    judged = classify(docs, good_labels(read(spark, root, "labels")))
    return judged.select("document.doc_id", "text_score", "page_score", "score", "kept")


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, as digests of the texts."""
    moved = move_middle(read(spark, root, "documents").select("doc_id", "text"))
    return moved.select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same passage."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that come closest to each benchmark item, to look for leaks."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
