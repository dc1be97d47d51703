"""From raw documents to packed training sequences.

STAGES names the steps; each takes the session, the documents that the step before
it kept, and the folder of tables, and returns the documents for the next one.  The
last returns the sequences.  ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.co_training import classify, good_labels
from tripmart.llm.exact_duplicates import normalised
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.mixing import mix_sources, training_order
from tripmart.llm.near_duplicates import keep_one_of_each
from tripmart.llm.packing import pack_documents
from tripmart.llm.queries import curriculum
from tripmart.llm.text import saved, strip_space, word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that the classifier finds poor or toxic."""
    labels = good_labels(spark.read.parquet(f"{root}/labels.parquet"))
    return classify(docs, labels).where("kept").select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeated lines stay in one document; documents that consisted of them go."""
    changed = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (strip_space(F.col("kept_text")) == "")
    new = {"text": F.col("kept_text"), "n_chars": F.when(
        F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(F.col("document.n_chars"))
        .cast("long")}
    return changed.where(~emptied).select(*(
        new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def mix_by_schedule(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return training_order(mix_sources(
        docs, word_count(F.col("text")), "source", curriculum(docs), ["doc_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, in training order.

    The documents were written in that order, file by file.
    """
    return pack_documents(docs, word_count(F.col("text")), "source",
                          F.xxhash64(normalised(F.col("text"))), text=F.col("text"),
                          order=(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_by_schedule),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of a folder's documents; each stage's result is written."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
