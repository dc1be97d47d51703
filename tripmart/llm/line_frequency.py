"""Quality rules: text statistics, and lines that many pages of a host repeat.

Navigation, notices and other boilerplate stand on many pages of one host.  A
line is boilerplate where more documents of its host than a limit hold it.  Such
lines are removed, and the rules judge what is left of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.line_dedup import keep_lines, kept_runs
from tripmart.llm.text import SPACE_CLASS, ascii_lower, saved, strip_space

#: A document needs so many words.
MIN_WORDS = 10
#: Percentage of words that may stand in repeated five-word windows.
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: A line in more documents of a host than this is boilerplate.
MAX_DOCUMENTS = 20
#: Percentage of a document's words that must remain without boilerplate.
MIN_LEFT_PERCENT = 33


def _words(text: Column) -> Column:
    bare = strip_space(text)
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, f"[{SPACE_CLASS}]+"))


def _windows(words: Column) -> Column:
    """A hash for every run of WINDOW words."""
    last = F.size(words) - WINDOW
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(last >= 1, hashed).otherwise(F.array().cast("array<bigint>"))


def _words_in(windows: Column) -> Column:
    """Words under windows that occur twice or more.

    Sorted by hash, equal windows are neighbours; sorted again by place, each one
    adds the words up to the next one's start, WINDOW at most.
    """
    by_hash = F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(ordered):
        twin = F.transform(ordered, lambda w, k: F.when(
            (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"]),
            w["i"]))
        return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

    def covered(at):
        return F.aggregate(
            at, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct(
                (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"),
                i.alias("last")),
            lambda s: s["words"])

    # One-element arrays give the sorted arrays a name, so each is made once.
    found = F.transform(F.array(by_hash), places)
    return F.get(F.transform(found, covered), 0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: strip_space(x) != "")
    return (
        docs.withColumn("_words", _words(body))
        .withColumn("_lines", lines)
        .withColumn("_windows", _windows(F.col("_words")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(
                F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0).cast("long")
            ).otherwise(_words_in(F.col("_windows"))),
        })
        .drop("_words", "_lines", "_windows")
    )


def _line_hashes(lines: Column) -> Column:
    """A hash of each normalised line; null for a line without a word."""
    def hashed(line):
        bare = strip_space(line)
        words = F.split(ascii_lower(bare), f"[{SPACE_CLASS}]+")
        return F.when(bare != "", F.xxhash64(F.array_join(words, " ")))
    return F.transform(lines, hashed)


def frequent_lines(pages: DataFrame, limit: int = MAX_DOCUMENTS) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``limit`` documents of a host hold.

    ``pages`` has ``host`` and ``lines``, hashes.  Copies of one document must not turn
    its own text into boilerplate, so documents with the same lines count once.
    """
    return (
        pages.select("host", F.array_compact("lines").alias("lines"))
        .groupBy("host", F.xxhash64("lines").alias("page"))
        .agg(F.first("lines").alias("lines"))
        .select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line").count()
        .where(F.col("count") > limit)
        .drop("count")
    )


def _text_hashes(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("second"), text).alias("h2")]


def keep_maps(docs: DataFrame, host: str, text: str = "text",
              max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """For texts of a host that hold frequent lines: ``host``, the text's hashes ``h1`` and
    ``h2``, ``n_dropped`` and ``keep`` (runs of kept lines, counted from 0)."""
    pages = saved(
        docs.where(F.col(text).isNotNull())
        .select(F.col(host).alias("host"), *_text_hashes(F.col(text)),
                _line_hashes(F.split(text, "\n")).alias("lines"))
        .dropDuplicates(["host", "h1", "h2"]), "frequent-lines")
    common = frequent_lines(pages, max_documents).withColumnRenamed("host", "of")
    return (
        pages.select("host", "h1", "h2", F.size("lines").alias("n_lines"),
                     F.posexplode("lines").alias("place", "hash"))
        .join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("line")))
        .groupBy("host", "h1", "h2", "n_lines")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .select("host", "h1", "h2", F.size("places").cast("long").alias("n_dropped"),
                kept_runs(F.col("places"), F.col("n_lines")).alias("keep"))
    )


def drop_frequent_lines(docs: DataFrame, host: str, text: str = "text",
                        max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """One row per input row: ``document`` (its columns), ``n_dropped`` and ``kept_text``,
    the text without lines that more than ``max_documents`` documents of its host hold.

    Lines without a word stay, and so does a null text; a null host is one host.
    Repeated rows lose the same lines; an empty table gives no rows.
    """
    # Saved, the maps have a known size: while they are small, no text is shuffled.
    maps = saved(keep_maps(docs, host, text, max_documents), "frequent-lines-maps").alias("m")
    rows = docs.select(F.struct("*").alias("document"), F.col(host).alias("host"),
                       *_text_hashes(F.col(text))).alias("r")
    same = (F.col("r.host").eqNullSafe(F.col("m.host")) & (F.col("r.h1") == F.col("m.h1"))
            & (F.col("r.h2") == F.col("m.h2")))
    return rows.join(maps, same, "left").select(
        "document", F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        keep_lines(F.col("document")[text], F.col("keep")).alias("kept_text"))


def _fails(words: Column, repeated: Column) -> Column:
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def judge_documents(docs: DataFrame, host: str, keep: list[str], text: str = "text",
                    max_documents: int = MAX_DOCUMENTS,
                    min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """One row per document: the columns ``keep``, its statistics, ``boilerplate_words``,
    ``base_failed``, ``kept`` and ``kept_text``, the text without boilerplate.

    ``base_failed``: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of
    them in repeated windows.  The others lose their boilerplate, and what is left is
    judged: it must pass the same rules and have ``min_left_percent`` of the words.
    Null texts are empty and fail; a null host is one host; repeated rows are judged
    alike; an empty table gives no rows.
    """
    given = F.struct(*(F.col(c) for c in keep)).alias("given")
    source = docs.select(given, F.col(host).alias("host"), F.col(text).alias("text"))
    cleaned = drop_frequent_lines(source, "host", max_documents=max_documents).select(
        "document.given", "document.text", "n_dropped", "kept_text")
    # Whole texts are measured once: only those that lost lines have a rest.
    changed = F.col("n_dropped") > 0
    rest = text_statistics(
        cleaned.withColumn("rest", F.when(changed, F.col("kept_text"))), "rest"
    ).select(*cleaned.columns, F.struct("n_words", "n_repeat_words").alias("rest"))
    left = F.when(changed, F.col("rest.n_words")).otherwise(F.col("n_words"))
    return (
        text_statistics(rest)
        .withColumn("boilerplate_words", F.col("n_words") - left)
        .withColumn("base_failed", _fails(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & (~changed | (
            ~_fails(F.col("rest.n_words"), F.col("rest.n_repeat_words"))
            & (100 * left >= min_left_percent * F.col("n_words")))))
        .select("given.*", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "boilerplate_words", "base_failed", "kept", "kept_text")
    )
