"""Conversations rebuilt from quoted replies.

Mail and forum replies quote what they answer, line by line behind ``>`` marks, and
quotes of quotes behind several.  Quoted passages are hashed without marks, case and
spacing and matched with the messages that wrote them, single lines only where no
message wrote the whole passage: greetings and other common lines stand in many
threads.  The messages then hang together in threads, which are returned in reply
order without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.text import SPACE_CLASS, saved, strip_space

MARKS = r"^(?:[ \t]*>)+"
#: Message ids per block: a line that half of all messages share is matched in blocks.
BLOCK = 4096
#: What is matched; larger ones are surer.
LINE, PASSAGE, WHOLE = 0, 1, 2


def _key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(strip_space(line), f"[{SPACE_CLASS}]+", " ")))


def _passages(lines: Column) -> Column:
    """Lines of one level that stand together: ``level``, ``run`` (number) and ``keys``."""
    def level(i):
        return F.get(lines, i)["level"]

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1),
                      lambda i: (i == 0) | (level(i) != level(i - 1)))
    # A one-element array gives the starts a name, so they are made once.
    return F.flatten(F.transform(F.array(starts), lambda at: F.transform(at, lambda i, run: F.struct(
        level(i).alias("level"), run.alias("run"),
        F.slice(lines["key"], i + 1, F.coalesce(F.get(at, run + 1), F.size(lines)) - i)
        .alias("keys")))))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """What can be matched: ``message_id``, quote ``level`` (0: own words), ``run``, ``kind``,
    ``n_lines`` and ``key``.

    Kinds are LINE, PASSAGE (lines of one level that stand together) and WHOLE (all lines
    of a level, also where answers stand between them).  Lines without a word don't count.
    """
    def line(x):
        marks = F.regexp_extract(x, MARKS, 0)
        body = F.regexp_replace(x, MARKS, "")
        return F.struct(F.regexp_count(marks, F.lit(">")).alias("level"),
                        F.when(strip_space(body) != "", _key(body)).alias("key"))

    def entry(level, run, kind, keys, key):
        return F.struct(level.alias("level"), run.cast("int").alias("run"),
                        F.lit(kind).alias("kind"), keys.cast("long").alias("n_lines"),
                        key.alias("key"))

    def passage(level, run, kind, keys):
        return entry(level, run, kind, F.size(keys), F.xxhash64(F.lit("passage"), keys))

    runs, levels = F.col("runs"), F.array_distinct(F.col("runs.level"))
    single = F.flatten(F.transform(runs, lambda r: F.transform(
        r["keys"], lambda key: entry(r["level"], r["run"], LINE, F.lit(1), key))))
    whole = F.transform(levels, lambda level: passage(level, F.lit(-1), WHOLE, F.flatten(
        F.transform(F.filter(runs, lambda r: r["level"] == level), lambda r: r["keys"]))))
    # With one run for each level, the runs are the whole levels.
    parts = F.when(F.size(runs) > F.size(levels), F.transform(
        runs, lambda r: passage(r["level"], r["run"], PASSAGE, r["keys"])))
    return (
        messages.select("message_id", F.explode(F.array(F.filter(
            F.transform(F.split("text", "\n"), line), lambda x: x["key"].isNotNull()))).alias("lines"))
        .where(F.size("lines") > 0)
        .select("message_id", F.explode(F.array(_passages(F.col("lines")))).alias("runs"))
        .select("message_id", F.explode(F.concat(
            single, whole, F.coalesce(parts, F.slice(whole, 1, 0)))).alias("entry"))
        .select("message_id", "entry.*", F.floor(F.col("message_id") / BLOCK).alias("block"))
    )


def link_quotes(quotes: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id``, the message that it answers.

    A quote comes from the latest earlier message that wrote it itself.  Lines count for
    the source of their passage, if it has one, else for their own.  The parent is the
    message that most of the least deeply quoted lines come from, the latest one if
    several are equal.
    """
    own = F.when(F.col("level") == 0, F.col("message_id"))
    earlier = (Window.partitionBy("key", "block").orderBy("message_id")
               .rangeBetween(Window.unboundedPreceding, -1))
    blocks = Window.partitionBy("key").orderBy("block")
    before = (
        quotes.groupBy("key", "block").agg(F.max(own).alias("last"))
        .select("key", "block", F.max("last").over(
            blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
        .where("carried IS NOT NULL")
    )
    found = (
        quotes.withColumn("found", F.max(own).over(earlier)).where("level > 0")
        .join(before, ["key", "block"], "left")
        .withColumn("source", F.coalesce("found", "carried")).where("source IS NOT NULL")
        .select("message_id", "level", "run", "kind", "n_lines", "source")
        .repartition("message_id")
    )
    in_run = Window.partitionBy("message_id", "level", "run")
    return (
        found.withColumn("best_kind", F.max("kind").over(in_run)).where("kind = best_kind")
        .groupBy("message_id", "level", (F.col("kind") == WHOLE).alias("whole"), "source")
        .agg(F.sum("n_lines").alias("count"))
        .groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "whole", "count", "source")).alias("best"))
        .select("message_id", F.col("best.source").alias("parent_id"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """``message_id``, ``root_id`` and ``depth`` for messages with ``parent_id`` (null: none).

    Every round doubles the steps that a message has climbed, and goes on with those
    that have not reached the top of their thread.
    """
    state = saved(parents.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("root_id"),
        F.col("parent_id").isNotNull().cast("long").alias("depth"),
        F.col("parent_id").isNull().alias("at_top")), "threads")
    done, climbing = state.where("at_top"), state.where("NOT at_top")
    while climbing.take(1):
        above = done.union(climbing).select(
            F.col("message_id").alias("root_id"), F.col("root_id").alias("next"),
            F.col("depth").alias("more"), F.col("at_top").alias("there"))
        state = saved(climbing.join(above, "root_id").select(
            "message_id", F.col("next").alias("root_id"), (F.col("depth") + F.col("more"))
            .alias("depth"), F.col("there").alias("at_top")), "threads")
        done, climbing = done.union(state.where("at_top")), state.where("NOT at_top")
    return done.drop("at_top")


def own_words(text: Column) -> Column:
    """The text without quoted lines."""
    return strip_space(F.array_join(
        F.filter(F.split(text, "\n"), lambda x: ~F.regexp_like(x, F.lit(MARKS))), "\n"))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id`` (its first message), ``position`` in reply
    order, ``depth``, ``message_id``, ``parent_id``, ``role`` and ``text`` without quotes.

    ``messages`` has ``message_id`` (unique, growing with time), ``role`` and ``text``.
    Messages that quote nothing known start a conversation.  A null text is empty.
    Rows without an id can't be linked and are returned as conversations without an id.
    """
    named = messages.where("message_id IS NOT NULL")
    parents = named.select("message_id").join(
        link_quotes(saved(parse_quotes(named), "quotes")), "message_id", "left")
    parents = saved(parents, "quote-links")
    placed = find_roots(parents).withColumn("block", F.floor(F.col("message_id") / BLOCK))
    sizes = placed.groupBy("root_id", "block").count()
    before = Window.partitionBy("root_id").orderBy("block")
    sizes = sizes.select("root_id", "block", (F.sum("count").over(before) - F.col("count"))
                         .alias("before"))
    in_block = Window.partitionBy("root_id", "block").orderBy("message_id")
    # A reply's id is larger than its parent's, so ids give the reply order.
    placed = placed.withColumn("number", F.row_number().over(in_block)).join(
        sizes, ["root_id", "block"]).withColumn("position", F.col("before") + F.col("number") - 1)
    return (
        messages.select("message_id", "role", own_words(F.coalesce("text", F.lit(""))).alias("text"))
        .join(placed.join(parents, "message_id"), "message_id", "left")
        .select(F.col("root_id").alias("conversation_id"), "position", "depth", "message_id",
                "parent_id", "role", "text")
        .orderBy("conversation_id", "position")
    )
