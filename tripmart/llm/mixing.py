"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule: knots (``at``, ``weight``) over training
progress 0 to 1, linear in between.  The integral of a schedule is the source's
weight in the whole mix.  Its cumulative demand for words up to any point of
training follows from the same integral, and inverting it gives every copy of a
document the moment at which training reaches it.  Range-sorting by that
moment yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies of one document in the mix, at most.
MAX_REPEATS = 3
#: Parts in which a source is ordered, so that no task sorts a whole source.
ORDER_PARTS = 1024


def schedule(knots: Sequence[tuple[float, float]]) -> Column:
    """A weight schedule as a column; knots run from progress 0.0 to 1.0."""
    return F.array(*(
        F.struct(F.lit(float(at)).alias("at"), F.lit(float(weight)).alias("weight"))
        for at, weight in knots
    ))


def _segments(knots: Column) -> Column:
    """The pieces between knots: start, length, both weights and their area."""
    def piece(i):
        a, b = F.get(knots, i), F.get(knots, i + 1)
        return F.struct(
            a["at"].alias("at"), (b["at"] - a["at"]).alias("length"),
            a["weight"].alias("first"), b["weight"].alias("last"),
            ((b["at"] - a["at"]) * (a["weight"] + b["weight"]) / 2).alias("area"))
    return F.transform(F.sequence(F.lit(0), F.size(knots) - 2), piece)


def _area(segments: Column) -> Column:
    return F.aggregate(segments, F.lit(0.0), lambda total, s: total + s["area"])


def _moment(segments: Column, area: Column) -> Column:
    """The progress at which the schedule's integral reaches ``area``."""
    start = F.struct(area.alias("left"), F.lit(None).cast("double").alias("at"))

    def walk(state, s):
        y = F.greatest(state["left"], F.lit(0.0))
        root = F.sqrt(F.greatest(
            s["first"] * s["first"] + 2 * y * (s["last"] - s["first"]) / s["length"],
            F.lit(0.0)))
        here = F.when(y <= 0, s["at"]).otherwise(
            s["at"] + F.try_divide(2 * y, s["first"] + root))
        inside = state["at"].isNull() & (y <= s["area"])
        return F.struct(
            (state["left"] - s["area"]).alias("left"),
            F.when(inside, here).otherwise(state["at"]).alias("at"))
    return F.coalesce(F.aggregate(segments, start, walk, lambda s: s["at"]), F.lit(1.0))


def source_targets(sizes: DataFrame, budget: float | None = None,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source_size`` and ``weight``.  The budget
    (all words by default) is shared by weight; no source gives more than
    ``max_repeats`` times its size, and what it cannot give goes to the others by
    weight.  Sources are taken in the order in which they reach that limit, so
    one running sum finds the share at which the budget is met.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit_at").asc_nulls_last(), "source")
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everything)
    found = (
        sizes
        .withColumn("limit_at", F.when(F.col("weight") > 0, limit / F.col("weight")))
        .withColumn("budget", total.cast("double"))
        .withColumn("given", F.coalesce(F.sum(limit).over(
            by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(
            by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.try_divide(F.col("budget") - F.col("given"), F.col("weights")))
        .withColumn("full", F.coalesce(F.col("limit_at") <= F.col("level"), F.lit(False)))
    )
    level = F.min_by(F.when(~F.col("full"), F.col("level")),
                     F.when(~F.col("full"), F.col("given"))).over(everything)
    target = F.when(F.col("full"), limit).otherwise(
        F.least(limit, F.coalesce(F.col("weight") * level, F.lit(0.0))))
    return found.withColumn("target", target).drop(
        "limit_at", "budget", "given", "weights", "level", "full")


def mix_sources(docs: DataFrame, size: Column, source: str, schedules: DataFrame,
                order: Sequence[str], budget: float | None = None,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes of each document, and when.

    ``schedules`` has columns ``source`` and ``knots``; a source without one takes
    no part.  ``order`` names the columns whose hash shuffles a source's documents;
    the same documents give the same mix on every run.  Returns one row per input
    row: ``document`` (the input's columns, so their names never clash with those
    added), ``size``, ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``moments`` (the training progress of each copy).  A source is
    taken whole as often as its target allows, then up to its target; the last
    document is cut there.  Null sources are one source; null or empty documents
    have no size and are not taken; an empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("document"), F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), *order).alias("turn"),
    ).withColumn("part", F.pmod("turn", F.lit(ORDER_PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.select(
        F.col("source").alias("part_source"), F.col("part").alias("part_no"), "words",
        (F.sum("words").over(before) - F.col("words")).alias("part_start"))

    sizes = parts.groupBy(F.col("part_source").alias("source")).agg(
        F.sum("words").alias("source_size"))
    plan = schedules.select(F.col("source").alias("scheduled"), _segments(F.col("knots")).alias("segments"))
    sizes = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("scheduled")), "left")
        .withColumn("weight", F.coalesce(_area(F.col("segments")), F.lit(0.0)))
    )
    targets = source_targets(sizes, budget, max_repeats).select(
        F.col("source").alias("target_source"), "source_size", "target", "segments",
        F.col("weight").alias("area"))
    parts = parts.join(targets, F.col("part_source").eqNullSafe(F.col("target_source")))

    in_part = (Window.partitionBy("source", "part").orderBy("turn", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (
        rows.withColumn("upto", F.sum("size").over(in_part))
        .join(parts, F.col("source").eqNullSafe(F.col("part_source"))
              & (F.col("part") == F.col("part_no")))
        .withColumn("start", F.col("part_start") + F.col("upto") - F.col("size"))
        .withColumn("goal", F.round("target").cast("long"))
    )
    # Copy c of a document begins at c * source_size + start of its source's stream.
    begins = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                    lambda c: c * F.col("source_size") + F.col("start")),
        lambda at: (at < F.col("goal")) & (F.col("size") > 0))
    taken = F.aggregate(begins, F.lit(0).cast("long"), lambda total, at: total + F.least(
        F.col("size"), F.col("goal") - at))
    return placed.withColumn("begins", begins).select(
        "document", "size", "source_size", "target", taken.alias("taken"),
        F.transform("begins", lambda at: _moment(
            F.col("segments"), at / F.col("goal") * F.col("area"))).alias("moments"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, one row per copy, range-sorted by their moment."""
    copies = mixed.select("document", F.explode("moments").alias("moment"))
    return copies.orderBy("moment").select("document.*")
