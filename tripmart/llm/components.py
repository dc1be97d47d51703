"""Connected components of a large, distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import saved


def _closer(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest one (itself included)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b"))


def _flatter(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (
        down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("a", F.col("least").alias("b")))
        .where("a <> b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of links (``a``, ``b``).

    Alternates two local steps until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the longest path.  Every
    round is written out, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "components")
    state = None
    while True:
        links = saved(_flatter(_closer(links)).distinct(), "components")
        # Links only ever move to smaller nodes: an unchanged sum means no change.
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
