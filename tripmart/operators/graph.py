"""Graph analytics over the directed graph of trips between locations.

Nodes are location IDs, edges (pickup -> drop-off) are weighted by trip
counts.  The edge list is one aggregate over the trips; its size is bounded
by the number of location pairs, not by the number of trips.  Iterations are
plain DataFrame joins and aggregates; every iteration's result is written
with ``checkpoint()`` (to the session's checkpoint folder) so lineage stays
short and a lost executor only recomputes one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import exact_sum


def trip_flows(trips: DataFrame, weight: Column) -> DataFrame:
    """``weight`` aggregated over the trips of each (src, dst) location pair, nulls included."""
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        weight.cast("double").alias("w"))


def flow_edges(flows: DataFrame) -> DataFrame:
    """The flows of positive weight between two known locations."""
    return flows.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("w") > 0))


def flow_nodes(flows: DataFrame) -> DataFrame:
    """Every location at either end of a flow."""
    ids = flows.select(F.explode(F.array("src", "dst")).alias("node"))
    return ids.where(F.col("node").isNotNull()).distinct()


def pagerank(trips: DataFrame, weight: Column | None = None, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, steps_per_checkpoint: int = 1,
             check_every: int = 8) -> DataFrame:
    """PageRank of locations; edges weigh their trip count, or the aggregate ``weight``.

    Ranks sum to 1: rank(v) = (1 - d)/N + d * (sum_u rank(u) * w(u, v) / W(u) + D/N), where
    D is the rank held by nodes without out-edges (spread evenly).  Each step
    is one join and one aggregate: dangling nodes carry a transition to a
    null destination, so D comes out of the same aggregate as the flows.
    Steps run ``steps_per_checkpoint`` at a time between checkpoints; every
    ``check_every`` checkpoints the largest change is measured, and iteration
    stops once it is below ``tol``.
    """
    pairs = trip_flows(trips, F.count(F.lit(1)) if weight is None else weight).checkpoint()
    nodes = flow_nodes(pairs).checkpoint()
    edges = flow_edges(pairs)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    flows = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    dangling = nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast("int").alias("dst"), F.lit(1.0).alias("p"))
    trans = flows.unionByName(dangling).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("zone_id"),
                            F.lit(None).cast("double").alias("rank"))
    base, spread = (1.0 - damping) / n, damping / n
    keyed_nodes = nodes.withColumn("_k", F.lit(0))

    def step(ranks: DataFrame) -> DataFrame:
        agg = trans.join(ranks, trans["src"] == ranks["node"]).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c"))
        mass = agg.where(F.col("dst").isNull()).select(F.col("c").alias("d"))
        mass = mass.unionByName(mass.sparkSession.range(1).select(F.lit(0.0).alias("d")))
        mass = mass.agg(F.sum("d").alias("d")).withColumn("_k", F.lit(0))
        flow = agg.where(F.col("dst").isNotNull())
        # ``mass`` is a single-row aggregate, so broadcasting it is always small.
        return (keyed_nodes.join(F.broadcast(mass), "_k")
                .join(flow, F.col("node") == flow["dst"], "left")
                .select("node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
                                 + F.lit(spread) * F.col("d")).alias("rank")))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    done, rounds = 0, 0
    while done < max_iter:
        new = ranks
        for _ in range(min(steps_per_checkpoint, max_iter - done)):
            new = step(new)
            done += 1
        new = new.checkpoint()
        rounds += 1
        if rounds % check_every == 0 or done >= max_iter:
            delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is not None and delta < tol:
                ranks = new
                break
        ranks = new
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps")
    return ranks.select(F.col("node").cast("int").alias("zone_id"), "rank")


def pagerank_by_fare(trips: DataFrame) -> DataFrame:
    """PageRank of locations over the money that flows between them; refunds subtract."""
    return pagerank(trips, exact_sum("fare_amount"))


def hops_from(trips: DataFrame, source: int) -> DataFrame:
    """Fewest trip hops from ``source`` to every location reachable from it.

    Breadth-first search by frontier: each round joins the frontier with the
    distinct edges and removes nodes already reached (an anti join).
    """
    spark = trips.sparkSession
    edges = flow_edges(trip_flows(trips, F.count(F.lit(1)))).select("src", "dst").checkpoint()
    reached = spark.createDataFrame([(source, 0)], "zone_id int, hops int")
    frontier = reached
    for hop in count(1):
        step = frontier.join(edges, frontier["zone_id"] == edges["src"]).select(
            F.col("dst").alias("zone_id")).distinct()
        fresh = step.join(reached, "zone_id", "left_anti").withColumn(
            "hops", F.lit(hop)).checkpoint()
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return reached


# DuckDB: fewest hops from zone 161 by a bounded recursive walk over the
# distinct trip edges (a shortest path never needs more hops than nodes).
HOPS_FROM_AIRPORT_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT PULocationID AS u, DOLocationID AS v FROM (
    SELECT PULocationID, DOLocationID FROM yellow_trips
    UNION ALL SELECT PULocationID, DOLocationID FROM green_trips) t
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
n AS (SELECT COUNT(*) AS c FROM (SELECT u FROM e UNION SELECT v FROM e)),
walk(zone_id, hops) AS (
  SELECT 161, 0
  UNION
  SELECT e.v, w.hops + 1 FROM walk w JOIN e ON e.u = w.zone_id
  WHERE w.hops < (SELECT c FROM n))
SELECT CAST(zone_id AS INTEGER) AS zone_id, CAST(MIN(hops) AS INTEGER) AS hops
FROM walk GROUP BY zone_id
"""
