"""Approximate aggregates and sampling over the unified trips.

These use Spark's mergeable sketches, so each task builds a small sketch and
only sketches are shuffled: HyperLogLog++ for distinct counts and the
Greenwald-Khanna quantile summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import exact_sum, month_start
from tripmart.operators.conform import unify_trips
from tripmart.sources.feeds import PICKUP


def _month():
    return month_start(PICKUP).alias("revenue_month")


def approx_distinct_od_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) location pairs per service and pickup month.

    ``rsd`` is the sketch's relative standard deviation (1% by default, well
    inside a 5% error budget); pairs with a missing ID are not counted.
    """
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                  F.struct("PULocationID", "DOLocationID"))
    return trips.groupBy("service_type", _month()).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs"))


def approx_fare_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fares per service and pickup month.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = trips.groupBy("service_type", _month()).agg(
        F.count("fare_amount").alias("fares"), q.alias("_q"))
    return agg.where(F.col("fares") > 0).select(
        "service_type", "revenue_month", "fares",
        F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"),
        F.col("_q")[2].alias("fare_p99"))


def top_pickup_shares(trips: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Pickup locations holding at least ``min_share`` of a service month's trips.

    Pickup locations form a small key domain (zone IDs), so counting every
    (service, month, location) exactly costs one partially aggregated pass and
    beats a frequency sketch on both accuracy and speed; the shares are exact.
    """
    kept = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    counts = kept.groupBy("service_type", _month(), "PULocationID").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("service_type", "revenue_month")
    shares = counts.withColumn("approx_share", F.col("_n") / F.sum("_n").over(w))
    return shares.where(F.col("approx_share") >= min_share).select(
        "service_type", "revenue_month", "PULocationID", "approx_share")


def sampled_revenue_estimate(feeds: dict[str, DataFrame], fraction: float = 0.01,
                             seed: int = 7) -> DataFrame:
    """Monthly fare revenue per service estimated from a uniform Bernoulli sample.

    ``feeds`` are landed tables as read from files.  Each row enters the sample with
    probability ``fraction``, by a hash of ``seed`` and the row's place in its file, so the
    same seed draws the same rows however the files are split among tasks.  The estimate
    scales the sampled sum by ``1 / fraction``.
    """
    def drawn(service: str) -> Column:
        place = F.xxhash64(F.lit(seed), F.lit(service), "_metadata.file_name", "_metadata.row_index")
        return F.pmod(place, F.lit(2**40)) < fraction * 2**40

    sample = unify_trips({s: df.where(drawn(s)) for s, df in feeds.items()})
    return sample.groupBy("service_type", _month()).agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (exact_sum("fare_amount") / F.lit(fraction)).alias("est_fare"))
