"""Predictive jobs over the landed trips: fare, tip and duration models, demand
forecast and zone clustering.

Features are built with column expressions; models come from Spark MLlib.
The regressions use ``LinearRegression`` with the normal-equation solver,
which needs a single distributed pass to aggregate X'X and X'y, so training
cost grows linearly with the data and nothing is collected but the small
normal matrix.  Each model is trained on file months 2022-01 to 2023-06 and
scored on 2023-07 to 2023-12, and reported with the RMSE of a simple
baseline next to the model's.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import duration_minutes, hour_start
from tripmart.operators.audits import feed_rows
from tripmart.operators.zones import is_small, zone_dimension
from tripmart.plans.workspace import written
from tripmart.sources.feeds import DROPOFF, PICKUP

TRAIN = (dt.date(2022, 1, 1), dt.date(2023, 6, 1))
TEST = (dt.date(2023, 7, 1), dt.date(2023, 12, 1))
# Rate codes that get their own intercept and slopes: standard, flat airport
# fare, three other tariffs and unknown; anything else shares one class.
RATE_CODES = [1, 2, 3, 4, 5, 99]


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    month = F.col("source_month")
    return (df.where(month.between(F.lit(TRAIN[0]), F.lit(TRAIN[1]))),
            df.where(month.between(F.lit(TEST[0]), F.lit(TEST[1]))))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def _time_features() -> dict[str, Column]:
    hour = F.hour(PICKUP)
    feats = {f"h{h}": _flag(hour == h) for h in range(24)}
    feats["weekend"] = _flag(F.weekday(PICKUP) >= 5)
    return feats


def _rate_features(distance: Column, minutes: Column | None) -> dict[str, Column]:
    code = F.col("RatecodeID")
    classes = {f"rc{c}": code == c for c in RATE_CODES}
    classes["rc_null"] = code.isNull()
    classes["rc_other"] = code.isNotNull() & ~code.isin(RATE_CODES)
    feats = {}
    for name, cond in classes.items():
        feats[name] = _flag(cond)
        feats[f"{name}_dist"] = F.when(cond, distance).otherwise(0.0)
        if minutes is not None:
            feats[f"{name}_min"] = F.when(cond, minutes).otherwise(0.0)
    return feats


def _zone_means(train: DataFrame, test: DataFrame, label: str, unit: str,
                weight: float = 20.0) -> list[DataFrame]:
    """Both tables with the training ratio label/unit of their pickup and drop-off location.

    Each location's ratio is drawn towards the overall one as if ``weight`` mean-sized
    trips of it came on top, so that rare locations stay close to it; unknown ones get
    the overall ratio.
    """
    total = train.agg(F.sum(label).alias("y"), F.sum(unit).alias("x"), F.avg(unit).alias("m")).first()
    overall = total["y"] / total["x"] if total["x"] else 0.0
    prior = weight * (total["m"] or 1.0)
    tables = [train, test]
    for column, name in [("PULocationID", "pickup_rate"), ("DOLocationID", "dropoff_rate")]:
        # Written tables, so that Spark sees how small they are and sends them to the trips.
        means = written(train.groupBy(column).agg(
            ((F.sum(label) + overall * prior) / (F.sum(unit) + prior)).alias(name)), "zone_means")
        tables = [rows.join(means, column, "left").fillna(overall, [name]).withColumn(
            f"{name}_{unit}", F.col(name) * F.col(unit)) for rows in tables]
    return tables


ZONE_FEATURES = ["pickup_rate", "dropoff_rate", "pickup_rate_trip_distance",
                 "dropoff_rate_trip_distance"]


def _fit_and_score(train: DataFrame, test: DataFrame, features: list[str], label: str,
                   baseline: Column) -> DataFrame:
    """Fit one linear model per service; report test rows and both RMSEs per service."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    scored = []
    services = [r[0] for r in train.select("service_type").distinct().collect()]
    for service in sorted(services):
        tr = assembler.transform(train.where(F.col("service_type") == service))
        te = assembler.transform(test.where(F.col("service_type") == service))
        model = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                                 regParam=1e-6, elasticNetParam=0.0).fit(tr)
        scored.append(model.transform(te).select(
            "service_type", label, "prediction", baseline.alias("baseline")))
    return reduce(DataFrame.unionByName, scored).groupBy("service_type").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col(label) - F.col("baseline")) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((F.col(label) - F.col("prediction")) ** 2)).alias("rmse"),
    )


def _with_service_mean(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    means = written(train.groupBy("service_type").agg(F.avg(label).alias("service_mean")), "service_means")
    return test.join(means, "service_type", "left")


def _eligible_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    rows = feed_rows(feeds)
    minutes = duration_minutes(PICKUP, DROPOFF)
    rows = rows.withColumn("minutes", minutes)
    return rows.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
                      & F.col("minutes").between(1, 180)
                      & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 200))


def fare_model(feeds: dict[str, DataFrame]) -> DataFrame:
    """Fare from distance, duration, rate code, zones and pickup time.

    The baseline is the mean training fare of the row's rate code over both services,
    or of all training rows where the code never occurs in training.
    """
    rows = _eligible_trips(feeds).where((F.col("fare_amount") > 0) & (F.col("fare_amount") <= 500))
    feats = {**_rate_features(F.col("trip_distance"), F.col("minutes")), **_time_features()}
    rows = rows.withColumns(feats)
    train, test = _split(rows)
    rate_class = F.coalesce(F.col("RatecodeID"), F.lit(-1)).alias("rate_class")
    by_code = written(train.groupBy(rate_class).agg(F.avg("fare_amount").alias("code_mean")), "code_means")
    overall = train.agg(F.avg("fare_amount")).first()[0]
    test = test.withColumn("rate_class", rate_class).join(by_code, "rate_class", "left")
    return _fit_and_score(
        *_zone_means(train, test, "fare_amount", "trip_distance"),
        [*feats, *ZONE_FEATURES], "fare_amount", F.coalesce(F.col("code_mean"), F.lit(overall)))


def tip_amount_model(feeds: dict[str, DataFrame]) -> DataFrame:
    """Tip of card-paid trips from fare and trip features, against the service's mean tip."""
    rows = feed_rows(feeds).where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                                  & (F.col("tip_amount") >= 0))
    rows = rows.withColumn("minutes", F.coalesce(duration_minutes(PICKUP, DROPOFF), F.lit(0.0)))
    base = {
        "fare": F.col("fare_amount"),
        "extra_f": F.coalesce("extra", F.lit(0.0)),
        "tolls_f": F.coalesce("tolls_amount", F.lit(0.0)),
        "congestion_f": F.coalesce("congestion_surcharge", F.lit(0.0)),
        "dist_f": F.coalesce("trip_distance", F.lit(0.0)),
        # A drop-off stamped days late weighs little on a log scale.
        "minutes_f": F.log1p(F.greatest(F.col("minutes"), F.lit(0.0))),
    }
    feats = {**base, **_time_features()}
    rows = rows.withColumns(feats)
    train, test = _split(rows)
    return _fit_and_score(train, _with_service_mean(train, test, "tip_amount"), list(feats),
                          "tip_amount", F.col("service_mean"))


def trip_duration_model(feeds: dict[str, DataFrame]) -> DataFrame:
    """Duration at pickup from distance, zones, rate code and time, against the service's mean."""
    rows = _eligible_trips(feeds)
    dist = F.col("trip_distance")
    hour = F.hour(PICKUP)
    feats = {**_rate_features(dist, None), **_time_features()}
    for h in range(24):
        feats[f"h{h}_dist"] = F.when(hour == h, dist).otherwise(0.0)
    feats["vendor2"] = _flag(F.col("VendorID") == 2)
    rows = rows.withColumns(feats)
    train, test = _split(rows)
    test = _with_service_mean(train, test, "minutes")
    return _fit_and_score(
        *_zone_means(train, test, "minutes", "trip_distance"),
        [*feats, *ZONE_FEATURES], "minutes", F.col("service_mean"))


def demand_forecast(trips: DataFrame, month_start: dt.date = dt.date(2023, 12, 1),
                    locations: tuple[int, int] = (1, 265), half_life: float = 60.0) -> DataFrame:
    """Expected pickups per location and hour of the month starting ``month_start``.

    Every pickup before that month counts towards its location, weekday and hour of day,
    with a weight that halves every ``half_life`` days of age, so pickups stamped years
    off weigh nothing.  The forecast is the weighted count over the summed weights of the
    recorded days of that weekday.
    """
    spark = trips.sparkSession
    start = F.lit(month_start.isoformat()).cast("timestamp_ntz")
    weight = F.sum(F.pow(F.lit(0.5), F.datediff(F.lit(month_start), "day") / half_life))
    past = trips.where(F.col(PICKUP) < start).select(
        "PULocationID", F.col(PICKUP).cast("date").alias("day"), F.hour(PICKUP).alias("hour"))
    lo, hi = locations
    counts = past.where(F.col("PULocationID").between(lo, hi)).groupBy(
        "PULocationID", F.weekday("day").alias("weekday"), "hour").agg(weight.alias("pickups"))
    days = past.select("day").distinct().groupBy(F.weekday("day").alias("weekday")).agg(
        weight.alias("days"))
    n_locs = hi - lo + 1
    month_end = (month_start + dt.timedelta(days=31)).replace(day=1)
    target = spark.range(n_locs * (month_end - month_start).days * 24).select(
        (F.lit(lo) + F.col("id") % n_locs).cast("int").alias("PULocationID"),
        F.timestamp_add("HOUR", F.floor(F.col("id") / n_locs).cast("int"), start)
        .alias("hour_start"))
    target = target.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    # Rounded, so that the order of summation doesn't show.
    forecast = F.round(F.coalesce(F.col("pickups") / F.col("days"), F.lit(0.0)), 9)
    return target.join(counts, ["PULocationID", "weekday", "hour"], "left").join(
        days, "weekday", "left").select("PULocationID", "hour_start", forecast.alias("forecast"))


def forecast_error(trips: DataFrame, forecast: DataFrame,
                   month_start: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Total absolute error of a forecast and of the previous-month mean baseline."""
    prev_start = (month_start - dt.timedelta(days=1)).replace(day=1)
    days_prev = (month_start - prev_start).days
    start, prev = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (month_start, prev_start))
    hourly = trips.where(F.col(PICKUP).isNotNull()).select(
        "PULocationID", hour_start(PICKUP).alias("hour_start"))
    actual = hourly.groupBy("PULocationID", "hour_start").agg(F.count(F.lit(1)).alias("actual"))
    before = hourly.where((F.col("hour_start") >= prev) & (F.col("hour_start") < start))
    base = before.groupBy("PULocationID", F.hour("hour_start").alias("hod")).agg(
        (F.count(F.lit(1)) / F.lit(float(days_prev))).alias("baseline"))
    joined = (forecast.withColumn("hod", F.hour("hour_start"))
              .join(actual, ["PULocationID", "hour_start"], "left")
              .join(base, ["PULocationID", "hod"], "left")
              .fillna(0.0, ["actual", "baseline"]))
    return joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model_error"),
                      F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"))


def zone_clusters(trips: DataFrame, zones: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by their 24-hour demand profile (share of trips per hour).

    One aggregate builds the zone x hour counts; k-means (MLlib) clusters the
    normalised 24-value profiles.  Zones are the lookup's integer IDs with
    their name; IDs listed twice appear once per name.
    """
    timed = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    hourly = timed.groupBy("PULocationID", F.hour(PICKUP).alias("hod")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("PULocationID")
    shares = hourly.withColumn("trips", F.sum("n").over(w)).withColumn(
        "share", F.col("n") / F.col("trips"))
    wide = shares.groupBy("PULocationID", "trips").pivot("hod", list(range(24))).agg(
        F.first("share"))
    cols = [str(h) for h in range(24)]
    wide = wide.fillna(0.0, cols)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec).select("PULocationID", "trips", "cluster")
    dim = zone_dimension(zones).select(F.col("zone_id").alias("PULocationID"), "Zone")
    dim = F.broadcast(dim) if is_small(zones) else dim
    return clustered.join(dim, "PULocationID", "inner").select(
        F.col("PULocationID").alias("zone_id"), F.col("Zone").alias("zone"), "trips",
        F.col("cluster").cast("int").alias("cluster"))
