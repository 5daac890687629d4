"""Predicting a subscriber's later revenue from the first weeks.

Only subscribers who started long enough ago have a known result to learn
from.  Everybody is described by events of the first 30 days alone, so that a
young subscriber looks to the model just as a mature one did at that age.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.churn import hash_rank

SEED = 101
DAYS_SEEN = 30
DAYS_PREDICTED = 180
_EVENTS = ("trial", "purchase", "cancellation", "refund")


def _within(days: int):
    return F.col("event_timestamp") < F.col("start") + F.make_dt_interval(F.lit(days))


def subscriber_features(events: DataFrame) -> DataFrame:
    """One row per subscriber: start, ``features`` of the first 30 days, revenue of the first 180 days.

    ``is_mature`` tells whether those 180 days lie within the events.  Repeated
    events count once.  The features are counts per kind of event, revenue,
    the latest purchase (price, paid days and price per day), the longest
    period, and whether a cancellation came last.
    """
    events = events.dropDuplicates(["event_id"])
    starts = events.groupBy("uuid").agg(F.min("event_timestamp").alias("start"))
    latest = events.agg(F.max("event_timestamp").alias("latest"))
    early, name = _within(DAYS_SEEN), F.col("event_name")
    bought = F.when(early & (name == "purchase"), F.struct(
        "event_timestamp", "event_id", F.coalesce("revenue_usd", F.lit(0)).cast("double").alias("price"),
        F.coalesce("period", F.lit(0)).alias("period")))
    last = F.when(early, F.struct("event_timestamp", "event_id", "event_name"))
    found = events.join(starts, "uuid").groupBy("uuid", "start").agg(
        F.sum(F.when(_within(DAYS_PREDICTED), F.col("revenue_usd"))).alias("revenue"),
        F.coalesce(F.sum(F.when(early, F.col("revenue_usd"))), F.lit(0)).cast("double").alias("early_revenue"),
        F.max(bought).alias("bought"), F.max(last).alias("last"),
        F.max(F.when(early, F.coalesce("period", "trial_period", F.lit(0)))).alias("longest"),
        *[F.count_if(early & (name == event)).alias(event) for event in _EVENTS])
    price, period = (F.coalesce(F.col(f"bought.{field}"), F.lit(0)).cast("double") for field in ("price", "period"))
    features = [F.col("early_revenue"), price, period, F.coalesce(F.try_divide(price, period), F.lit(0.0)), F.col("longest"),
                (F.col("last.event_name") == "cancellation"), *[F.col(event) for event in _EVENTS]]
    mature = F.col("start") <= F.col("latest") - F.make_dt_interval(F.lit(DAYS_PREDICTED))
    return found.crossJoin(F.broadcast(latest)).select(
        "uuid", mature.alias("is_mature"), F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue"),
        F.array(*[feature.cast("double") for feature in features]).alias("features"))


def assign_parts(subscribers: DataFrame, test: float = 0.1, seed: int = SEED) -> DataFrame:
    """Add ``part``: 'young', or 'test' for a seeded share of the mature subscribers (rounded half up), else 'train'."""
    ranked = hash_rank(subscribers, "is_mature", seed, ["uuid"])
    quota = subscribers.where("is_mature").agg(F.floor(F.count("*") * test + 0.5).alias("quota"))
    return ranked.crossJoin(F.broadcast(quota)).withColumn(
        "part", F.when(~F.col("is_mature"), "young").when(F.col("_rank") < F.col("quota"), "test").otherwise("train")).drop(
        "_rank", "quota")


def subscriber_value_model(subscribers: DataFrame, seed: int = SEED) -> DataFrame:
    """Learn from the train part and predict everyone's revenue; NULL if there is no train part.

    ``subscribers`` are :func:`subscriber_features` with their parts, from a
    written table: it is read once to learn and once to predict.  Training
    rows are put in a fixed order, so equal input gives an equal model.
    """
    rows = subscribers.withColumn("vector", array_to_vector("features"))
    train = rows.where("part = 'train'")
    known = F.when(F.col("part") != "young", F.col("revenue")).alias("revenue_180d")
    if train.isEmpty():
        return rows.select("uuid", "part", known, F.lit(None).cast("double").alias("predicted_revenue"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = train.select("uuid", "vector", F.col("revenue").cast("double").alias("label")).repartition(
        tasks, "uuid").sortWithinPartitions("uuid").persist()
    try:
        model = RandomForestRegressor(featuresCol="vector", predictionCol="predicted_revenue", numTrees=30, maxDepth=8,
                                      minInstancesPerNode=5, seed=seed).fit(ordered)
    finally:
        ordered.unpersist()
    return model.transform(rows).select("uuid", "part", known, "predicted_revenue")
