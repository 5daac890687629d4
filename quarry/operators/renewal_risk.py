"""Predicting whether a subscription purchase will be renewed.

Past purchases whose renewal could have been seen teach the model.  A purchase
is described by what was known a day before it expires, so that an offer can
still reach the subscriber in time.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 101
GRACE_DAYS = 7
TEST_DAYS = 90
NOTICE_DAYS = 1
_DAY = 86_400_000_000
_KNOWN = ("purchase", "cancellation", "refund", "trial")


def purchase_features(events: DataFrame) -> DataFrame:
    """One row per purchase with a paid period: part, ``renewed`` and ``features``.

    ``part`` is 'open' while a renewal could still come, 'test' for purchases
    whose time for renewal ended in the last ``TEST_DAYS`` days, else 'train'.
    Each purchase asks once, at its time of notice, what its subscription's
    earlier events were.  Questions and events pass through the same window in
    order of time, so no purchase is joined with its subscriber's events.
    """
    events = events.dropDuplicates(["event_id"]).select(
        "event_id", "uuid", "product_id", "event_name", "period", F.unix_micros("event_timestamp").alias("at"),
        F.coalesce("revenue_usd", F.lit(0)).cast("double").alias("price"))
    latest = events.agg(F.max("at").alias("latest"))
    bought = (F.col("event_name") == "purchase") & (F.col("period") > 0)
    later = Window.partitionBy("uuid", "product_id").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    known = events.withColumns({"next": F.min(F.when(bought, F.col("at"))).over(later),
                                "expiry": F.when(bought, F.col("at") + F.col("period").cast("long") * _DAY)})
    # An event at the very time of notice comes after the question.
    event = F.struct(F.col("at").alias("time"), F.lit(1).alias("turn"))
    question = F.struct((F.col("expiry") - NOTICE_DAYS * _DAY).alias("time"), F.lit(0).alias("turn"))
    rows = known.select("*", F.inline(F.when(bought, F.array(event, question)).otherwise(F.array(event))))
    past = Window.partitionBy("uuid", "product_id").orderBy("time", "turn", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    is_event, name = F.col("turn") == 1, F.col("event_name")
    seen = rows.select(
        "event_id", "uuid", "product_id", "turn", "at", "expiry", "next", "period", "price",
        *[F.count_if(is_event & (name == kind)).over(past).alias(f"{kind}s") for kind in _KNOWN],
        *[F.max(F.when(is_event & (name == kind), F.col("at"))).over(past).alias(f"last_{kind}") for kind in _KNOWN],
        F.min(F.when(is_event, F.col("at"))).over(past).alias("first")).where("turn = 0").crossJoin(F.broadcast(latest))
    since = [F.coalesce((F.col("at") - F.col(column)) / _DAY, F.lit(-1.0)) for column in ("first", "last_trial")]
    after = [F.coalesce(F.col(f"last_{kind}") >= F.col("at"), F.lit(False)) for kind in ("cancellation", "refund")]
    features = [F.col("period"), F.col("price"), F.col("price") / F.col("period"), *[F.col(f"{kind}s") for kind in _KNOWN],
                *since, *after]
    end = F.col("expiry") + GRACE_DAYS * _DAY
    part = (F.when(end > F.col("latest"), "open").when(end > F.col("latest") - TEST_DAYS * _DAY, "test").otherwise("train"))
    return seen.select(
        "event_id", "uuid", "product_id", part.alias("part"),
        F.when(part != "open", F.coalesce(F.col("next") <= end, F.lit(False))).alias("renewed"),
        F.array(*[feature.cast("double") for feature in features]).alias("features"))


def renewal_risk(purchases: DataFrame, seed: int = SEED) -> DataFrame:
    """Learn from the train part how likely each purchase is to be renewed; NULL if there is no train part.

    ``purchases`` are :func:`purchase_features` from a written table: they are
    read once to learn and once to predict.  Training rows are put in a fixed
    order, so equal input gives an equal model.
    """
    columns = ["event_id", "uuid", "product_id", "part", "renewed"]
    rows = purchases.withColumn("vector", array_to_vector("features"))
    kinds = [row.renewed for row in purchases.where("part = 'train'").select("renewed").distinct().collect()]
    if len(kinds) < 2:  # nothing to tell apart
        return rows.select(*columns, F.lit(float(kinds[0]) if kinds else None).cast("double").alias("renewal_probability"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.where("part = 'train'").select("event_id", "vector", F.col("renewed").cast("double").alias("label")).repartition(
        tasks, "event_id").sortWithinPartitions("event_id").persist()
    try:
        model = RandomForestClassifier(featuresCol="vector", numTrees=30, maxDepth=8, minInstancesPerNode=5, seed=seed).fit(ordered)
    finally:
        ordered.unpersist()
    return model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("renewal_probability"))
