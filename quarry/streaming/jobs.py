"""Incremental versions of the order, push and subscriber jobs, and the
device table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import safe_ratio, valid_status
from quarry.operators import experiments, subscriptions
from quarry.session import scratch_path
from quarry.sources.tables import SCHEMAS, table_path
from quarry.streaming.keyed_table import KeyedTable, stream_path


# Every micro-batch commits all partitions of the state, so batches are cut by size and not by number of files.
BATCH_BYTES = 1 << 30


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """The table's files as a stream; without ``max_files`` a batch takes files up to ``BATCH_BYTES``."""
    limit = {"maxFilesPerTrigger": max_files} if max_files else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(SCHEMAS[table]).options(**limit).parquet(stream_path(path))


def _run(df: DataFrame, table: KeyedTable, checkpoint: str, mode: str = "update",
         transform=None) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch) if transform else batch, batch_id)

    q = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def exposure_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           start: str = experiments.TEST_WEEK[0], end: str = experiments.TEST_WEEK[1],
                           max_files: int | None = None) -> DataFrame:
    """Keep per-device experiment push counts current from a stream of app events.

    The grouped count is a stateful streaming aggregate: each micro-batch
    adds to the stored count of the devices it touches, partially
    aggregated per task, so a device producing a tenth of all events is no
    hotter than any other key.
    """
    counts = (_source(spark, source, "push_events", max_files)
              .where(experiments.push_filter(start, end))
              .groupBy("device_id").agg(F.count(F.lit(1)).cast("bigint").alias("push_qty")))
    keyed = KeyedTable(spark, table, ["device_id"],
                       T.StructType([T.StructField("device_id", T.LongType()),
                                     T.StructField("push_qty", T.LongType())]))
    _run(counts, keyed, checkpoint)
    return keyed.read()


STATE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("current_product_id", T.StringType()),
    T.StructField("trial_started_time", T.TimestampType()),
    T.StructField("first_purchase_time", T.TimestampType()),
    T.StructField("last_purchase_time", T.TimestampType()),
    T.StructField("total_purchases", T.LongType()),
    T.StructField("total_revenue_usd", T.DecimalType(28, 4)),
    T.StructField("expiration_time", T.TimestampType()),
    T.StructField("cancelation_time", T.TimestampType()),
    T.StructField("refund_time", T.TimestampType())])


def subscriber_state_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Keep the per-subscriber state table current by upserting changed users.

    Every state field is an aggregate that merges (min, max, count, sum and
    the max of the last-event struct), so a late event updates the stored
    state correctly even when it is older than events already applied.
    """
    events = _source(spark, source, "subscription_events", max_files)
    name, ts = F.col("event_name"), F.col("event_timestamp")
    agg = events.groupBy("uuid").agg(
        F.max(F.struct(ts.alias("t"), F.col("product_id").alias("p"), name.alias("n"),
                       F.col("period").alias("d"))).alias("_last"),
        F.min(F.when(name == "trial", ts)).alias("trial_started_time"),
        F.min(F.when(name == "purchase", ts)).alias("first_purchase_time"),
        F.max(F.when(name == "purchase", ts)).alias("last_purchase_time"),
        F.count(F.when(name == "purchase", 1)).alias("total_purchases"),
        F.sum("revenue_usd").alias("total_revenue_usd"),
        F.max(F.when(name == "cancellation", ts)).alias("cancelation_time"),
        F.max(F.when(name == "refund", ts)).alias("refund_time"))
    keyed = KeyedTable(spark, table, ["uuid"], STATE_SCHEMA)
    _run(agg, keyed, checkpoint, transform=subscriptions.state_columns)
    return keyed.read()


def first_repeat_orders_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Daily first and repeat order counts, kept current from an order stream.

    Two stateful aggregates run side by side: valid orders per day, and each
    user's earliest valid order time.  A late order that is earlier than a
    user's stored first order moves that user's first order to the new day.
    The daily result joins the day counts with the number of users whose
    earliest order falls on each day.
    """
    valid = _source(spark, source, "shop_orders", max_files).where(valid_status("status"))
    daily = (valid.groupBy(F.to_date("created_at").alias("order_date"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("orders_count")))
    firsts = valid.groupBy("user_id").agg(F.min("created_at").alias("first_at"))
    day_table = KeyedTable(spark, f"{table}/daily", ["order_date"], T.StructType([
        T.StructField("order_date", T.DateType()), T.StructField("orders_count", T.LongType())]))
    user_table = KeyedTable(spark, f"{table}/first_orders", ["user_id"], T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("first_at", T.TimestampType())]))
    _run(daily, day_table, f"{checkpoint}/daily")
    _run(firsts, user_table, f"{checkpoint}/first_orders")
    first_per_day = (user_table.read().groupBy(F.to_date("first_at").alias("order_date"))
                     .agg(F.count(F.lit(1)).alias("first_orders_count")))
    out = day_table.read().join(first_per_day, "order_date", "left").withColumn(
        "first_orders_count", F.coalesce("first_orders_count", F.lit(0)).cast("bigint"))
    repeat = (F.col("orders_count") - F.col("first_orders_count")).cast("bigint")
    return out.select("order_date", "orders_count", "first_orders_count",
                      repeat.alias("repeat_orders_count"),
                      safe_ratio("first_orders_count", "orders_count").alias("first_orders_share"),
                      safe_ratio(repeat, "orders_count").alias("repeat_orders_share"))


def device_versions_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Merge device batches into the current-device table; higher version wins.

    Each batch is reduced to its newest row per id and upserted; reading
    keeps the highest version per id, so the result does not depend on batch
    boundaries or order, and replaying a batch changes nothing.
    """
    devices = _source(spark, source, "devices", max_files)
    keyed = KeyedTable(spark, table, ["id"], SCHEMAS["devices"], order="version")
    _run(devices, keyed, checkpoint, mode="append",
         transform=experiments.latest_device_versions)
    return keyed.read()


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def exposure_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "exposure_counts_stream")
    return exposure_counts_stream(spark, table_path(tables_dir, "push_events"), table, ck)


def subscriber_state_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "subscriber_state_stream")
    return subscriber_state_stream(spark, table_path(tables_dir, "subscription_events"), table, ck)


def first_repeat_orders_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "first_repeat_orders_stream")
    return first_repeat_orders_stream(spark, table_path(tables_dir, "shop_orders"), table, ck)


def device_versions_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "device_versions_upsert")
    return device_versions_upsert(spark, table_path(tables_dir, "devices"), table, ck)
