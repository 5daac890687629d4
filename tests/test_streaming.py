import datetime as dt
import os
import tempfile

from quarry.operators import commerce, experiments, subscriptions
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import jobs
from tests.helpers import assert_rows_equal, spark_rows


def _split(spark, df, parts, folder):
    """Write ``df`` as ``parts`` files in row order (file i holds the i-th slice)."""
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(parts)]


def _landing(spark, df, parts):
    """A landing folder with files arriving one by one (moved in by the caller)."""
    staging = tempfile.mkdtemp(prefix="stage-")
    landing = tempfile.mkdtemp(prefix="landing-")
    dirs = _split(spark, df, parts, staging)
    files = []
    for d in dirs:
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        files.append(os.path.join(d, f))
    return landing, files


def _arrive(files, landing, upto):
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(landing, f"f{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)


def test_exposure_stream_resumes_and_matches_batch(spark, tables_dir):
    events = read_table(spark, tables_dir, "push_events")
    landing, files = _landing(spark, events, 4)
    out = tempfile.mkdtemp(prefix="exp-")
    _arrive(files, landing, 2)
    jobs.exposure_counts_stream(spark, landing, f"{out}/t", f"{out}/ck")
    _arrive(files, landing, 4)
    got = jobs.exposure_counts_stream(spark, landing, f"{out}/t", f"{out}/ck")
    assert_rows_equal(spark_rows(got), spark_rows(experiments.exposure_counts(events)))


def test_first_repeat_stream_with_late_rows(spark, tables_dir):
    orders = read_table(spark, tables_dir, "shop_orders")
    landing, files = _landing(spark, orders, 3)
    out = tempfile.mkdtemp(prefix="fro-")
    for k in (1, 3):
        _arrive(files, landing, k)
        got = jobs.first_repeat_orders_stream(spark, landing, f"{out}/t", f"{out}/ck")
    assert_rows_equal(spark_rows(got), spark_rows(commerce.first_repeat_orders(orders)))


def _orders_in_files(spark, count):
    """A landing folder of ``count`` files with one order each, all of one user, newest first."""
    landing = tempfile.mkdtemp(prefix="many-")
    for i in range(count):
        order = (i, 7, "Complete", dt.datetime(2025, 1, count - i), 1)
        spark.createDataFrame([order], SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{landing}/{i:03d}")
    return f"{landing}/*"


def test_small_order_files_share_a_batch(spark):
    source, out = _orders_in_files(spark, 5), tempfile.mkdtemp(prefix="many-out-")
    got = jobs.first_repeat_orders_stream(spark, source, f"{out}/t", f"{out}/ck").collect()
    assert {r.order_date.day: r.first_orders_count for r in got} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    assert len(os.listdir(f"{out}/t/first_orders/batches")) == len(os.listdir(f"{out}/t/daily/batches")) == 1
    one_by_one = jobs.first_repeat_orders_stream(spark, source, f"{out}/t1", f"{out}/ck1", max_files=1)
    assert sorted(one_by_one.collect()) == sorted(got)
    assert len([b for b in os.listdir(f"{out}/t1/daily/batches") if b.startswith("_batch=")]) == 5


def test_small_push_files_share_a_batch(spark):
    source, out = tempfile.mkdtemp(prefix="pushes-"), tempfile.mkdtemp(prefix="pushes-out-")
    spark.createDataFrame([(1, dt.datetime(2025, 5, 23), 7, 1)] * 3, SCHEMAS["push_events"]).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{source}/a")
    got = jobs.exposure_counts_stream(spark, f"{source}/a", f"{out}/t", f"{out}/ck").collect()
    assert [tuple(r) for r in got] == [(1, 3)] and os.listdir(f"{out}/t/batches") == ["_batch=0"]


def test_small_subscription_files_share_a_batch(spark):
    source, out = tempfile.mkdtemp(prefix="subs-"), tempfile.mkdtemp(prefix="subs-out-")
    event = (1, "u", dt.datetime(2025, 5, 23), "purchase", "p", False, 30, None, None, "t", None)
    spark.createDataFrame([event] * 3, SCHEMAS["subscription_events"]).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{source}/a")
    got = jobs.subscriber_state_stream(spark, f"{source}/a", f"{out}/t", f"{out}/ck").collect()
    assert [(r.uuid, r.total_purchases) for r in got] == [("u", 3)] and os.listdir(f"{out}/t/batches") == ["_batch=0"]


def test_late_order_moves_first_order(spark):
    schema = SCHEMAS["shop_orders"]
    first = spark.createDataFrame([(1, 7, "Complete", dt.datetime(2025, 1, 5), 1)], schema)
    late = spark.createDataFrame([(2, 7, "Complete", dt.datetime(2025, 1, 2), 1)], schema)
    landing = tempfile.mkdtemp(prefix="late-")
    out = tempfile.mkdtemp(prefix="late-out-")
    first.coalesce(1).write.parquet(f"{landing}/a")
    src = f"{landing}/*"
    jobs.first_repeat_orders_stream(spark, src, f"{out}/t", f"{out}/ck")
    late.coalesce(1).write.parquet(f"{landing}/b")
    got = {r.order_date: (r.first_orders_count, r.repeat_orders_count) for r in
           jobs.first_repeat_orders_stream(spark, src, f"{out}/t", f"{out}/ck").collect()}
    assert got == {dt.date(2025, 1, 2): (1, 0), dt.date(2025, 1, 5): (0, 1)}


def test_subscriber_state_stream_matches_batch(spark, tables_dir):
    events = read_table(spark, tables_dir, "subscription_events")
    landing, files = _landing(spark, events, 3)
    out = tempfile.mkdtemp(prefix="sub-")
    for k in (2, 3):
        _arrive(files, landing, k)
        got = jobs.subscriber_state_stream(spark, landing, f"{out}/t", f"{out}/ck")
    assert_rows_equal(spark_rows(got), spark_rows(subscriptions.subscriber_state(events)))


def test_device_upsert_is_order_free_and_idempotent(spark, tables_dir):
    devices = read_table(spark, tables_dir, "devices")
    want = spark_rows(experiments.latest_device_versions(devices))
    landing, files = _landing(spark, devices, 3)
    out = tempfile.mkdtemp(prefix="dev-")
    _arrive(files, landing, 3)
    got = jobs.device_versions_upsert(spark, landing, f"{out}/t", f"{out}/ck")
    assert_rows_equal(spark_rows(got), want)
    # Replaying the first batch into a fresh checkpoint changes nothing.
    again = jobs.device_versions_upsert(spark, landing, f"{out}/t", f"{out}/ck2")
    assert_rows_equal(spark_rows(again), want)


def test_keyed_table_replay(spark):
    from pyspark.sql import types as T

    from quarry.streaming.keyed_table import KeyedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["k"], schema)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    table.merge(spark.createDataFrame([(1, 11)], schema), 1)
    table.merge(spark.createDataFrame([(1, 11)], schema), 1)   # a replayed batch
    assert {r.k: r.v for r in table.read().collect()} == {1: 11, 2: 20}
    table.merge(spark.createDataFrame([(2, 21)], schema), 2)
    table.merge(spark.createDataFrame([(1, 99), (3, 30)], schema), 3)
    assert {r.k: r.v for r in table.read().collect()} == {1: 99, 2: 21, 3: 30}
