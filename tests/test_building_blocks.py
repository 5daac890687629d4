import datetime as dt
import math

from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import relational as R
from quarry.sources import files


def test_normalize_and_case_label(spark):
    df = spark.createDataFrame([(1.0, "-"), (float("nan"), "x"), (float("inf"), None)], "a double, b string")
    out = R.normalize_missing(df, ["a", "b"], sentinels=["-"]).collect()
    assert [r.a for r in out] == [1.0, None, None] and [r.b for r in out] == [None, "x", None]
    lab = spark.createDataFrame([(1,), (2,), (9,)], "g int").select(
        R.case_label("g", {1: "one", 2: "two"}).alias("l")).collect()
    assert [r.l for r in lab] == ["one", "two", None]


def test_dates_and_ranges(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 31), dt.date(2025, 2, 1))], "a date, b date")
    r = df.select(C.months_crossed("a", "b").alias("c"), C.months_whole("a", "b").alias("w"),
                  C.int_range(F.lit(3), F.lit(1)).alias("e"), C.int_range(F.lit(1), F.lit(3)).alias("r"),
                  C.format_amount(F.lit(1234.5)).alias("f"), C.zero_pad(F.lit("12345"), 4).alias("z"),
                  C.parse_percent(F.lit("90.57%")).alias("p")).first()
    assert (r.c, r.w, r.e, r.r, r.f, r.z, r.p) == (1, 0, [], [1, 2, 3], "1,234.50", "12345", 90.57)


def test_normal_tail_accuracy(spark):
    zs = [0.0, 0.5, 1.0, 1.959964, 3.0, 5.0, 8.0]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select(
        "z", C.normal_two_sided_p("z").alias("p")).collect()
    for r in got:
        want = math.erfc(abs(r.z) / math.sqrt(2))
        assert abs(r.p - want) <= 1.2e-7 * want + 1e-300


def test_between_default_join_and_sets(spark):
    ts = spark.createDataFrame([(1, dt.datetime(2025, 5, 29, 23, 59)), (2, dt.datetime(2025, 5, 30))],
                               "id int, t timestamp")
    assert [r.id for r in R.filter_between(ts, "t", "2025-05-22", "2025-05-29").collect()] == [1]
    right = spark.createDataFrame([(1, 5)], "id int, n int")
    got = {r.id: r.n for r in R.join_left_default(ts, right, "id", {"n": 0}).collect()}
    assert got == {1: 5, 2: 0}
    assert [r.id for r in R.except_rows(ts, right, ["id"]).collect()] == [2]
    assert R.union_all([ts, right.select("id")]).count() == 3
    assert R.sql_view(ts, "blocks_t", "SELECT max(id) AS m FROM blocks_t").first().m == 2


def test_records_scan_turns_nan_into_null(spark):
    df = files.records_scan(spark, [(1, float("nan"))], "id int, v double")
    assert df.first().v is None


def test_locale_csv_round_trip(spark, tmp_path):
    # Made-up spreadsheet export for the test: decimal commas and a Namibia row.
    path = tmp_path / "ads.csv"
    path.write_text("country_code,spend_usd\nNA,\"12,5\"\nDE,\nUA,340\n")
    got = {r.country_code: r.spend_usd for r in
           files.csv_locale_scan(spark, str(path), ["spend_usd"]).collect()}
    assert str(got["NA"]) == "12.50" and got["DE"] is None and str(got["UA"]) == "340.00"


def test_pivot_and_latest_version(spark):
    df = spark.createDataFrame([("A", "x", 1.0), ("A", "y", 2.0), ("B", "x", 3.0)], "k string, s string, v double")
    wide = {r.k: r for r in R.pivot_wide(df, ["k"], "s", ["x", "y"], ["v"]).collect()}
    assert (wide["B"].v_x, wide["B"].v_y) == (3.0, 0.0)
    ver = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z")], "id int, version int, val string")
    got = {r.id: r.val for r in R.latest_version(ver, ["id"], "version").collect()}
    assert got == {1: "c", 2: "z"}


def test_ranges_hold_about_equally_many_rows(spark):
    df = spark.range(4000).select((F.col("id") * F.col("id")).cast("double").alias("v"))
    df = df.union(spark.createDataFrame([(None,), (float("nan"),)], "v double"))
    got = df.withColumn("r", R.range_number(df, "v")).groupBy("r").agg(
        F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("r").collect()
    assert [g.r for g in got] == list(range(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    assert all(450 <= g.n <= 550 for g in got) and all(a.high < b.low for a, b in zip(got, got[1:]))
    empty = df.limit(0)
    assert empty.withColumn("r", R.range_number(empty, "v")).count() == 0
