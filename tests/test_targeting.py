"""Customer segments, products bought together, survival, renewal risk, budget growth and the push report."""

import datetime as dt
import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import ads, churn, commerce, experiments, renewal_risk
from quarry.plans import subscriptions as subscription_plans
from quarry.sources.tables import SCHEMAS

START = dt.datetime(2025, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def items(spark, rows):
    """Rows of (order, user, product, status, day, price); equal rows share their id."""
    ids = {}
    return spark.createDataFrame([(ids.setdefault(r, len(ids)), r[0], r[1], r[2], r[3], day(r[4]), None,
                                   None if r[5] is None else Decimal(r[5])) for r in rows], SCHEMAS["order_items"])


def test_segments_of_few_buyers(spark):
    rows = [(u, u, 1, "Complete", u, price) for u, price in enumerate([10, 20, 20, 30, 40])]
    rows += [rows[0], (7, 0, 1, "Returned", 50, 90), (8, 9, 1, None, 50, 90)]
    got = {r.user_id: r for r in commerce.customer_segments(commerce.buyers(items(spark, rows))).collect()}
    assert [got[u].monetary_score for u in range(5)] == [1, 2, 2, 4, 5]
    assert [got[u].segment for u in range(5)] == ["111", "212", "312", "414", "515"]
    assert [got[u].recency_days for u in range(5)] == [4, 3, 2, 1, 0] and len(got) == 5
    assert commerce.customer_segments(commerce.buyers(items(spark, rows[:1])).limit(0)).count() == 0


def test_segments_of_many_buyers(spark):
    pick = random.Random(5)
    rows = [(n, pick.randrange(400), 1, "Complete", int(pick.expovariate(0.1)), pick.choice([None, 5, pick.randrange(9999)]))
            for n in range(1500)]
    got = commerce.customer_segments(commerce.buyers(items(spark, rows))).collect()
    for name, sign in (("recency_days", -1), ("frequency", 1), ("monetary", 1)):
        values = [sign * r[name] for r in got]
        column = name.split("_")[0] + "_score"
        assert all(r[column] == 1 + 5 * sum(v < sign * r[name] for v in values) // len(values) for r in got)


def test_products_bought_together(spark):
    a, b, c = 1, 2, 3
    rows = [(1, 1, a), (1, 1, b), (1, 1, b), (2, 1, b), (2, 1, a), (3, 1, a), (4, 1, c)]
    rows = [(*r, "Complete", 0, 1) for r in rows] + [(4, 1, a, "Cancelled", 0, 1)]
    [row] = commerce.products_bought_together(items(spark, rows)).collect()
    assert tuple(row) == pytest.approx((a, b, 2, 3, 2, 2 / 3, 1, 4 / 3))


def test_products_bought_together_by_brute_force(spark):
    pick = random.Random(6)
    rows = [(pick.randrange(80), 1, pick.randrange(12), "Complete", 0, 1) for _ in range(300)]
    baskets = {}
    for order, _, product, *_ in rows:
        baskets.setdefault(order, set()).add(product)
    expected = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    got = commerce.products_bought_together(items(spark, rows)).collect()
    assert {(r.product_1, r.product_2): r.orders_both for r in got} == expected


def test_survival(spark):
    rows = [("a", "m", 1, "Yes"), ("b", "m", 2, "No"), ("c", "m", 3, "Yes"), ("c", "m", 3, "Yes"), ("d", "m", 9, "maybe"),
            ("e", None, 4, "No"), ("f", "y", 1, "No"), ("g", "y", 2, "Yes"), ("h", "y", 2, "No"), ("i", "y", 5, "Yes"), ("j", "y", 6, "No")]
    df = spark.createDataFrame(rows, "customer_id string, contract string, tenure int, churn string")
    got = {(r.contract, r.tenure): tuple(r)[2:] for r in churn.churn_survival(df).collect()}
    assert got["m", 1][:3] == pytest.approx((3, 1, 2 / 3)) and got["m", 2][:3] == pytest.approx((2, 0, 2 / 3))
    assert got["m", 3] == (1, 1, 0, 0, 0) and got[None, 4] == (1, 0, 1, 1, 1)
    survival, spread = 3 / 4 / 2, math.sqrt(1 / (4 * 3) + 1 / 2)
    assert got["y", 5] == pytest.approx((2, 1, survival, 0, survival + 1.96 * survival * spread))
    assert len(got) == 8


def test_budget_growth(spark):
    rows = [("NA", "one", n, 2.0 ** n, 3 * 2.0 ** (n / 2)) for n in range(1, 6)]  # revenue grows with the root of spend
    rows += [("NA", "two", n, float(n), 4.0 * n) for n in range(1, 4)] + [("NA", "two", 9, 0.0, None)]
    rows += [(None, "one", n, 5.0, 7.0 + n) for n in range(4)] + [("DE", "one", 1, 5.0, 7.0), ("DE", "two", 1, None, 7.0)]
    df = spark.createDataFrame(rows, "country_code string, media_source string, n int, s double, r double").select(
        "country_code", "media_source", F.date_add(F.lit("2025-01-01").cast("date"), F.col("n")).alias("report_date"),
        F.col("s").cast("decimal(18,2)").alias("spend_usd"), F.col("r").cast("decimal(18,2)").alias("erevenue_12month_usd"))
    got = {(r.country_code, r.media_source): r for r in ads.budget_increase_forecast(df, 0.5).collect()}
    root, line = got["NA", "one"], got["NA", "two"]
    assert root.days == 5 and root.elasticity == pytest.approx(0.5, abs=1e-3)
    assert root.added_return == pytest.approx(root.ROI * (math.sqrt(1.5) - 1) / 0.5, rel=1e-3)
    assert root.roi_forecast == pytest.approx(root.ROI / math.sqrt(1.5), rel=1e-3)
    assert root.added_return_lower <= root.added_return <= root.added_return_upper
    assert (line.days, line.best_source, root.best_source) == (3, True, False)
    assert (line.ROI, line.elasticity, line.roi_forecast, line.added_return) == pytest.approx((4, 1, 4, 4))
    assert got[None, "one"].days == 4 and tuple(got[None, "one"])[5:] == (None,) * 5
    assert got["DE", "two"].ROI == 0 and got["DE", "two"].days == 0 and got["DE", "one"].best_source
    with pytest.raises(ValueError):
        ads.budget_increase_forecast(df, 0)


def test_push_report(spark):
    # (device, advertising id, tag, pushes, events in the week before, events in the test week)
    people = [(1, "a", "1", 1, 1, 3), (2, "a", "1", 2, 0, 2), (3, None, "1", 1, 2, 2), (4, None, "1", 1, 0, 1),
              (5, "b", "6", 0, 1, 0), (6, None, "6", 0, 0, 0), (7, "c", "6", 0, 1, 2), (8, "d", "2", 1, 0, 1), (9, "e", "2", 0, 0, 9)]
    devices = spark.createDataFrame([(i, who, tag, None, 1, True, 1, START) for i, who, tag, *_ in people], SCHEMAS["devices"])
    events = []
    for device, _, _, pushes, before, during in people:
        events += [(device, dt.datetime(2025, 5, 29, 23, 59), 7, 1)] * pushes + [(device, dt.datetime(2025, 5, 14), 2, None)] * before
        events += [(device, dt.datetime(2025, 5, 22), 3, 1)] * during + [(device, dt.datetime(2025, 5, 30), 3, 1)]
    got = {r.tag: r for r in experiments.push_experiment_report(
        devices, spark.createDataFrame(events, SCHEMAS["push_events"])).collect()}
    one, holdout = [4, 0, 1], [-1, 0, 1]
    error = math.sqrt(statistics.variance(one) / 3 + statistics.variance(holdout) / 3)
    effect = statistics.mean(one)
    p = math.erfc(effect / error / math.sqrt(2))
    assert tuple(got["1"])[1:] == pytest.approx((3, 3, effect, 0, effect, effect - 1.96 * error, effect + 1.96 * error, p, p), abs=1e-6)
    assert tuple(got["2"])[1:] == (1, 3, 1, 0, 1, None, None, None, None) and set(got) == {"1", "2"}


def event(n, who, when, name="purchase", product="p", period=30, price=9):
    return (n, who, day(when), name, product, False, period, None, Decimal(price), None, None)


def test_purchases_to_renew(spark):
    rows = [event(1, "u", 0), event(2, "u", 37), event(3, "u", 75), event(3, "u", 75), event(4, "u", 75, "cancellation"),
            event(5, "v", 0, product="q"), event(6, "v", 30), event(7, "v", 0, period=0), event(8, "w", 300), event(9, "w", 0, period=250),
            event(10, "x", 0), event(11, "x", 29, "cancellation"), event(12, "y", 0), event(13, "y", 28, "cancellation")]
    got = {r.event_id: r for r in renewal_risk.purchase_features(spark.createDataFrame(rows, SCHEMAS["subscription_events"])).collect()}
    assert {i: (r.part, r.renewed) for i, r in got.items()} == {
        1: ("train", True), 2: ("train", False), 3: ("train", False), 5: ("train", False), 6: ("train", False),
        8: ("open", None), 9: ("test", False), 10: ("train", False), 12: ("train", False)}
    # A cancellation on the last day comes too late to be known.
    assert got[10].features == got[1].features != got[12].features


def test_renewal_risk_of_unseen_purchases(spark, tables_dir):
    got = subscription_plans.renewal_risk(spark, tables_dir).persist()
    test = got.where("part = 'test'").select(F.col("renewed").cast("double").alias("label"), F.col("renewal_probability").alias("score"))
    assert churn.roc_auc(test).first().auc > 0.65
    assert got.where("renewal_probability IS NULL OR renewal_probability NOT BETWEEN 0 AND 1").isEmpty()
    got.unpersist()


def test_renewal_risk_without_past(spark):
    rows = [event(1, "u", 0), event(2, "v", 1)]
    got = renewal_risk.renewal_risk(renewal_risk.purchase_features(spark.createDataFrame(rows, SCHEMAS["subscription_events"])))
    assert [(r.part, r.renewal_probability) for r in got.collect()] == [("open", None)] * 2
