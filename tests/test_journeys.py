"""Cases worked out by hand for tag history, attribution, subscriber movements and the campaign report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import attribution, experiments, subscriptions
from quarry.plans import experiments as experiment_plans
from quarry.plans import subscriptions as subscription_plans
from quarry.sources.tables import SCHEMAS, read_table


def at(text):
    return dt.datetime.fromisoformat(text)


def test_tag_history(spark):
    devices = spark.createDataFrame([
        (1, None, "1", None, 1, True, 1, at("2025-05-01")), (1, None, "2", None, 1, True, 3, at("2025-05-23")),
        (1, None, "4", None, 1, True, 2, at("2025-05-25")),  # a late write of an older version changes nothing
        (1, None, "2", None, 1, True, 3, at("2025-05-23")),  # repeated
        (2, None, None, None, 1, False, 1, at("2025-05-24")), (3, None, "3", None, 1, True, 5, at("2025-06-01"))],
        SCHEMAS["devices"])
    push = lambda device, when: (device, at(when), 7, 1)
    events = spark.createDataFrame([
        push(1, "2025-05-22T10:00"), push(1, "2025-05-22T10:00"), push(1, "2025-05-23"), push(1, "2025-05-26"),
        push(2, "2025-05-25"), push(3, "2025-05-25"), push(9, "2025-05-25"),
        (1, at("2025-05-25"), 7, None), (1, at("2025-05-25"), 3, 1), push(1, "2025-05-30"), push(1, "2025-05-21T23:59")],
        SCHEMAS["push_events"])
    got = {tuple(r) for r in experiments.pushes_by_tag_history(devices, events).collect()}
    assert got == {("1", "2", 2, 1), ("2", "2", 2, 1), (None, None, 2, 2), (None, "3", 1, 1)}


def test_tag_history_keeps_all_pushes(spark, tables_dir):
    got = experiment_plans.pushes_by_tag_history(spark, tables_dir).agg(F.sum("pushes")).first()[0]
    assert got == experiments.exposure_counts(read_table(spark, tables_dir, "push_events")).agg(F.sum("push_qty")).first()[0]


def test_attribution(spark):
    def click(sub, campaign, when, version=1):
        return (campaign, at(when).date(), at(when), sub, 0, 0, version, None)

    clicks = spark.createDataFrame([
        click("a", 99, "2025-05-01"), click("a", 1, "2025-05-01", 2), click("b", 2, "2025-05-02"), click("c", 1, "2025-05-04"),
        click("x", 3, "2025-05-01"), click("y", 4, "2025-05-01"), click("z", 5, "2025-05-09")], SCHEMAS["tracker_clicks"])
    rows = [("a", "p", "install", "2025-05-01", 0.0), ("b", "p", "lead", "2025-05-02", 0.0),
            ("c", "p", "sale", "2025-05-04", 30.0), ("b", "p", "sale", "2025-05-03", 10.0),
            ("x", "  ", "sale", "2025-05-02", 5.0), ("y", None, "install", "2025-05-02", 7.0),
            ("z", "q", "sale", "2025-05-08", 4.0), ("gone", "", "sale", "2025-05-08", 2.0)]
    conversions = spark.createDataFrame([(i, 1, sub, who, status, at(when), amount)
                                         for i, (sub, who, status, when, amount) in enumerate(rows)],
                                        SCHEMAS["tracker_conversions"])
    got = {r.campaign_id: tuple(r)[1:] for r in attribution.sale_attribution(clicks, conversions).collect()}
    assert got == {1: (2, 40.0, 30.0, 25.0), 2: (2, 0.0, 10.0, 15.0), 3: (1, 5.0, 5.0, 5.0), None: (2, 6.0, 6.0, 6.0)}


def test_attribution_shares_out_all_revenue(spark, tables_dir):
    got = experiment_plans.sale_attribution(spark, tables_dir)
    total = read_table(spark, tables_dir, "tracker_conversions").where("status = 'sale'").agg(F.sum("revenue")).first()[0]
    for column in ("first_touch_revenue", "last_touch_revenue", "linear_revenue"):
        assert got.agg(F.sum(column)).first()[0] == pytest.approx(total)


def event(uuid, when, period, name="purchase", transaction=None, refunded=None, revenue=1, number=[0]):
    number[0] += 1
    return (number[0], uuid, at(when), name, "plan", False, period, None, revenue, transaction, refunded)


def events_of(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:8], Decimal(r[8]), *r[9:]) for r in rows], SCHEMAS["subscription_events"])


def test_movements(spark):
    rows = [event("a", "2025-01-20", 30), event("a", "2025-03-10", 30), event("a", "2025-03-10", 30),
            event("b", "2025-02-10T08:00", 5), event("c", "2025-02-01", 28), event("c", "2025-02-20", 100),
            event("d", "2025-01-05", 300, transaction="t"), event("d", "2025-01-06", 0, "refund", refunded="t"),
            event("e", "2025-01-05", None), event("e", "2025-01-05", 0)]
    got = [tuple(r)[1:] for r in subscriptions.subscriber_movements(events_of(spark, rows)).orderBy("month").collect()]
    # opening, new, returned, lost, closing; b starts and lapses within February
    assert got == [(0, 1, 0, 0, 1), (1, 1, 0, 1, 1), (1, 0, 1, 0, 2)]
    assert subscriptions.subscriber_movements(events_of(spark, rows).limit(0)).count() == 0


def test_movements_add_up(spark, tables_dir):
    got = subscription_plans.subscriber_movements(spark, tables_dir).orderBy("month").collect()
    assert all(r.closing == r.opening + r.new_subscribers + r.returned - r.lost for r in got)
    assert all(a.closing == b.opening for a, b in zip(got, got[1:])) and len(got) > 2


def test_campaign_report(spark):
    def people(arm, count, leads, sales=0):
        return [(f"{arm}{i}", arm, int(i < leads), int(i < sales)) for i in range(count)]

    rows = people("arm_a", 100, 20) + people("arm_b", 100, 30) + people("arm_c", 100, 45)
    rows += [("both", "arm_a", 1, 1), ("both", "arm_b", 1, 1), (None, "arm_a", 1, 1), (" ", "arm_b", 1, 1)]
    outcomes = spark.createDataFrame(rows, "gadid string, campaign_group string, is_lead int, is_sale int")
    got = {(r.outcome, r.arm_1, r.arm_2): r for r in experiments.campaign_experiment_report(outcomes).collect()}
    assert len(got) == 6 and all(r.p_value is None and r.p_adjusted is None for k, r in got.items() if k[0] == "sale")
    ab, ac, bc = (got["lead", *pair] for pair in (("arm_a", "arm_b"), ("arm_a", "arm_c"), ("arm_b", "arm_c")))
    assert (ab.people_1, ab.rate_1, ab.rate_2) == (100, 0.2, 0.3) and ab.difference == pytest.approx(0.1)
    assert ab.p_value == pytest.approx(0.102470, abs=1e-6)
    assert ac.p_adjusted == pytest.approx(3 * ac.p_value)
    assert bc.p_adjusted == pytest.approx(2 * bc.p_value) and ab.p_adjusted == pytest.approx(ab.p_value)
