import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import forecast, subscriptions as subs
from quarry.plans import subscriptions as plans
from quarry.sources.tables import read_table
from tests.helpers import assert_matches_sql

TS = dt.datetime
SCHEMA = ("event_id long, uuid string, event_timestamp timestamp, event_name string, "
          "product_id string, is_trial boolean, period int, trial_period int, "
          "revenue_usd decimal(18,4), transaction_id string, refunded_transaction_id string")


@pytest.mark.parametrize("name", ["exclude_refunded", "subscriber_state", "renewal_chains",
                                  "cohort_ltv_net", "cohort_age_curve"])
def test_subscriptions_match_sql(spark, tables_dir, out_dir, name):
    job = getattr(plans, name)
    sql = getattr(plans, name.upper() + "_SQL")
    if name in ("renewal_chains", "subscriber_state", "cohort_ltv_net"):
        df = job(spark, tables_dir, target=f"{out_dir}/{name}")
    else:
        df = job(spark, tables_dir)
    assert_matches_sql(df, sql, tables_dir, ["subscription_events"])


def _ev(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_refund_without_revenue_removes_nothing(spark):
    rows = [
        (1, "u", TS(2025, 1, 1), "purchase", "p", False, 7, None, Decimal(5), "t1", None),
        (2, "u", TS(2025, 1, 2), "refund", "p", False, 7, None, None, "r1", "t1"),
        (3, "u", TS(2025, 1, 3), "purchase", "p", False, 7, None, Decimal(5), "t2", None),
        (4, "u", TS(2025, 1, 4), "refund", "p", False, 7, None, Decimal(-5), "r2", "t2"),
        (5, "u", TS(2025, 1, 5), "refund", "p", False, 7, None, Decimal(-5), "r3", "t2"),
        (6, "u", TS(2025, 1, 6), "purchase", "p", False, 7, None, Decimal(5), None, None),
    ]
    kept = sorted(r.event_id for r in subs.exclude_refunded(_ev(spark, rows)).collect())
    assert kept == [1, 2, 4, 5, 6]


def test_chain_numbers(spark):
    rows = [
        (1, "u", TS(2025, 1, 1), "trial", "p", True, 7, 3, Decimal(0), "a", None),
        (2, "u", TS(2025, 1, 4), "purchase", "p", False, 7, None, Decimal(5), "b", None),
        (3, "u", TS(2025, 1, 11), "purchase", "p", False, 7, None, Decimal(5), "c", None),
        (4, "u", TS(2025, 1, 12), "cancellation", "p", False, 7, None, None, None, None),
        (5, "u", TS(2025, 2, 1), "purchase", "p", False, 7, None, Decimal(5), "d", None),
    ]
    got = {r.transaction_id: r for r in subs.renewal_chains(_ev(spark, rows)).collect()}
    assert [got[t].renewal_number for t in "abcd"] == [1, 2, 3, 1]
    assert [got[t].original_transaction_id for t in "abcd"] == ["a", "a", "a", "d"]


def test_state_last_event_tie_and_expiry(spark):
    rows = [
        (1, "u", TS(2025, 1, 1), "purchase", "basic", False, 7, None, Decimal(5), "a", None),
        (2, "u", TS(2025, 1, 1), "purchase", "pro", False, 30, None, Decimal(9), "b", None),
        (3, "v", TS(2025, 1, 1), "trial", "pro", True, None, 3, Decimal(0), "c", None),
    ]
    got = {r.uuid: r for r in subs.subscriber_state(_ev(spark, rows)).collect()}
    assert got["u"].current_product_id == "pro"
    assert got["u"].expiration_time == TS(2025, 1, 31)
    assert got["u"].total_purchases == 2 and got["u"].total_revenue_usd == Decimal(14)
    assert got["v"].expiration_time is None and got["v"].first_purchase_time is None


def test_forecast_laws(spark, tables_dir):
    fc = plans.ltv_forecast(spark, tables_dir).collect()
    assert fc
    by = {}
    for r in fc:
        by.setdefault(r.cohort_date, []).append(r)
    for cohort, rows in by.items():
        rows.sort(key=lambda r: r.ds)
        hist = [r for r in rows if not r.is_forecast]
        fut = [r for r in rows if r.is_forecast]
        assert len(fut) == 6
        cap = 1.03 * hist[-1].y
        for r in rows:
            assert -1e-9 <= r.yhat <= cap + 1e-9
            if r.yhat_lower is not None:
                assert r.yhat_lower <= r.yhat + 1e-9 <= r.yhat_upper + 2e-9
        for a, b in zip(fut, fut[1:]):
            assert a.yhat <= b.yhat + 1e-12
        if len(hist) == 1:
            assert all(abs(r.yhat - hist[0].y) < 1e-9 for r in rows)


def test_forecast_one_point_flat_and_month_ends(spark):
    curve = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 1, 1), 4.0)],
                                  "cohort_date date, event_date date, cumulative_ltv double")
    rows = sorted(forecast.ltv_forecast(curve).collect(), key=lambda r: r.ds)
    assert [r.ds for r in rows if r.is_forecast][:2] == [dt.date(2025, 1, 31), dt.date(2025, 2, 28)]
    assert all(abs(r.yhat - 4.0) < 1e-9 for r in rows)
    assert all(r.yhat_lower is None for r in rows)


def test_reports_job_counts(spark, tables_dir, out_dir):
    got = {r.report: r.row_count for r in
           plans.subscription_reports_job(spark, tables_dir, target=out_dir).collect()}
    again = {r.report: r.row_count for r in
             plans.subscription_reports_job(spark, tables_dir, target=out_dir).collect()}
    assert got == again
    assert got["subscriber_state"] == plans.subscriber_state(spark, tables_dir, target=out_dir + "/s").count()


def test_reports_job_matches_sql(spark, tables_dir, out_dir):
    assert_matches_sql(plans.subscription_reports_job(spark, tables_dir, target=out_dir),
                       plans.SUBSCRIPTION_REPORTS_JOB_SQL, tables_dir, ["subscription_events"])


def test_renewal_rates_match_sql(spark, tables_dir):
    assert_matches_sql(plans.renewal_rates(spark, tables_dir), plans.RENEWAL_RATES_SQL, tables_dir,
                       ["subscription_events"])


def test_renewal_rates_small_case(spark):
    chains = spark.createDataFrame(
        [("u", "p", "a", 1), ("u", "p", "a", 2), ("u", "p", "a", 3), ("v", "p", "b", 1)],
        "uuid string, product_id string, original_transaction_id string, renewal_number int")
    got = {r.renewal_number: (r.reached, r.renewed) for r in subs.renewal_rates(chains).collect()}
    assert got == {1: (2, 1), 2: (1, 1), 3: (1, 0)}


def test_backtest_ignores_what_it_is_compared_with(spark):
    import datetime as dt

    from quarry.operators import forecast

    month = lambda k: dt.date(2024 + k // 12, k % 12 + 1, 1)
    rows = [(month(0), month(k), k, 10.0 * (1 - 0.6 ** (k + 1))) for k in range(12)]
    rows += [(month(3), month(3), 0, 5.0), (month(3), month(10), 7, 0.0), (month(9), month(9), 0, 4.0)]
    schema = "cohort_date date, event_date date, age int, cumulative_ltv double"
    changed = [(c, e, a, v * 3 if e >= month(8) else v) for c, e, a, v in rows]
    one, two = ({(r.cohort_date, r.event_date): r for r in forecast.ltv_forecast_backtest(
        spark.createDataFrame(x, schema), held_back=4).collect()} for x in (rows, changed))
    assert set(one) == {(month(0), month(k)) for k in range(8, 12)} | {(month(3), month(10))}
    assert {k: r.yhat for k, r in one.items()} == {k: r.yhat for k, r in two.items()}
    curve = [one[month(0), month(k)] for k in range(8, 12)]
    assert [r.months_ahead for r in curve] == [1, 2, 3, 4]
    assert all(a.yhat <= b.yhat <= 1.03 * rows[7][3] for a, b in zip(curve, curve[1:]))
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper and abs(r.pct_error) < 5 for r in curve)
    flat = one[month(3), month(10)]
    assert flat.yhat == pytest.approx(5.0) and flat.pct_error is None and flat.months_ahead == 7


def test_value_model(spark, tables_dir):
    from quarry.operators import subscriber_value

    events = read_table(spark, tables_dir, "subscription_events")
    rows = plans.subscriber_value_model(spark, tables_dir).collect()
    assert len(rows) == events.select("uuid").distinct().count() == len({r.uuid for r in rows})
    parts = [r.part for r in rows]
    assert parts.count("test") == int(0.1 * (len(parts) - parts.count("young")) + 0.5)
    assert all((r.revenue_180d is None) == (r.part == "young") and r.predicted_revenue is not None for r in rows)

    # Later events never change what a subscriber looks like at 30 days.
    start = events.groupBy("uuid").agg(F.min("event_timestamp").alias("start"))
    early = events.join(start, "uuid").where("event_timestamp < start + INTERVAL 30 DAYS").select(*events.columns)
    described = lambda df: {(r.uuid, tuple(r.features)) for r in subscriber_value.subscriber_features(df).collect()}
    assert described(events) == described(early)


def test_value_model_without_mature_subscribers(spark, tables_dir):
    from quarry.operators import subscriber_value

    few = read_table(spark, tables_dir, "subscription_events").limit(1)
    found = subscriber_value.subscriber_value_model(subscriber_value.assign_parts(subscriber_value.subscriber_features(few)))
    assert [(r.part, r.revenue_180d, r.predicted_revenue) for r in found.collect()] == [("young", None, None)]
