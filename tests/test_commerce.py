import datetime as dt
from decimal import Decimal

from quarry.operators import commerce
from quarry.plans import commerce as plans
from tests.helpers import assert_matches_sql

TS = dt.datetime


def test_first_repeat_orders_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.first_repeat_orders(spark, tables_dir),
                       plans.FIRST_REPEAT_ORDERS_SQL, tables_dir, ["shop_orders"])


def test_cohort_ltv_dense_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.cohort_ltv_dense(spark, tables_dir),
                       plans.COHORT_LTV_DENSE_SQL, tables_dir, ["order_items"])


def test_time_to_first_purchase_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.time_to_first_purchase(spark, tables_dir),
                       plans.TIME_TO_FIRST_PURCHASE_SQL, tables_dir,
                       ["shop_users", "shop_orders"])


def test_first_repeat_ties_and_repeats(spark):
    rows = [
        (1, 10, "Complete", TS(2025, 1, 1, 9), 1),
        (2, 10, "Complete", TS(2025, 1, 1, 9), 1),   # same time as the first
        (2, 10, "Complete", TS(2025, 1, 1, 9), 1),   # exact repeat counts again
        (3, 10, "Cancelled", TS(2024, 12, 1), 1),    # invalid, ignored
        (4, 11, None, TS(2024, 12, 1), 1),           # null status ignored
        (5, 11, "Shipped", TS(2025, 1, 2), 1),
    ]
    df = spark.createDataFrame(rows, "order_id long, user_id long, status string, "
                                     "created_at timestamp, num_of_item int")
    got = {r.order_date: r for r in commerce.first_repeat_orders(df).collect()}
    d1 = got[dt.date(2025, 1, 1)]
    assert (d1.orders_count, d1.first_orders_count, d1.repeat_orders_count) == (3, 1, 2)
    d2 = got[dt.date(2025, 1, 2)]
    assert (d2.orders_count, d2.first_orders_count) == (1, 1)
    assert len(got) == 2


def test_cohort_ltv_dense_fills_gaps(spark):
    rows = [
        (1, 1, 1, 1, "Complete", TS(2025, 1, 5), None, Decimal("10")),
        (2, 2, 1, 1, "Complete", TS(2025, 3, 5), None, Decimal("20")),
        (3, 3, 2, 1, "Complete", TS(2025, 1, 7), None, None),
    ]
    df = spark.createDataFrame(rows, "id long, order_id long, user_id long, product_id long, "
                                     "status string, created_at timestamp, shipped_at timestamp, "
                                     "sale_price decimal(18,4)")
    out = commerce.cohort_ltv_dense(df).orderBy("purchase_month").collect()
    assert [r.month_index for r in out] == [1, 2, 3]
    assert [float(r.total_revenue) for r in out] == [10.0, 0.0, 20.0]
    assert out[-1].cumulative_ltv * out[-1].cohort_size == 30.0


def test_cohort_retention_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.cohort_retention(spark, tables_dir), plans.COHORT_RETENTION_SQL,
                       tables_dir, ["order_items"])


def test_cohort_retention_first_month_is_full(spark, tables_dir):
    rows = plans.cohort_retention(spark, tables_dir).where("month_index = 1").collect()
    assert rows and all(r.retention == 1.0 and r.active_users == r.cohort_size for r in rows)
