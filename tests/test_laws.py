"""Laws the results must satisfy, checked on the sf0.01 tables and on random inputs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import commerce, experiments, promo
from quarry.plans import commerce as commerce_plans
from quarry.plans import subscriptions as subs_plans
from quarry.sources.tables import read_table


def test_first_plus_repeat_and_distinct_buyers(spark, tables_dir):
    out = commerce_plans.first_repeat_orders(spark, tables_dir).collect()
    assert all(r.first_orders_count + r.repeat_orders_count == r.orders_count for r in out)
    buyers = (read_table(spark, tables_dir, "shop_orders")
              .where("status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')")
              .select("user_id").distinct().count())
    assert sum(r.first_orders_count for r in out) == buyers


def test_final_ltv_times_size_is_cohort_revenue(spark, tables_dir):
    rows = commerce_plans.cohort_ltv_dense(spark, tables_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.cohort_month, []).append(r)
    for cohort in by.values():
        cohort.sort(key=lambda r: r.purchase_month)
        total = sum(float(r.total_revenue) for r in cohort)
        assert cohort[-1].cumulative_ltv * cohort[-1].cohort_size == pytest.approx(total, rel=1e-9, abs=1e-6)
        assert [r.month_index for r in cohort] == list(range(1, len(cohort) + 1))


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    events = read_table(spark, tables_dir, "push_events")
    a = sorted(tuple(r) for r in experiments.exposure_counts(events).collect())
    b = sorted(tuple(r) for r in experiments.exposure_counts(events.repartition(13, "created_at")).collect())
    assert a == b
    items = read_table(spark, tables_dir, "order_items")
    c = sorted(tuple(r) for r in commerce.cohort_ltv_dense(items.repartition(7)).collect())
    d = sorted(tuple(r) for r in commerce.cohort_ltv_dense(items.coalesce(1)).collect())
    assert len(c) == len(d)
    for x, y in zip(c, d):
        assert x[:5] == y[:5] and x[5] == pytest.approx(y[5]) and x[6] == pytest.approx(y[6])


def test_renewal_numbers_count_up_within_each_chain(spark, tables_dir, out_dir):
    chains = subs_plans.renewal_chains(spark, tables_dir, target=out_dir + "/c")
    per_chain = chains.groupBy("uuid", "product_id", "original_transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("renewal_number").alias("lo"),
        F.max("renewal_number").alias("hi"), F.count_distinct("renewal_number").alias("d"))
    # A repeated trial row opens a chain of its own with the same first
    # transaction, so a group may hold several chains: numbers start at 1 and
    # never exceed the group's size.
    assert per_chain.where("lo != 1 OR hi > n OR d > n").count() == 0


counts = st.integers(min_value=0, max_value=60)


@settings(max_examples=15, deadline=None)
@given(xt=counts, extra_t=counts, xc=counts, extra_c=counts)
def test_swapping_arms(spark, xt, extra_t, xc, extra_c):
    nt, nc = xt + extra_t, xc + extra_c
    m = spark.createDataFrame([(1, xt, nt, xc, nc), (2, xc, nc, xt, nt)],
                              "promoid int, buyers_test long, customers_test long, "
                              "buyers_ctrl long, customers_ctrl long")
    z = {r.promoid: r for r in promo.conversion_ztest(m).collect()}
    if z[1].z_score_CR is None:
        assert z[2].z_score_CR is None
    else:
        assert z[1].z_score_CR == pytest.approx(-z[2].z_score_CR, abs=1e-12)
        assert z[1].p_value_CR == pytest.approx(z[2].p_value_CR, abs=1e-12)
    b = {r.promoid: r for r in promo.conversion_bayes(m).collect()}
    if nt > 0 and nc > 0:
        assert b[1].bayes_prob_CR + b[2].bayes_prob_CR == pytest.approx(1.0, abs=1e-6)
        assert b[1].bayes_uplift_CR == pytest.approx(-b[2].bayes_uplift_CR, abs=1e-12)
