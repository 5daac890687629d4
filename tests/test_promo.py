import datetime as dt
from decimal import Decimal

import pytest

from quarry.operators import promo
from quarry.plans import promo as plans
from tests.helpers import assert_matches_sql

NAMES = ["dedupe_receipts", "shared_receipts", "promo_arm_metrics", "promo_exclusive_metrics",
         "promo_metrics", "promo_uplift", "conversion_ztest", "conversion_bayes",
         "promo_evidence_tiers", "promo_rank", "promo_significance_report", "overlap_impact",
         "overlap_impact_summary"]
WRITES = {"promo_metrics", "promo_significance_report", "overlap_impact"}


@pytest.mark.parametrize("name", NAMES)
def test_promo_matches_sql(spark, tables_dir, out_dir, name):
    job = getattr(plans, name)
    df = job(spark, tables_dir, target=f"{out_dir}/{name}") if name in WRITES else job(spark, tables_dir)
    assert_matches_sql(df, getattr(plans, name.upper() + "_SQL"), tables_dir, ["promo_checks"],
                       rel=1e-6, abs_tol=1e-6)


SCHEMA = ("promoid int, cg int, memberid long, created timestamp, chequeid long, "
          "sumcheq decimal(18,4), sumreg decimal(18,4), flag_lagercheque int")
T0 = dt.datetime(2025, 1, 1)


def test_worked_case(spark):
    rows = [
        (1, 1, 100, T0, 10, Decimal(10), Decimal(10), 0),   # A, receipt x (shared)
        (1, 1, 101, T0, 11, Decimal(30), Decimal(30), 1),   # B, receipt y
        (1, 1, 101, T0, 11, Decimal(30), Decimal(30), 0),   # repeat differing in the flag
        (1, 1, 102, T0, None, None, None, None),           # C bought nothing
        (2, 1, 100, T0, 10, Decimal(10), Decimal(10), 0),   # another promo lists x
    ]
    clean = promo.dedupe_receipts(spark.createDataFrame(rows, SCHEMA))
    m = {r.promoid: r for r in promo.promo_metrics(clean).collect()}[1]
    assert m.CR_test == pytest.approx(2 / 3) and m.AOV_test == pytest.approx(20)
    assert m.CR_test_no_dup == pytest.approx(1 / 2) and m.AOV_test_no_dup == pytest.approx(30)
    assert m.dup_check_share == pytest.approx(0.5)
    lost = {r.promoid: r for r in promo.promo_metrics(clean).collect()}[2]
    assert lost.customers_test_no_dup is None and lost.CR_test_no_dup == 0.0
    assert lost.dup_check_share is None


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "promoid int, buyers_test long, customers_test long, "
                                       "buyers_ctrl long, customers_ctrl long")


def test_ztest_and_bayes_examples(spark):
    m = _metrics(spark, [(1, 30, 100, 20, 100), (2, 20, 100, 30, 100), (3, 0, 10, 0, 10),
                         (4, 0, 0, 1, 2), (5, 1, 2, 0, 0)])
    z = {r.promoid: r for r in promo.conversion_ztest(m).collect()}
    assert z[1].z_score_CR == pytest.approx(1.632993, abs=1e-6)
    assert z[1].p_value_CR == pytest.approx(0.102470, abs=1e-6)
    assert z[2].z_score_CR == pytest.approx(-1.632993, abs=1e-6)
    assert z[3].z_score_CR is None and z[5].p_value_CR is None
    b = {r.promoid: r for r in promo.conversion_bayes(m).collect()}
    assert b[1].bayes_prob_CR == pytest.approx(0.947603, abs=1e-6)
    assert b[1].bayes_uplift_CR == pytest.approx(0.098039, abs=1e-6)
    assert b[2].bayes_prob_CR == pytest.approx(1 - 0.947603, abs=1e-6)
    assert b[3].bayes_prob_CR == pytest.approx(0.5, abs=1e-9) and b[3].bayes_uplift_CR == 0
    assert b[4].bayes_prob_CR == pytest.approx(0.5, abs=1e-9)
    assert b[5].bayes_prob_CR is None and b[5].bayes_uplift_CR is None


def test_bayes_large_arms_match_direct_sum(spark):
    import math

    def lbeta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    at, bt, ac, bc = 5001, 45001, 4801, 45201
    want = sum(math.exp(lbeta(ac + i, bc + bt) - math.log(bt + i) - lbeta(1 + i, bt) - lbeta(ac, bc))
               for i in range(at))
    m = _metrics(spark, [(1, at - 1, at + bt - 2, ac - 1, ac + bc - 2)])
    got = promo.conversion_bayes(m).collect()[0].bayes_prob_CR
    assert got == pytest.approx(want, abs=1e-6)


def test_tiers_boundaries(spark):
    bayes = spark.createDataFrame([(1, 0.95, 0.1), (2, 0.9, 0.1), (3, 0.951, 0.2),
                                   (4, 0.93, 0.0), (5, None, None)],
                                  "promoid int, bayes_prob_CR double, bayes_uplift_CR double")
    z = spark.createDataFrame([(1, 0.04), (2, None)], "promoid int, p_value_CR double")
    got = {r.promoid: r for r in promo.promo_evidence_tiers(bayes, z).collect()}
    assert [got[i].tier for i in range(1, 6)] == [None, None, "significant", "promising", None]
    assert got[1].ztest_significant is True and got[2].ztest_significant is None
    ranks = {r.promoid: r.CR_Rank for r in promo.promo_rank(bayes).collect()}
    assert ranks == {1: 2, 2: 2, 3: 1, 4: 3, 5: None}


def test_arm_balance_example(spark):
    rows = [(1, 1, i) for i in range(90)] + [(1, 2, i) for i in range(10)] + [(1, 1, 0), (2, 3, 5)]
    got = {r.promoid: tuple(r)[1:] for r in promo.promo_arm_balance(
        spark.createDataFrame(rows, "promoid int, cg int, memberid long")).collect()}
    assert got[1] == (90, 10, 0.9, pytest.approx(6.25), pytest.approx(0.012419, abs=1e-6))
    assert got[2] == (0, 0, None, None, None)
    with pytest.raises(ValueError):
        promo.promo_arm_balance(spark.createDataFrame(rows, "promoid int, cg int, memberid long"), 1.0)


def test_revenue_credits_a_shared_receipt_once(spark):
    later = T0 + dt.timedelta(days=1)
    row = lambda promoid, cg, member, receipt, amount, when=T0: (
        promoid, cg, member, when, receipt, amount and Decimal(amount), amount and Decimal(amount), 0)
    rows = [row(1, 1, 1, 10, 5), row(2, 1, 1, 10, 5, later),   # credited to 2, the later one
            row(1, 1, 2, 11, 8), row(1, 1, 2, 12, 4), row(1, 1, 3, None, None), row(1, 1, 4, 13, 6), row(2, 1, 4, 13, 6),
            row(1, 2, 5, 14, 2), row(1, 2, 6, 15, 4), row(3, 1, 7, 16, 9)]
    clean = promo.dedupe_receipts(spark.createDataFrame(rows, SCHEMA))
    got = {r.promoid: r for r in promo.promo_revenue_test(clean).collect()}
    one = got[1]   # test members bring 0, 12, 0 and 0, control members 2 and 4
    assert (one.customers_test, one.customers_ctrl, one.mean_test, one.mean_ctrl, one.delta) == (4, 2, 3.0, 3.0, 0.0)
    error = (36 / 4 + 2 / 2) ** 0.5
    assert one.delta_upper == pytest.approx(1.96 * error) and one.p_value == pytest.approx(1.0, abs=1e-6)
    assert (got[2].mean_test, got[2].mean_ctrl, got[2].delta) == (5.5, None, None)
    assert (got[3].customers_test, got[3].mean_test, got[3].p_value) == (1, 9.0, None)


def test_overlap_by_hand(spark):
    metrics = spark.createDataFrame(
        [(1, 0.5, 0.3, 0.4, 0.3, 20.0, 10.0, 15.0, 10.0, 8, 4), (2, 0.1, 0.2, 0.1, 0.1, 5.0, 5.0, 5.0, 6.0, 2, 1)],
        "promoid int, CR_test double, CR_ctrl double, CR_test_no_dup double, CR_ctrl_no_dup double, AOV_test double, "
        "AOV_ctrl double, AOV_test_no_dup double, AOV_ctrl_no_dup double, buyers_test long, buyers_test_no_dup long")
    impact = promo.overlap_impact(metrics)
    got = {r.promoid: tuple(r)[1:] for r in impact.collect()}
    assert got[1] == pytest.approx((0.1, 5.0, 60.0)) and got[2] == pytest.approx((-0.1, 1.0, 1.0))
    assert tuple(promo.overlap_impact_summary(impact).first()) == pytest.approx((0.1, 3.0, 30.5))


def test_rerun_replaces_the_stored_table(spark, tables_dir):
    from quarry.session import report_path

    for _ in range(2):
        rows = plans.promo_metrics(spark, tables_dir).count()
    assert spark.read.parquet(report_path(spark, tables_dir, "promo_metrics")).count() == rows
