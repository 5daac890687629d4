"""Promotion test analysis over receipt exports.

``cg = 1`` is the test arm and ``cg = 2`` control.  A member who bought
nothing has one row with a NULL receipt (``chequeid``).  Members can join
several promotions, so one receipt can be listed under several promotions
("shared receipts"); the exclusive metrics remove those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import normal_two_sided_p, safe_ratio
from quarry.operators.relational import dense_rank_desc
from quarry.operators.stats import beta_prob_sums, clip_probability, difference_of_means, two_proportion_ztest

ARMS = {1: "test", 2: "ctrl"}
RECEIPT_KEY = ["promoid", "cg", "memberid", "created", "chequeid", "sumcheq", "sumreg"]
COUNTS = ("customers", "buyers", "checks")
SUMS = ("gross", "revenue")


def dedupe_receipts(promo: DataFrame) -> DataFrame:
    """Collapse rows equal on the seven receipt columns, keeping the largest flag."""
    return (promo.groupBy(*RECEIPT_KEY)
            .agg(F.max("flag_lagercheque").alias("flag_lagercheque")))


def shared_receipts(clean: DataFrame) -> DataFrame:
    """Non-null receipts listed under more than one promotion."""
    pairs = clean.where(F.col("chequeid").isNotNull()).select("chequeid", "promoid").distinct()
    return (pairs.groupBy("chequeid").agg(F.count(F.lit(1)).cast("bigint").alias("promo_count"))
            .where(F.col("promo_count") > 1))


def flag_shared(clean: DataFrame) -> DataFrame:
    """Add ``shared``: the row's receipt is listed under more than one promotion.

    Rows without a receipt (members who bought nothing, often the bulk of
    the table) never take part in the receipt join, so their NULL key cannot
    pile up in one join partition.
    """
    shared = shared_receipts(clean).select("chequeid", F.lit(True).alias("shared"))
    with_receipt = (clean.where(F.col("chequeid").isNotNull())
                    .join(shared, "chequeid", "left")
                    .withColumn("shared", F.coalesce("shared", F.lit(False))))
    without = clean.where(F.col("chequeid").isNull()).withColumn("shared", F.lit(False))
    return with_receipt.unionByName(without)


def _both_metric_sets(clean: DataFrame) -> DataFrame:
    """Per promotion, the arm metrics with and without shared receipts, in one pass.

    Distinct counts are two-level aggregates instead of several
    ``count(DISTINCT ...)`` in one grouping (which would copy every row once
    per distinct expression): members are reduced to one row per
    (promo, arm, member) and receipts to one row per (promo, arm, receipt),
    each carrying what both metric sets need.  Sums run over rows, so a
    receipt listed with two amounts adds both while counting as one check.
    """
    rows = flag_shared(clean).select("promoid", "cg", "memberid", "chequeid", "sumcheq", "sumreg",
                                     "shared")
    bought = F.col("chequeid").isNotNull()
    keep = ~F.col("shared")
    members = (rows.groupBy("promoid", "cg", "memberid")
               .agg(F.max(bought).alias("_b"), F.max(keep).alias("_k"), F.max(bought & keep).alias("_bk"),
                    F.sum("sumcheq").alias("_g"), F.sum("sumreg").alias("_r"),
                    F.sum(F.when(keep, F.col("sumcheq"))).alias("_gk"),
                    F.sum(F.when(keep, F.col("sumreg"))).alias("_rk"))
               .groupBy("promoid", "cg")
               .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_b").alias("buyers"),
                    F.count_if("_k").alias("customers_x"), F.count_if("_bk").alias("buyers_x"),
                    F.sum("_g").alias("gross"), F.sum("_r").alias("revenue"),
                    F.sum("_gk").alias("gross_x"), F.sum("_rk").alias("revenue_x")))
    checks = (rows.where(bought).select("promoid", "cg", "chequeid", "shared").distinct()
              .groupBy("promoid", "cg")
              .agg(F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("shared")).alias("checks_x")))
    per_arm = members.join(checks, ["promoid", "cg"], "left")
    aggs = [F.max("customers_x").alias("_any_x")]
    for cg, arm in ARMS.items():
        sel = F.col("cg") == cg
        for m in COUNTS:
            for sfx in ("", "_x"):
                aggs.append(F.coalesce(F.max(F.when(sel, F.col(m + sfx))), F.lit(0)).cast("bigint")
                            .alias(f"{m}_{arm}{sfx}"))
        for m in SUMS:
            for sfx in ("", "_x"):
                aggs.append(F.coalesce(F.max(F.when(sel, F.col(m + sfx))), F.lit(0))
                            .cast("decimal(28,4)").alias(f"{m}_{arm}{sfx}"))
    return per_arm.groupBy("promoid").agg(*aggs)


def _metric_columns(src: str, suffix: str) -> list:
    """The 14 metric columns from the ``src``-suffixed sums, renamed with ``suffix``."""
    cols = []
    for m in COUNTS + SUMS:
        for arm in ("test", "ctrl"):
            cols.append(F.col(f"{m}_{arm}{src}").alias(f"{m}_{arm}{suffix}"))
    for arm in ("test", "ctrl"):
        cols.append(safe_ratio(f"buyers_{arm}{src}", f"customers_{arm}{src}", 0.0).alias(f"CR_{arm}{suffix}"))
    for arm in ("test", "ctrl"):
        cols.append(safe_ratio(f"revenue_{arm}{src}", f"checks_{arm}{src}", 0.0).alias(f"AOV_{arm}{suffix}"))
    return cols


def promo_arm_metrics(clean: DataFrame) -> DataFrame:
    """The 14 per-arm metrics of every promotion in ``clean``."""
    return _both_metric_sets(clean).select("promoid", *_metric_columns("", ""))


def promo_exclusive_metrics(clean: DataFrame) -> DataFrame:
    """The same metrics, suffixed ``_no_dup``, without rows of shared receipts.

    Whole rows go, so a member whose only receipts were shared also leaves the
    customer count; promotions that lose every row are absent.
    """
    wide = _both_metric_sets(clean).where(F.col("_any_x") > 0)
    return wide.select("promoid", *_metric_columns("_x", "_no_dup"))


def promo_metrics(clean: DataFrame) -> DataFrame:
    """Per-promotion test table: both metric sets and the share of shared checks.

    For a promotion that lost every row to shared receipts, the ``_no_dup``
    counts and sums are NULL while its rates are 0.
    """
    wide = _both_metric_sets(clean)
    lost = ~(F.col("_any_x") > 0)
    out = wide.select("promoid", *_metric_columns("", ""), *_metric_columns("_x", "_no_dup"),
                      lost.alias("_lost"))
    for m in COUNTS + SUMS:
        for arm in ("test", "ctrl"):
            name = f"{m}_{arm}_no_dup"
            out = out.withColumn(name, F.when(~F.col("_lost"), F.col(name)))
    all_checks = F.col("checks_test") + F.col("checks_ctrl")
    kept_checks = F.col("checks_test_no_dup") + F.col("checks_ctrl_no_dup")
    return out.drop("_lost").withColumn("dup_check_share", safe_ratio(all_checks - kept_checks, all_checks))


def promo_uplift(metrics: DataFrame) -> DataFrame:
    """Test-minus-control CR and AOV, and AOV difference times test buyers."""
    d_aov = F.col("AOV_test") - F.col("AOV_ctrl")
    return metrics.select("promoid", (F.col("CR_test") - F.col("CR_ctrl")).alias("delta_CR"),
                          d_aov.alias("delta_AOV"),
                          (d_aov * F.col("buyers_test").cast("double")).alias("delta_revenue"))


def conversion_ztest(metrics: DataFrame) -> DataFrame:
    z, p = two_proportion_ztest("buyers_test", "customers_test", "buyers_ctrl", "customers_ctrl")
    return metrics.select("promoid", z.alias("z_score_CR"), p.alias("p_value_CR"))


def conversion_bayes(metrics: DataFrame) -> DataFrame:
    """Exact P(test rate > control rate) under uniform priors, and expected uplift.

    NULL when control has no customers; an empty test arm has the uniform
    posterior.
    """
    ok = F.col("customers_ctrl") > 0
    params = metrics.select(
        "promoid",
        F.when(ok, F.col("buyers_test") + 1).alias("a_t"),
        F.when(ok, F.col("customers_test") - F.col("buyers_test") + 1).alias("b_t"),
        F.when(ok, F.col("buyers_ctrl") + 1).alias("a_c"),
        F.when(ok, F.col("customers_ctrl") - F.col("buyers_ctrl") + 1).alias("b_c"))

    def mean(a, b):
        return F.col(a).cast("double") / (F.col(a) + F.col(b)).cast("double")

    sums = beta_prob_sums(params, "promoid", "a_t", "b_t", "a_c", "b_c", out="bayes_prob_CR")
    return params.join(sums, "promoid", "left").select(
        "promoid", clip_probability("bayes_prob_CR").alias("bayes_prob_CR"),
        (mean("a_t", "b_t") - mean("a_c", "b_c")).alias("bayes_uplift_CR"))


def promo_evidence_tiers(bayes: DataFrame, ztest: DataFrame) -> DataFrame:
    """'significant' above 0.95, 'promising' strictly between 0.90 and 0.95."""
    p = F.col("bayes_prob_CR")
    tier = F.when(p > 0.95, "significant").when((p > 0.90) & (p < 0.95), "promising")
    return (bayes.join(ztest, "promoid", "left")
            .select("promoid", "bayes_prob_CR", "p_value_CR", tier.alias("tier"),
                    (F.col("p_value_CR") < 0.05).alias("ztest_significant")))


def promo_rank(bayes: DataFrame) -> DataFrame:
    """Dense rank by expected uplift, descending; unscored promotions unranked.

    One row per promotion, so the global rank window is small.
    """
    ranked = dense_rank_desc(bayes, "bayes_uplift_CR", "CR_Rank",
                             eligible=F.col("bayes_prob_CR").isNotNull())
    return ranked.select("promoid", "bayes_uplift_CR", "CR_Rank")


def promo_significance_report(metrics: DataFrame) -> DataFrame:
    """Metrics, uplift, z-test, Bayesian comparison, tier and rank per promotion.

    The Bayesian sums are computed once and joined to the metrics; uplift,
    z-test and tier are column expressions on that one row per promotion, and
    the rank is a window over those rows.
    """
    bayes = conversion_bayes(metrics)
    z, p = two_proportion_ztest("buyers_test", "customers_test", "buyers_ctrl", "customers_ctrl")
    d_aov = F.col("AOV_test") - F.col("AOV_ctrl")
    prob = F.col("bayes_prob_CR")
    tier = F.when(prob > 0.95, "significant").when((prob > 0.90) & (prob < 0.95), "promising")
    out = metrics.join(bayes, "promoid", "left").select(
        "promoid", "customers_test", "buyers_test", "customers_ctrl", "buyers_ctrl",
        "CR_test", "CR_ctrl", "AOV_test", "AOV_ctrl",
        (F.col("CR_test") - F.col("CR_ctrl")).alias("delta_CR"), d_aov.alias("delta_AOV"),
        (d_aov * F.col("buyers_test").cast("double")).alias("delta_revenue"),
        z.alias("z_score_CR"), p.alias("p_value_CR"), "bayes_prob_CR", "bayes_uplift_CR",
        tier.alias("tier"))
    return dense_rank_desc(out, "bayes_uplift_CR", "CR_Rank", eligible=prob.isNotNull())


def overlap_impact(metrics: DataFrame) -> DataFrame:
    """How much shared receipts distort the test-minus-control differences."""
    def d(a, b):
        return F.col(a) - F.col(b)

    rev = (d("AOV_test", "AOV_ctrl") * F.col("buyers_test").cast("double")
           - d("AOV_test_no_dup", "AOV_ctrl_no_dup") * F.col("buyers_test_no_dup").cast("double"))
    return metrics.select(
        "promoid",
        (d("CR_test", "CR_ctrl") - d("CR_test_no_dup", "CR_ctrl_no_dup")).alias("cr_effect"),
        (d("AOV_test", "AOV_ctrl") - d("AOV_test_no_dup", "AOV_ctrl_no_dup")).alias("aov_effect"),
        rev.alias("revenue_effect"))


def overlap_impact_summary(impact: DataFrame) -> DataFrame:
    return impact.agg(F.avg(F.abs("cr_effect")).alias("mean_abs_cr_effect"),
                      F.avg(F.abs("aov_effect")).alias("mean_abs_aov_effect"),
                      F.avg(F.abs("revenue_effect")).alias("mean_abs_revenue_effect"))


def promo_revenue_test(clean: DataFrame) -> DataFrame:
    """Per promotion, the difference in mean revenue per member between the arms, with interval and p-value.

    A receipt listed under several promotions is credited to the one with its
    latest row, or the highest number at equal times.  Each arm's mean and
    variance are running moments over one row per member.
    """
    credited = clean.where(F.col("chequeid").isNotNull()).groupBy("chequeid").agg(
        F.max(F.struct("created", "promoid"))["promoid"].alias("credited"))
    columns = ["promoid", "cg", "memberid"]
    bought = clean.join(credited, "chequeid").where("credited = promoid").select(*columns, "sumreg")
    everyone = clean.select(*columns, F.lit(None).cast("decimal(18,4)").alias("sumreg"))
    members = bought.unionByName(everyone).groupBy(*columns).agg(
        F.coalesce(F.sum("sumreg"), F.lit(0)).cast("double").alias("revenue"))
    arms = members.groupBy("promoid").agg(*[moment.alias(f"{name}_{arm}") for cg, arm in ARMS.items() for name, moment in (
        ("customers", F.count_if(F.col("cg") == cg)), ("mean", F.avg(F.when(F.col("cg") == cg, F.col("revenue")))),
        ("variance", F.var_samp(F.when(F.col("cg") == cg, F.col("revenue")))))])
    delta, lower, upper, p_value = difference_of_means(
        *[(f"customers_{arm}", f"mean_{arm}", f"variance_{arm}") for arm in ("test", "ctrl")])
    return arms.select("promoid", "customers_test", "customers_ctrl", "mean_test", "mean_ctrl", delta.alias("delta"),
                       lower.alias("delta_lower"), upper.alias("delta_upper"), p_value.alias("p_value"))


def promo_arm_balance(promo: DataFrame, test_share: float = 0.8) -> DataFrame:
    """Customers per arm with a chi-square test of the intended share of test customers.

    With one degree of freedom, chi-square is the square of a standard normal value.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    counts = promo.select("promoid", "cg", "memberid").distinct().groupBy("promoid").agg(
        *[F.count_if(F.col("cg") == cg).alias(f"customers_{arm}") for cg, arm in ARMS.items()])
    n = F.col("customers_test") + F.col("customers_ctrl")
    off = [F.try_divide(F.pow(F.col(f"customers_{arm}") - n * share, F.lit(2)), n * share)
           for arm, share in (("test", test_share), ("ctrl", 1 - test_share))]
    chi = off[0] + off[1]
    return counts.select("promoid", "customers_test", "customers_ctrl", safe_ratio("customers_test", n).alias("test_share"),
                         chi.alias("chi_square"), normal_two_sided_p(F.sqrt(chi)).alias("p_value"))
