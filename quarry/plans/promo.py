"""Promotion test jobs over the ``promo_checks`` export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import promo
from quarry.session import report_path
from quarry.sources.files import export_report
from quarry.sources.tables import read_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo.dedupe_receipts(read_table(spark, tables_dir, "promo_checks"))


def dedupe_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse rows equal on the seven receipt columns, keeping the largest flag."""
    return _clean(spark, tables_dir)


def shared_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null receipts listed under more than one promotion."""
    return promo.shared_receipts(_clean(spark, tables_dir))


def promo_arm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promotion and arm: customers, buyers, checks, gross, revenue, CR and AOV."""
    return promo.promo_arm_metrics(_clean(spark, tables_dir))


def promo_exclusive_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics, suffixed ``_no_dup``, without rows of shared receipts."""
    return promo.promo_exclusive_metrics(_clean(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo.promo_metrics(_clean(spark, tables_dir))


def promo_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compute the per-promotion table and replace the stored copy with it.

    The deduplicated receipts feed several aggregates (shared receipts,
    members, receipts), so they are kept (memory, spilling to disk) while the
    table is written; the export is read once.
    """
    clean = _clean(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return export_report(spark, promo.promo_metrics(clean), target or report_path(spark, tables_dir, "promo_metrics"))
    finally:
        clean.unpersist()


def promo_revenue_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether test customers bring in more revenue, each receipt credited to one promotion."""
    return promo.promo_revenue_test(_clean(spark, tables_dir))


def promo_arm_balance(spark: SparkSession, tables_dir: str, test_share: float = 0.8) -> DataFrame:
    """Customers per arm with a chi-square test of the intended split."""
    return promo.promo_arm_balance(read_table(spark, tables_dir, "promo_checks"), test_share)


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-minus-control CR and AOV, and AOV difference times test buyers."""
    return promo.promo_uplift(_metrics(spark, tables_dir))


def conversion_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-sided z-test of test against control conversion per promotion."""
    return promo.conversion_ztest(_metrics(spark, tables_dir))


def conversion_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact P(test rate > control rate) under uniform priors, and expected uplift."""
    return promo.conversion_bayes(_metrics(spark, tables_dir))


def promo_evidence_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'significant' above 0.95, 'promising' strictly between 0.90 and 0.95."""
    m = _metrics(spark, tables_dir)
    return promo.promo_evidence_tiers(promo.conversion_bayes(m), promo.conversion_ztest(m))


def promo_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank by expected uplift, descending; unscored promotions unranked."""
    return promo.promo_rank(promo.conversion_bayes(_metrics(spark, tables_dir)))


def promo_significance_report(spark: SparkSession, tables_dir: str,
                              target: str | None = None) -> DataFrame:
    """Write the combined significance table as a report and return it.

    The per-promotion metrics are written first and the statistics read that
    small table, so the receipt export is scanned once.
    """
    metrics = promo_metrics(spark, tables_dir, None if target is None else f"{target}/promo_metrics")
    report = promo.promo_significance_report(metrics)
    return export_report(spark, report, f"{target}/significance" if target
                         else report_path(spark, tables_dir, "promo_significance"))


def overlap_impact(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """How much shared receipts distort the test-minus-control differences."""
    return export_report(spark, promo.overlap_impact(_metrics(spark, tables_dir)),
                         target or report_path(spark, tables_dir, "overlap_impact"))


def overlap_impact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute distortion from shared receipts over promotions, per effect."""
    return promo.overlap_impact_summary(promo.overlap_impact(_metrics(spark, tables_dir)))


DEDUPE_RECEIPTS_SQL = """
SELECT promoid, cg, memberid, created, chequeid, sumcheq, sumreg, MAX(flag_lagercheque) AS flag_lagercheque
FROM promo_checks GROUP BY ALL
"""

SHARED_RECEIPTS_SQL = """
SELECT chequeid, CAST(COUNT(DISTINCT promoid) AS BIGINT) AS promo_count FROM promo_checks
WHERE chequeid IS NOT NULL GROUP BY chequeid HAVING COUNT(DISTINCT promoid) > 1
"""


def _arm_metrics_sql(source: str, suffix: str) -> str:
    """One row per promotion and arm first, then both arms side by side."""
    counts = ", ".join(f"COALESCE({arm}.{name}, 0) AS {name}_{arm}{suffix}" for name in promo.COUNTS for arm in ("test", "ctrl"))
    sums = ", ".join(f"CAST(COALESCE({arm}.{name}, 0) AS DECIMAL(28,4)) AS {name}_{arm}{suffix}"
                     for name in promo.SUMS for arm in ("test", "ctrl"))
    rates = ", ".join(f"COALESCE({arm}.{rate}, 0.0) AS {rate}_{arm}{suffix}" for rate in ("CR", "AOV") for arm in ("test", "ctrl"))
    return f"""
WITH receipts AS ({source}), arms AS (
  SELECT promoid, cg, COUNT(DISTINCT memberid) AS customers, COUNT(DISTINCT chequeid) AS checks,
         COUNT(DISTINCT memberid) FILTER (chequeid IS NOT NULL) AS buyers,
         SUM(sumcheq) AS gross, SUM(sumreg) AS revenue,
         buyers / customers::DOUBLE AS CR, revenue::DOUBLE / NULLIF(checks, 0) AS AOV
  FROM receipts GROUP BY promoid, cg)
SELECT promoid, {counts}, {sums}, {rates}
FROM (SELECT DISTINCT promoid FROM receipts)
LEFT JOIN (FROM arms WHERE cg = 1) AS test USING (promoid)
LEFT JOIN (FROM arms WHERE cg = 2) AS ctrl USING (promoid)
"""


PROMO_ARM_METRICS_SQL = _arm_metrics_sql(DEDUPE_RECEIPTS_SQL, "")

PROMO_EXCLUSIVE_METRICS_SQL = _arm_metrics_sql(
    f"SELECT * FROM ({DEDUPE_RECEIPTS_SQL}) d WHERE chequeid IS NULL OR chequeid NOT IN "
    f"(SELECT chequeid FROM ({SHARED_RECEIPTS_SQL}))", "_no_dup")

PROMO_METRICS_SQL = f"""
SELECT b.*,
  e.customers_test_no_dup, e.customers_ctrl_no_dup, e.buyers_test_no_dup, e.buyers_ctrl_no_dup,
  e.checks_test_no_dup, e.checks_ctrl_no_dup, e.gross_test_no_dup, e.gross_ctrl_no_dup,
  e.revenue_test_no_dup, e.revenue_ctrl_no_dup,
  COALESCE(e.CR_test_no_dup, 0.0) AS CR_test_no_dup, COALESCE(e.CR_ctrl_no_dup, 0.0) AS CR_ctrl_no_dup,
  COALESCE(e.AOV_test_no_dup, 0.0) AS AOV_test_no_dup, COALESCE(e.AOV_ctrl_no_dup, 0.0) AS AOV_ctrl_no_dup,
  ((b.checks_test + b.checks_ctrl) - (e.checks_test_no_dup + e.checks_ctrl_no_dup))
    / NULLIF(b.checks_test + b.checks_ctrl, 0)::DOUBLE AS dup_check_share
FROM ({PROMO_ARM_METRICS_SQL}) b LEFT JOIN ({PROMO_EXCLUSIVE_METRICS_SQL}) e USING (promoid)
"""

PROMO_UPLIFT_SQL = f"""
SELECT promoid, CR_test - CR_ctrl AS delta_CR, AOV_test - AOV_ctrl AS delta_AOV,
       (AOV_test - AOV_ctrl) * buyers_test AS delta_revenue
FROM ({PROMO_METRICS_SQL})
"""

OVERLAP_IMPACT_SQL = f"""
SELECT promoid,
  (CR_test - CR_ctrl) - (CR_test_no_dup - CR_ctrl_no_dup) AS cr_effect,
  (AOV_test - AOV_ctrl) - (AOV_test_no_dup - AOV_ctrl_no_dup) AS aov_effect,
  (AOV_test - AOV_ctrl) * buyers_test - (AOV_test_no_dup - AOV_ctrl_no_dup) * buyers_test_no_dup
    AS revenue_effect
FROM ({PROMO_METRICS_SQL})
"""

OVERLAP_IMPACT_SUMMARY_SQL = f"""
SELECT AVG(ABS(cr_effect)) AS mean_abs_cr_effect, AVG(ABS(aov_effect)) AS mean_abs_aov_effect,
       AVG(ABS(revenue_effect)) AS mean_abs_revenue_effect
FROM ({OVERLAP_IMPACT_SQL})
"""

CONVERSION_ZTEST_SQL = f"""
WITH m AS (SELECT promoid, buyers_test::DOUBLE AS xt, customers_test::DOUBLE AS nt,
                  buyers_ctrl::DOUBLE AS xc, customers_ctrl::DOUBLE AS nc FROM ({PROMO_METRICS_SQL})),
p AS (SELECT *, (xt + xc) / NULLIF(nt + nc, 0) AS pool FROM m),
z AS (SELECT promoid, CASE WHEN nt > 0 AND nc > 0 AND pool > 0 AND pool < 1 THEN
        (xt / nt - xc / nc) / sqrt(pool * (1 - pool) * (1 / nt + 1 / nc)) END AS z FROM p)
SELECT promoid, z AS z_score_CR,
       CASE WHEN z IS NOT NULL THEN
         -- erfc(|z|/sqrt 2) by Abramowitz-Stegun 7.1.26
         (0.254829592 * t - 0.284496736 * t * t + 1.421413741 * t * t * t
          - 1.453152027 * t * t * t * t + 1.061405429 * t * t * t * t * t)
         * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2))) END AS p_value_CR
FROM (SELECT *, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2)) AS t FROM z)
"""

CONVERSION_BAYES_SQL = f"""
WITH m AS (
  SELECT promoid,
         CASE WHEN customers_ctrl > 0 THEN buyers_test + 1 END AS a_t,
         CASE WHEN customers_ctrl > 0 THEN customers_test - buyers_test + 1 END AS b_t,
         CASE WHEN customers_ctrl > 0 THEN buyers_ctrl + 1 END AS a_c,
         CASE WHEN customers_ctrl > 0 THEN customers_ctrl - buyers_ctrl + 1 END AS b_c
  FROM ({PROMO_METRICS_SQL})),
terms AS (
  SELECT promoid, exp(lgamma(a_c + i) + lgamma(b_c + b_t) - lgamma(a_c + i + b_c + b_t)
                      - ln(b_t + i)
                      - (lgamma(1 + i) + lgamma(b_t) - lgamma(1 + i + b_t))
                      - (lgamma(a_c) + lgamma(b_c) - lgamma(a_c + b_c))) AS term
  FROM m, generate_series(0, m.a_t - 1) g(i) WHERE m.a_t IS NOT NULL),
s AS (SELECT promoid, SUM(term) AS p FROM terms GROUP BY promoid)
SELECT m.promoid, LEAST(GREATEST(s.p, 0.0), 1.0) AS bayes_prob_CR,
       a_t::DOUBLE / (a_t + b_t) - a_c::DOUBLE / (a_c + b_c) AS bayes_uplift_CR
FROM m LEFT JOIN s USING (promoid)
"""

PROMO_EVIDENCE_TIERS_SQL = f"""
SELECT b.promoid, b.bayes_prob_CR, z.p_value_CR,
       CASE WHEN b.bayes_prob_CR > 0.95 THEN 'significant'
            WHEN b.bayes_prob_CR > 0.90 AND b.bayes_prob_CR < 0.95 THEN 'promising' END AS tier,
       z.p_value_CR < 0.05 AS ztest_significant
FROM ({CONVERSION_BAYES_SQL}) b JOIN ({CONVERSION_ZTEST_SQL}) z USING (promoid)
"""

PROMO_RANK_SQL = f"""
SELECT promoid, bayes_uplift_CR,
       CASE WHEN bayes_prob_CR IS NOT NULL THEN CAST(DENSE_RANK() OVER (
         PARTITION BY bayes_prob_CR IS NOT NULL ORDER BY bayes_uplift_CR DESC) AS INTEGER) END AS CR_Rank
FROM ({CONVERSION_BAYES_SQL})
"""

PROMO_SIGNIFICANCE_REPORT_SQL = f"""
SELECT m.promoid, m.customers_test, m.buyers_test, m.customers_ctrl, m.buyers_ctrl,
       m.CR_test, m.CR_ctrl, m.AOV_test, m.AOV_ctrl, u.delta_CR, u.delta_AOV, u.delta_revenue,
       z.z_score_CR, z.p_value_CR, b.bayes_prob_CR, b.bayes_uplift_CR, t.tier, r.CR_Rank
FROM ({PROMO_METRICS_SQL}) m
JOIN ({PROMO_UPLIFT_SQL}) u USING (promoid)
JOIN ({CONVERSION_ZTEST_SQL}) z USING (promoid)
JOIN ({CONVERSION_BAYES_SQL}) b USING (promoid)
JOIN ({PROMO_EVIDENCE_TIERS_SQL}) t USING (promoid)
JOIN ({PROMO_RANK_SQL}) r USING (promoid)
"""
