"""Subscription jobs: refunds, renewal chains, subscriber state, net cohort
LTV, its age curve and forecast, and the written report runs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import forecast, renewal_risk as renewals, subscriber_value, subscriptions as subs
from quarry.sources.files import export_report, write_report
from quarry.session import report_path, scratch_path
from quarry.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Read under the declared schema (see quarry.sources.tables.SCHEMAS).
    return read_table(spark, tables_dir, "subscription_events")


def exclude_refunded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows whose transaction was refunded by a refund with revenue."""
    return subs.exclude_refunded(_events(spark, tables_dir))


def renewal_chains(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Renewal chains, written as a report table and read back."""
    chains = subs.renewal_chains(subs.exclude_refunded(_events(spark, tables_dir)))
    return export_report(spark, chains, target or report_path(spark, tables_dir, "renewal_chains"))


def renewal_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscription lines that renew from each renewal number to the next, per product.

    The chains read their events several times, so these are written once.
    """
    path = scratch_path(spark, "kept_events")
    subs.exclude_refunded(_events(spark, tables_dir)).write.parquet(path)
    return subs.renewal_rates(subs.renewal_chains(spark.read.parquet(path)))


def subscriber_state(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One current-state row per subscriber, from all events (refunded included)."""
    state = subs.subscriber_state(_events(spark, tables_dir))
    return export_report(spark, state, target or report_path(spark, tables_dir, "subscriber_state"))


def cohort_ltv_net(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Net cohort LTV, written as the table the forecast job reads."""
    ltv = subs.cohort_ltv_net(_events(spark, tables_dir))
    return export_report(spark, ltv, target or report_path(spark, tables_dir, "cohort_ltv_net"))


def cohort_age_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``age``: whole calendar months from the cohort month (0 at start)."""
    return subs.cohort_age_curve(subs.cohort_ltv_net(_events(spark, tables_dir)))


def ltv_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saturating-curve fit of each cohort's net LTV and six month-end forecasts."""
    return forecast.ltv_forecast(cohort_age_curve(spark, tables_dir))


def subscription_ltv_forecast_report(spark: SparkSession, tables_dir: str,
                                     target: str | None = None) -> DataFrame:
    """Events -> net cohort LTV (written) -> forecast (written), returning the forecast.

    The forecast reads the written LTV table, so the two stages are decoupled
    the way separate teams run them, and lineage is cut at the hand-over.
    """
    root = target or report_path(spark, tables_dir, "ltv_forecast_report")
    ltv = export_report(spark, subs.cohort_ltv_net(_events(spark, tables_dir)),
                        f"{root}/cohort_ltv", name="cohort_ltv")
    fc = forecast.ltv_forecast(subs.cohort_age_curve(ltv))
    return export_report(spark, fc, f"{root}/ltv_forecast", name="ltv_forecast")


def ltv_forecast_backtest(spark: SparkSession, tables_dir: str, held_back: int = 6) -> DataFrame:
    """Refit the LTV forecast without the latest months and compare it with what was then observed."""
    return forecast.ltv_forecast_backtest(cohort_age_curve(spark, tables_dir), held_back)


def subscriber_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, returning and lost paying subscribers per month."""
    return subs.subscriber_movements(_events(spark, tables_dir))


def subscriber_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's 180-day revenue as predicted from the first 30 days."""
    path = scratch_path(spark, "subscriber_features")
    features = subscriber_value.subscriber_features(_events(spark, tables_dir))
    subscriber_value.assign_parts(features).write.parquet(path)
    return subscriber_value.subscriber_value_model(spark.read.parquet(path))


def renewal_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each subscription purchase is to be renewed, as known a day before it expires."""
    path = scratch_path(spark, "purchase_features")
    renewals.purchase_features(_events(spark, tables_dir)).write.parquet(path)
    return renewals.renewal_risk(spark.read.parquet(path))


def subscription_reports_job(spark: SparkSession, tables_dir: str,
                             target: str | None = None) -> DataFrame:
    """Write renewal chains, subscriber state and net cohort LTV; return row counts.

    The events are read once and kept (memory, spilling to disk) for the three
    reports; each report replaces its earlier folder on rerun.
    """
    root = target or report_path(spark, tables_dir, "subscription_reports")
    events = _events(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "renewal_chains": subs.renewal_chains(subs.exclude_refunded(events)),
            "subscriber_state": subs.subscriber_state(events),
            "cohort_ltv_net": subs.cohort_ltv_net(events),
        }
        counts = []
        for name, df in reports.items():
            path = write_report(df, f"{root}/{name}")
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        events.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


EXCLUDE_REFUNDED_SQL = """
SELECT e.* FROM subscription_events e
WHERE NOT EXISTS (
  SELECT 1 FROM subscription_events r
  WHERE r.revenue_usd IS NOT NULL AND r.refunded_transaction_id = e.transaction_id)
"""

RENEWAL_CHAINS_SQL = f"""
WITH kept AS ({EXCLUDE_REFUNDED_SQL}), chained AS (
  SELECT *, SUM(CASE WHEN event_name IN ('trial', 'cancellation') THEN 1 ELSE 0 END) OVER (
           PARTITION BY uuid, product_id ORDER BY event_timestamp, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM kept), members AS (
  SELECT * FROM chained WHERE event_name IN ('trial', 'purchase'))
SELECT uuid, product_id, event_timestamp, transaction_id,
       FIRST_VALUE(transaction_id) OVER (PARTITION BY uuid, product_id, chain
                                         ORDER BY event_timestamp, event_id) AS original_transaction_id,
       revenue_usd,
       CAST(ROW_NUMBER() OVER (PARTITION BY uuid, product_id, chain
                               ORDER BY event_timestamp, event_id) AS INTEGER) AS renewal_number
FROM members
"""

SUBSCRIBER_STATE_SQL = """
WITH last_event AS (
  SELECT uuid, product_id, period FROM (
    SELECT uuid, product_id, period, ROW_NUMBER() OVER (
      PARTITION BY uuid ORDER BY event_timestamp DESC NULLS LAST, product_id DESC NULLS LAST,
                                 event_name DESC NULLS LAST, period DESC NULLS LAST) AS rn
    FROM subscription_events) WHERE rn = 1
), agg AS (
  SELECT uuid,
         MIN(event_timestamp) FILTER (WHERE event_name = 'trial') AS trial_started_time,
         MIN(event_timestamp) FILTER (WHERE event_name = 'purchase') AS first_purchase_time,
         MAX(event_timestamp) FILTER (WHERE event_name = 'purchase') AS last_purchase_time,
         CAST(COUNT(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS total_purchases,
         CAST(SUM(revenue_usd) AS DECIMAL(28,4)) AS total_revenue_usd,
         MAX(event_timestamp) FILTER (WHERE event_name = 'cancellation') AS cancelation_time,
         MAX(event_timestamp) FILTER (WHERE event_name = 'refund') AS refund_time
  FROM subscription_events GROUP BY uuid)
SELECT a.uuid, l.product_id AS current_product_id, trial_started_time, first_purchase_time,
       last_purchase_time, total_purchases, total_revenue_usd,
       last_purchase_time + to_days(l.period) AS expiration_time,
       cancelation_time, refund_time
FROM agg a JOIN last_event l USING (uuid)
"""

COHORT_LTV_NET_SQL = f"""
WITH kept AS ({EXCLUDE_REFUNDED_SQL}), p AS (
  SELECT uuid, event_timestamp, revenue_usd FROM kept WHERE event_name = 'purchase'
), users AS (
  SELECT uuid, CAST(date_trunc('month', MIN(event_timestamp)) AS DATE) AS cohort_date
  FROM p GROUP BY uuid
), sizes AS (SELECT cohort_date, COUNT(DISTINCT uuid) AS n FROM users GROUP BY 1
), rev AS (
  SELECT u.cohort_date, CAST(date_trunc('month', p.event_timestamp) AS DATE) AS event_date,
         SUM(p.revenue_usd) AS revenue_usd
  FROM p JOIN users u USING (uuid) GROUP BY 1, 2)
SELECT r.cohort_date, r.event_date, CAST(r.revenue_usd AS DECIMAL(28,4)) AS revenue_usd,
       CAST(s.n AS BIGINT) AS cohort_user_count,
       CAST(r.revenue_usd AS DOUBLE) / s.n AS arpu,
       SUM(CAST(r.revenue_usd AS DOUBLE) / s.n) OVER (
         PARTITION BY r.cohort_date ORDER BY r.event_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_ltv
FROM rev r JOIN sizes s USING (cohort_date)
"""

COHORT_AGE_CURVE_SQL = f"""
WITH ltv AS ({COHORT_LTV_NET_SQL})
SELECT cohort_date, event_date,
       CAST(12 * (year(event_date) - year(cohort_date)) + month(event_date) - month(cohort_date)
            AS INTEGER) AS age,
       cumulative_ltv
FROM ltv
"""

SUBSCRIPTION_REPORTS_JOB_SQL = f"""
SELECT 'renewal_chains' AS report, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({RENEWAL_CHAINS_SQL})
UNION ALL SELECT 'subscriber_state', CAST(COUNT(*) AS BIGINT) FROM ({SUBSCRIBER_STATE_SQL})
UNION ALL SELECT 'cohort_ltv_net', CAST(COUNT(*) AS BIGINT) FROM ({COHORT_LTV_NET_SQL})
"""

RENEWAL_RATES_SQL = f"""
WITH c AS ({RENEWAL_CHAINS_SQL}),
l AS (SELECT product_id, MAX(renewal_number) AS len FROM c
      GROUP BY uuid, product_id, original_transaction_id),
r AS (SELECT l.product_id, n.n AS renewal_number, COUNT(*) AS reached
      FROM l, generate_series(1, l.len) n(n) GROUP BY 1, 2)
SELECT a.product_id, CAST(a.renewal_number AS INTEGER) AS renewal_number,
       CAST(a.reached AS BIGINT) AS reached, CAST(COALESCE(b.reached, 0) AS BIGINT) AS renewed,
       COALESCE(b.reached, 0) / a.reached::DOUBLE AS renewal_rate
FROM r a LEFT JOIN r b ON a.product_id = b.product_id AND b.renewal_number = a.renewal_number + 1
"""
