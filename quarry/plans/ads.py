"""Advertising jobs over the ``ad_spend`` export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ads
from quarry.session import report_path
from quarry.sources.files import export_report
from quarry.sources.tables import read_table


def ad_spend_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad spend rows: decimal-comma amounts to ``decimal(18,2)``."""
    return ads.ad_spend_parse(read_table(spark, tables_dir, "ad_spend"))


def channel_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country_code, media_source): sums, ROI, CPI and ARPU (0 on a zero divisor)."""
    return ads.channel_economics(ad_spend_parse(spark, tables_dir))


def budget_increase_forecast(spark: SparkSession, tables_dir: str, growth: float = 0.2) -> DataFrame:
    """Return on ad spend of each country and media source if its budget grows by ``growth``."""
    return ads.budget_increase_forecast(ad_spend_parse(spark, tables_dir), growth)


def channel_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country: ``<metric>_<source>`` for the six metrics, plus total_spend."""
    return ads.channel_matrix(channel_economics(spark, tables_dir))


def unprofitable_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k biggest-spending countries below break-even in every source."""
    return ads.unprofitable_markets(channel_matrix(spark, tables_dir))


def viable_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, revenue and subscribers over viable countries, against break-even."""
    return ads.viable_market_totals(channel_matrix(spark, tables_dir))


def top_spend_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per source for the k countries with the largest total spend."""
    return ads.top_spend_breakdown(channel_matrix(spark, tables_dir))


def channel_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean per (source, metric) over viable countries, zeros skipped."""
    return ads.channel_averages(channel_matrix(spark, tables_dir))


def high_value_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k countries spending above ``min_spend`` by mean ARPU across sources."""
    return ads.high_value_markets(channel_matrix(spark, tables_dir))


def budget_recommendation(spark: SparkSession, tables_dir: str,
                          target: str | None = None) -> DataFrame:
    """Label every country and write the country table as a report."""
    table = ads.budget_recommendation(channel_matrix(spark, tables_dir))
    return export_report(spark, table, target or report_path(spark, tables_dir, "budget_recommendation"))


AD_SPEND_PARSE_SQL = """
SELECT row_id, report_date, country_code, media_source,
       TRY_CAST(NULLIF(replace(trim(spend_usd), ',', '.'), '') AS DECIMAL(18,2)) AS spend_usd,
       subscribers,
       TRY_CAST(NULLIF(replace(trim(erevenue_12month_usd), ',', '.'), '') AS DECIMAL(18,2))
         AS erevenue_12month_usd
FROM ad_spend
"""

CHANNEL_ECONOMICS_SQL = f"""
WITH parsed AS ({AD_SPEND_PARSE_SQL}), g AS (
  SELECT country_code, media_source,
         CAST(SUM(COALESCE(spend_usd, 0)) AS DECIMAL(28,2)) AS spend_usd,
         CAST(SUM(COALESCE(subscribers, 0)) AS BIGINT) AS subscribers,
         CAST(SUM(COALESCE(erevenue_12month_usd, 0)) AS DECIMAL(28,2)) AS revenue
  FROM parsed GROUP BY 1, 2)
SELECT country_code, media_source, spend_usd, subscribers, revenue,
       CASE WHEN spend_usd = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(spend_usd AS DOUBLE) END AS ROI,
       CASE WHEN subscribers = 0 THEN 0.0 ELSE CAST(spend_usd AS DOUBLE) / subscribers END AS CPI,
       CASE WHEN subscribers = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / subscribers END AS ARPU
FROM g
"""


def _matrix_sql() -> str:
    cols = []
    for m in ads.METRICS:
        for s in ads.SOURCES:
            cols.append(f"COALESCE(MAX(CASE WHEN media_source = '{s}' THEN CAST({m} AS DOUBLE) END), 0)"
                        f" AS {m}_{s}")
    total = " + ".join(f"COALESCE(MAX(CASE WHEN media_source = '{s}' THEN CAST(spend_usd AS DOUBLE) END), 0)"
                       for s in ads.SOURCES)
    srcs = ", ".join(f"'{s}'" for s in ads.SOURCES)
    return (f"WITH cells AS ({CHANNEL_ECONOMICS_SQL}) SELECT country_code, {', '.join(cols)}, "
            f"{total} AS total_spend FROM cells WHERE media_source IN ({srcs}) GROUP BY country_code")


CHANNEL_MATRIX_SQL = _matrix_sql()

_UNPROFITABLE = "(total_spend > 0 AND ROI_net_alpha < 1 AND ROI_net_beta < 1 AND ROI_net_gamma < 1)"

UNPROFITABLE_MARKETS_SQL = f"""
WITH m AS ({CHANNEL_MATRIX_SQL})
SELECT country_code, total_spend, ROI_net_alpha, ROI_net_beta, ROI_net_gamma
FROM m WHERE {_UNPROFITABLE}
ORDER BY total_spend DESC, country_code ASC NULLS LAST LIMIT 10
"""

VIABLE_MARKET_TOTALS_SQL = f"""
WITH m AS ({CHANNEL_MATRIX_SQL}), v AS (SELECT * FROM m WHERE NOT {_UNPROFITABLE}),
t AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS countries,
         COALESCE(SUM(total_spend), 0.0) AS total_spend,
         COALESCE(SUM(revenue_net_alpha + revenue_net_beta + revenue_net_gamma), 0.0) AS total_revenue,
         COALESCE(SUM(subscribers_net_alpha + subscribers_net_beta + subscribers_net_gamma), 0.0)
           AS total_subscribers
  FROM v)
SELECT countries, total_spend, total_revenue, total_subscribers,
       CASE WHEN total_spend = 0 THEN 0.0 ELSE total_revenue / total_spend END AS roi,
       total_revenue > total_spend AS above_break_even
FROM t
"""

TOP_SPEND_BREAKDOWN_SQL = f"""
WITH m AS ({CHANNEL_MATRIX_SQL}), top AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC, country_code ASC NULLS LAST) AS INTEGER)
         AS spend_rank
  FROM m ORDER BY total_spend DESC, country_code ASC NULLS LAST LIMIT 10)
SELECT country_code, 'net_alpha' AS media_source, spend_usd_net_alpha AS spend_usd, total_spend, spend_rank FROM top
UNION ALL
SELECT country_code, 'net_beta', spend_usd_net_beta, total_spend, spend_rank FROM top
UNION ALL
SELECT country_code, 'net_gamma', spend_usd_net_gamma, total_spend, spend_rank FROM top
"""


def _averages_sql() -> str:
    parts = []
    for s in ads.SOURCES:
        for m in ("ARPU", "CPI", "ROI"):
            parts.append(f"SELECT '{s}' AS media_source, '{m}' AS metric, "
                         f"AVG(NULLIF({m}_{s}, 0)) AS value FROM v")
    return (f"WITH m AS ({CHANNEL_MATRIX_SQL}), v AS (SELECT * FROM m WHERE NOT {_UNPROFITABLE}) "
            + " UNION ALL ".join(parts))


CHANNEL_AVERAGES_SQL = _averages_sql()

HIGH_VALUE_MARKETS_SQL = f"""
WITH m AS ({CHANNEL_MATRIX_SQL})
SELECT country_code, (ARPU_net_alpha + ARPU_net_beta + ARPU_net_gamma) / 3.0 AS avg_arpu, total_spend
FROM m WHERE total_spend > 1000
ORDER BY avg_arpu DESC, country_code ASC NULLS LAST LIMIT 10
"""

BUDGET_RECOMMENDATION_SQL = f"""
WITH m AS ({CHANNEL_MATRIX_SQL})
SELECT country_code, total_spend, ROI_net_alpha, ROI_net_beta, ROI_net_gamma,
  CASE
    WHEN ROI_net_alpha < 1 AND ROI_net_beta < 1 AND ROI_net_gamma < 1 THEN 'withdraw'
    WHEN ((ROI_net_alpha > 0 AND ROI_net_alpha < 1) OR (ROI_net_beta > 0 AND ROI_net_beta < 1)
          OR (ROI_net_gamma > 0 AND ROI_net_gamma < 1))
         AND (ROI_net_alpha > 1 OR ROI_net_beta > 1 OR ROI_net_gamma > 1) THEN 'shift'
    WHEN total_spend > 0 AND (
         (spend_usd_net_alpha / total_spend >= 0.5 AND ROI_net_alpha < greatest(ROI_net_alpha, ROI_net_beta, ROI_net_gamma))
      OR (spend_usd_net_beta / total_spend >= 0.5 AND ROI_net_beta < greatest(ROI_net_alpha, ROI_net_beta, ROI_net_gamma))
      OR (spend_usd_net_gamma / total_spend >= 0.5 AND ROI_net_gamma < greatest(ROI_net_alpha, ROI_net_beta, ROI_net_gamma)))
      THEN 'optimize'
    ELSE 'ok' END AS recommendation
FROM m
"""
