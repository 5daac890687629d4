"""Experiment dataset jobs over the click tracker and app event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import attribution, experiments as exp
from quarry.sources.tables import read_table


def latest_click_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every click id (highest version per ``sub_id``)."""
    return exp.latest_click_versions(read_table(spark, tables_dir, "tracker_clicks"))


def campaign_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertising id and arm: did its test-week clicks lead to a lead / a sale."""
    return exp.campaign_outcomes(read_table(spark, tables_dir, "tracker_campaigns"),
                                 read_table(spark, tables_dir, "tracker_clicks"),
                                 read_table(spark, tables_dir, "tracker_conversions"))


def campaign_arm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, leads, sales and their rates per experiment arm."""
    return exp.campaign_arm_summary(campaign_outcomes(spark, tables_dir))


def latest_device_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every device (highest version per ``id``)."""
    return exp.latest_device_versions(read_table(spark, tables_dir, "devices"))


def contaminated_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertising ids whose eligible devices carry more than one tag."""
    return exp.contaminated_units(read_table(spark, tables_dir, "devices"))


def exposure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment pushes per device in the date range."""
    return exp.exposure_counts(read_table(spark, tables_dir, "push_events"))


def exposed_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push experiment dataset: distinct (gadid, tag, country, push count)."""
    return exp.exposed_population(read_table(spark, tables_dir, "devices"),
                                  read_table(spark, tables_dir, "push_events"))


def push_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each tag's people changed their app use in the test week, against the holdout."""
    return exp.push_experiment_report(read_table(spark, tables_dir, "devices"), read_table(spark, tables_dir, "push_events"))


def pushes_by_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment pushes by the device's tag when pushed and its tag now."""
    return exp.pushes_by_tag_history(read_table(spark, tables_dir, "devices"), read_table(spark, tables_dir, "push_events"))


def campaign_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significance tests between every two arms of the campaign experiment."""
    return exp.campaign_experiment_report(campaign_outcomes(spark, tables_dir))


def sale_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale revenue per campaign by first, last and equally shared touch."""
    return attribution.sale_attribution(read_table(spark, tables_dir, "tracker_clicks"),
                                        read_table(spark, tables_dir, "tracker_conversions"))


LATEST_CLICK_VERSIONS_SQL = """
SELECT campaign_id, date_key, click_datetime, sub_id, is_lead, is_sale, version, ip_country
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sub_id ORDER BY version DESC) AS rn
      FROM tracker_clicks) WHERE rn = 1
"""

LATEST_DEVICE_VERSIONS_SQL = """
SELECT id, gadid, tag, country_name, type, active, version, updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY version DESC) AS rn
      FROM devices) WHERE rn = 1
"""

CAMPAIGN_OUTCOMES_SQL = f"""
WITH arms AS (
  SELECT id AS campaign_id,
         CASE group_id WHEN 2101 THEN 'arm_a' WHEN 2102 THEN 'arm_b'
                       WHEN 2103 THEN 'arm_c' WHEN 2104 THEN 'arm_d' END AS campaign_group
  FROM tracker_campaigns WHERE group_id IN (2101, 2102, 2103, 2104)
), clicks AS (
  SELECT c.sub_id, a.campaign_group, c.is_lead, c.is_sale
  FROM ({LATEST_CLICK_VERSIONS_SQL}) c JOIN arms a USING (campaign_id)
  WHERE c.date_key BETWEEN DATE '2025-05-22' AND DATE '2025-05-29'
), pairs AS (
  SELECT DISTINCT sub_id, sub_id_14 FROM tracker_conversions
  WHERE campaign_id IN (SELECT campaign_id FROM arms))
SELECT p.sub_id_14 AS gadid, c.campaign_group, MAX(c.is_lead) AS is_lead, MAX(c.is_sale) AS is_sale
FROM clicks c JOIN pairs p USING (sub_id)
GROUP BY 1, 2
"""

CAMPAIGN_ARM_SUMMARY_SQL = f"""
WITH o AS ({CAMPAIGN_OUTCOMES_SQL})
SELECT campaign_group, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(SUM(is_lead) AS BIGINT) AS leads, CAST(SUM(is_sale) AS BIGINT) AS sales,
       SUM(is_lead) / COUNT(*)::DOUBLE AS lead_rate, SUM(is_sale) / COUNT(*)::DOUBLE AS sale_rate
FROM o GROUP BY 1
"""

_ELIGIBLE = f"""SELECT * FROM ({LATEST_DEVICE_VERSIONS_SQL})
  WHERE tag IS NOT NULL AND type = 1 AND active"""

CONTAMINATED_UNITS_SQL = f"""
SELECT gadid, CAST(COUNT(DISTINCT tag) AS BIGINT) AS tag_qty
FROM ({_ELIGIBLE}) GROUP BY gadid HAVING COUNT(DISTINCT tag) > 1
"""

EXPOSURE_COUNTS_SQL = """
SELECT device_id, CAST(COUNT(*) AS BIGINT) AS push_qty FROM push_events
WHERE event_type = 7 AND sub_1 = 1
  AND CAST(created_at AS DATE) BETWEEN DATE '2025-05-22' AND DATE '2025-05-29'
GROUP BY device_id
"""

EXPOSED_POPULATION_SQL = f"""
WITH e AS ({_ELIGIBLE}), bad AS ({CONTAMINATED_UNITS_SQL}), p AS ({EXPOSURE_COUNTS_SQL}),
d AS (
  SELECT e.gadid, e.tag, e.country_name, CAST(COALESCE(p.push_qty, 0) AS BIGINT) AS push_qty
  FROM e LEFT JOIN p ON e.id = p.device_id
  WHERE e.gadid IS NULL OR e.gadid NOT IN (SELECT gadid FROM bad WHERE gadid IS NOT NULL))
SELECT DISTINCT gadid, tag, country_name, push_qty FROM d
WHERE push_qty > 0 OR (tag = '6' AND push_qty = 0)
"""
