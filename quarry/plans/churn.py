"""Churn profiling and evaluation jobs over ``churn_customers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import churn
from quarry.sources.tables import read_table


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_customers")


def churn_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per (feature, value, label) for every categorical feature."""
    return churn.churn_profile(_customers(spark, tables_dir))


def churn_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts by contract type, tenure in months and churn label."""
    return churn.churn_by_tenure(_customers(spark, tables_dir))


def churn_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who stay beyond each month of tenure, per contract type."""
    return churn.churn_survival(_customers(spark, tables_dir))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_id, label (1.0 Yes / 0.0 No / NULL) and a feature array."""
    return churn.encode_features(_customers(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded split keeping the class shares: per class, round-half-up(test x n) rows to test."""
    return churn.stratified_split(_customers(spark, tables_dir)).select("customer_id", "churn", "split")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight n / (classes x n_class) per row; classes weigh the same in total."""
    rows = _customers(spark, tables_dir).where("churn IN ('Yes', 'No')")
    return churn.balanced_weights(rows).select("customer_id", "churn", "weight")


def _profile_sql() -> str:
    parts = [f"SELECT '{c}' AS feature, {c} AS value, churn FROM churn_customers"
             for c in churn.CATEGORICAL]
    return ("SELECT feature, value, churn, CAST(COUNT(*) AS BIGINT) AS customers FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY ALL")


CHURN_PROFILE_SQL = _profile_sql()

CHURN_BY_TENURE_SQL = """
SELECT contract, tenure, churn, CAST(COUNT(*) AS BIGINT) AS customers
FROM churn_customers GROUP BY ALL
"""

BALANCED_WEIGHTS_SQL = """
WITH r AS (SELECT customer_id, churn FROM churn_customers WHERE churn IN ('Yes', 'No'))
SELECT customer_id, churn,
       (SELECT COUNT(*) FROM r) / (2.0 * COUNT(*) OVER (PARTITION BY churn)) AS weight
FROM r
"""
