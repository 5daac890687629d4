"""Web-shop jobs: first/repeat orders, item cohort LTV, time to first purchase,
and the raw orders export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import commerce
from quarry.session import report_path, scratch_path
from quarry.sources.files import export_report
from quarry.sources.tables import read_table


def first_repeat_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date: all valid orders, first orders and repeat orders."""
    return commerce.first_repeat_orders(read_table(spark, tables_dir, "shop_orders"))


def cohort_ltv_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue per first-purchase cohort with every calendar month filled."""
    return commerce.cohort_ltv_dense(read_table(spark, tables_dir, "order_items"))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and mean days from sign-up to first valid order."""
    return commerce.time_to_first_purchase(read_table(spark, tables_dir, "shop_users"),
                                           read_table(spark, tables_dir, "shop_orders"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase cohort that buys in each later calendar month."""
    return commerce.cohort_retention(read_table(spark, tables_dir, "order_items"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought."""
    path = scratch_path(spark, "buyers")
    commerce.buyers(read_table(spark, tables_dir, "order_items")).write.parquet(path)
    return commerce.customer_segments(spark.read.parquet(path))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance."""
    return commerce.products_bought_together(read_table(spark, tables_dir, "order_items"))


def orders_table_export(spark: SparkSession, tables_dir: str,
                        target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Export the whole orders table as report files and return its rows.

    The rows are written unchanged (no filter, cast or dedupe) to ``target``,
    replacing earlier output; the returned frame reads the written files back,
    so what the caller sees is what landed.
    """
    orders = read_table(spark, tables_dir, "shop_orders")
    return export_report(spark, orders, target or report_path(spark, tables_dir, "shop_orders_export"), fmt=fmt)


FIRST_REPEAT_ORDERS_SQL = """
WITH valid AS (
  SELECT user_id, created_at,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at) AS rn
  FROM shop_orders
  WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
)
SELECT CAST(created_at AS DATE) AS order_date,
       CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(COUNT(*) FILTER (WHERE rn = 1) AS BIGINT) AS first_orders_count,
       CAST(COUNT(*) FILTER (WHERE rn > 1) AS BIGINT) AS repeat_orders_count,
       COUNT(*) FILTER (WHERE rn = 1) / COUNT(*)::DOUBLE AS first_orders_share,
       COUNT(*) FILTER (WHERE rn > 1) / COUNT(*)::DOUBLE AS repeat_orders_share
FROM valid
GROUP BY 1
"""

COHORT_LTV_DENSE_SQL = """
WITH valid AS (
  SELECT user_id, created_at, sale_price FROM order_items
  WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), users AS (
  SELECT user_id, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort_month
  FROM valid GROUP BY user_id
), cohorts AS (
  SELECT u.cohort_month, COUNT(DISTINCT u.user_id) AS cohort_size,
         CAST(date_trunc('month', MAX(v.created_at)) AS DATE) AS last_month
  FROM users u JOIN valid v USING (user_id) GROUP BY u.cohort_month
), months AS (
  SELECT cohort_month, cohort_size,
         CAST(cohort_month + INTERVAL (i) MONTH AS DATE) AS purchase_month,
         CAST(i + 1 AS INTEGER) AS month_index
  FROM cohorts, range(0, 1 + date_diff('month', cohort_month, last_month)) t(i)
), revenue AS (
  SELECT u.cohort_month, CAST(date_trunc('month', v.created_at) AS DATE) AS purchase_month,
         SUM(v.sale_price) AS rev
  FROM valid v JOIN users u USING (user_id) GROUP BY 1, 2
)
SELECT m.cohort_month, CAST(m.cohort_size AS BIGINT) AS cohort_size, m.purchase_month,
       m.month_index,
       CAST(COALESCE(r.rev, 0) AS DECIMAL(28,4)) AS total_revenue,
       CAST(COALESCE(r.rev, 0) AS DOUBLE) / m.cohort_size AS arpu,
       SUM(CAST(COALESCE(r.rev, 0) AS DOUBLE) / m.cohort_size) OVER (
         PARTITION BY m.cohort_month ORDER BY m.purchase_month
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_ltv
FROM months m LEFT JOIN revenue r USING (cohort_month, purchase_month)
"""

TIME_TO_FIRST_PURCHASE_SQL = """
WITH first_order AS (
  SELECT user_id, MIN(CAST(created_at AS DATE)) AS first_order_date
  FROM shop_orders
  WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
  GROUP BY user_id
)
SELECT u.traffic_source,
       CAST(date_trunc('month', CAST(u.created_at AS DATE)) AS DATE) AS cohort_month,
       CAST(COUNT(DISTINCT u.id) AS BIGINT) AS sample_size,
       AVG(CAST(date_diff('day', CAST(u.created_at AS DATE), f.first_order_date) AS DOUBLE))
         AS days_to_first_purchase
FROM shop_users u JOIN first_order f ON u.id = f.user_id
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM order_items
  WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), u AS (SELECT user_id, MIN(m) AS cohort_month FROM um GROUP BY user_id),
c AS (SELECT u.cohort_month, COUNT(*) AS cohort_size,
             (SELECT MAX(um.m) FROM um JOIN u u2 USING (user_id) WHERE u2.cohort_month = u.cohort_month) AS last_m
      FROM u GROUP BY u.cohort_month),
months AS (
  SELECT cohort_month, cohort_size, CAST(cohort_month + INTERVAL (i) MONTH AS DATE) AS purchase_month,
         CAST(i + 1 AS INTEGER) AS month_index
  FROM c, range(0, 1 + date_diff('month', cohort_month, last_m)) t(i)),
act AS (SELECT u.cohort_month, um.m AS purchase_month, COUNT(*) AS n FROM um JOIN u USING (user_id) GROUP BY 1, 2)
SELECT m.cohort_month, m.purchase_month, m.month_index, CAST(m.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_users, COALESCE(a.n, 0) / m.cohort_size::DOUBLE AS retention
FROM months m LEFT JOIN act a USING (cohort_month, purchase_month)
"""

ORDERS_TABLE_EXPORT_SQL = "SELECT order_id, user_id, status, created_at, num_of_item FROM shop_orders"
