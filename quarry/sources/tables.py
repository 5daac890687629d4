"""Declared schemas of the analytics tables and a typed loader.

Every table is read under a declared schema rather than an inferred one, so
codes keep their text form, money keeps ``decimal(18,4)`` and timestamps are
read as session-zone (UTC) timestamps.  Reading with a schema keeps filter
pushdown and column pruning at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, TS, B, DT = (T.StringType(), T.LongType(), T.IntegerType(),
                         T.DoubleType(), T.TimestampType(), T.BooleanType(),
                         T.DateType())

SCHEMAS: dict[str, T.StructType] = {
    "shop_users": _schema(("id", L), ("gender", S), ("age", I), ("country", S),
                          ("traffic_source", S), ("created_at", TS)),
    "shop_orders": _schema(("order_id", L), ("user_id", L), ("status", S),
                           ("created_at", TS), ("num_of_item", I)),
    "order_items": _schema(("id", L), ("order_id", L), ("user_id", L),
                           ("product_id", L), ("status", S), ("created_at", TS),
                           ("shipped_at", TS), ("sale_price", MONEY)),
    "subscription_events": _schema(
        ("event_id", L), ("uuid", S), ("event_timestamp", TS), ("event_name", S),
        ("product_id", S), ("is_trial", B), ("period", I), ("trial_period", I),
        ("revenue_usd", MONEY), ("transaction_id", S),
        ("refunded_transaction_id", S)),
    "ad_spend": _schema(("row_id", L), ("report_date", DT), ("country_code", S),
                        ("media_source", S), ("campaign_name", S),
                        ("spend_usd", S), ("subscribers", L),
                        ("erevenue_12month_usd", S)),
    "tracker_campaigns": _schema(("id", L), ("group_id", I), ("name", S),
                                 ("state", S)),
    "tracker_clicks": _schema(("campaign_id", L), ("date_key", DT),
                              ("click_datetime", TS), ("sub_id", S),
                              ("is_lead", I), ("is_sale", I), ("version", L),
                              ("ip_country", S)),
    "tracker_conversions": _schema(("conversion_id", L), ("campaign_id", L),
                                   ("sub_id", S), ("sub_id_14", S), ("status", S),
                                   ("postback_at", TS), ("revenue", D)),
    "devices": _schema(("id", L), ("gadid", S), ("tag", S), ("country_name", S),
                       ("type", I), ("active", B), ("version", L),
                       ("updated_at", TS)),
    "push_events": _schema(("device_id", L), ("created_at", TS),
                           ("event_type", I), ("sub_1", I)),
    "promo_checks": _schema(("promoid", I), ("cg", I), ("memberid", L),
                            ("created", TS), ("chequeid", L), ("sumcheq", MONEY),
                            ("sumreg", MONEY), ("flag_lagercheque", I)),
    "churn_customers": _schema(
        ("customer_id", S), ("gender", S), ("senior_citizen", I), ("partner", S),
        ("dependents", S), ("tenure", I), ("phone_service", S),
        ("multiple_lines", S), ("internet_service", S), ("online_security", S),
        ("online_backup", S), ("device_protection", S), ("tech_support", S),
        ("streaming_tv", S), ("streaming_movies", S), ("contract", S),
        ("paperless_billing", S), ("payment_method", S), ("monthly_charges", D),
        ("total_charges", S), ("churn", S)),
    # Generic star-schema tables used as stand-in inputs.
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", D), ("c_mktsegment", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I),
                        ("s_acctbal", D)),
    "part": _schema(("p_partkey", L), ("p_name", S), ("p_brand", S),
                    ("p_type", S), ("p_size", I), ("p_retailprice", D)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
                        ("l_linenumber", I), ("l_quantity", D),
                        ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
                        ("l_returnflag", S), ("l_linestatus", S),
                        ("l_shipdate", TS)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S),
                         ("n_chars", L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Read table ``name`` as a stream of files, oldest file first."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(table_path(tables_dir, name)))
