"""Crediting campaigns with the sales that their clicks helped to bring in.

A person's clicks and sales form one timeline.  Counting clicks along it
gives each click a number and tells each sale how many clicks came before it;
all credit then follows from sums over these numbers.  Sales are never paired
with clicks, so a person with very many of both costs no more than their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import latest_version, running_sums

_CLICKS_PER_PART = 4096


def sale_attribution(clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per campaign, the sales it touched and its revenue by first, last and equally shared touch.

    Conversions tell which clicks a person made.  Where the advertising id is
    missing or blank, a sale has only its own click.  A click counts for the
    sales at or after its time; at equal times the smaller click id is earlier.
    Sales without any click are in a row of their own, whose campaign is NULL.
    """
    known = F.trim("sub_id_14") != ""
    person = F.when(known, F.concat(F.lit("person "), "sub_id_14")).otherwise(F.concat(F.lit("click "), "sub_id"))
    seen = conversions.withColumn("person", person)
    current = latest_version(clicks.select("sub_id", "version", "campaign_id", "click_datetime"), ["sub_id"], "version")
    made = seen.select("person", "sub_id").distinct().join(current, "sub_id").select(
        "person", F.col("click_datetime").alias("at"), F.lit(0).alias("is_sale"), "sub_id", "campaign_id",
        F.lit(0.0).alias("revenue"))
    sold = seen.where(F.col("status") == "sale").select(
        "person", F.col("postback_at").alias("at"), F.lit(1).alias("is_sale"), F.lit(None).cast("string").alias("sub_id"),
        F.lit(None).cast("long").alias("campaign_id"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    timeline = running_sums(made.unionByName(sold), ["person"], [F.col("at"), F.col("is_sale"), F.col("sub_id")],
                            {"click": 1 - F.col("is_sale")}, F.to_date("at"))

    # One row per click, with the sales between it and the next one; number 0 holds sales before any click.
    steps = timeline.groupBy("person", "click").agg(
        F.max("campaign_id").alias("campaign_id"), F.sum("is_sale").alias("sales"), F.sum("revenue").alias("revenue"))
    later = running_sums(steps.where("click > 0"), ["person"], [F.col("click").desc()],
                         {"later_sales": F.col("sales"), "later_revenue": F.col("revenue"),
                          "shared": F.col("revenue") / F.col("click")}, -F.floor(F.col("click") / _CLICKS_PER_PART))
    touched = later.where("later_sales > 0").groupBy("person", "campaign_id").agg(
        F.max("later_sales").alias("sales"), F.sum(F.when(F.col("click") == 1, F.col("later_revenue"))).alias("first"),
        F.sum("revenue").alias("last"), F.sum("shared").alias("linear"))
    untouched = steps.where("click = 0").select(
        "person", "campaign_id", "sales", *[F.col("revenue").alias(name) for name in ("first", "last", "linear")])
    return touched.unionByName(untouched).groupBy("campaign_id").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("first"), F.lit(0.0)).alias("first_touch_revenue"),
        F.sum("last").alias("last_touch_revenue"), F.sum("linear").alias("linear_revenue"))
