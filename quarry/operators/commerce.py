"""Web-shop order analyses: first versus repeat orders, cohort LTV and the
time from sign-up to first purchase.

Only valid orders count everywhere: a status that is present and is not
``Cancelled`` or ``Returned`` (exact text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import (EXCLUDED_ORDER_STATUSES, month_start,
                                      safe_ratio, valid_status)
from quarry.operators.churn import score_counts_desc


def first_repeat_orders(orders: DataFrame,
                        exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Per order date: all valid orders, first orders and repeat orders.

    A user's first order is one row at the user's earliest ``created_at``
    (exactly one on a tie); every other valid row is a repeat, repeated rows
    included.  Instead of numbering every order with a window per user (one
    sort per user, and one huge partition for a very active buyer), the
    earliest time per user is a plain partial aggregate; first orders per day
    are then the number of users whose earliest order falls on that day.
    """
    valid = (orders.where(valid_status("status", exclude_status))
             .select("user_id", "created_at"))
    daily = (valid.groupBy(F.to_date("created_at").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("orders_count")))
    firsts = (valid.groupBy("user_id").agg(F.min("created_at").alias("first_at"))
              .groupBy(F.to_date("first_at").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("first_orders_count")))
    out = (daily.join(firsts, "order_date", "left")
           .withColumn("first_orders_count",
                       F.coalesce("first_orders_count", F.lit(0)).cast("bigint")))
    return out.select(
        "order_date",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        "first_orders_count",
        (F.col("orders_count") - F.col("first_orders_count")).cast("bigint")
        .alias("repeat_orders_count"),
        safe_ratio("first_orders_count", "orders_count").alias("first_orders_share"),
        safe_ratio(F.col("orders_count") - F.col("first_orders_count"),
                   "orders_count").alias("repeat_orders_share"),
    )


def _cohort_months(spans: DataFrame, start: str, end: str, out: str,
                   index: str) -> DataFrame:
    """One row per calendar month from ``start`` to ``end`` (both month starts)."""
    n = F.greatest(F.lit(0), (F.year(end) - F.year(start)) * 12
                   + (F.month(end) - F.month(start)))
    return (spans.select("*", F.posexplode(F.sequence(F.lit(0), n)).alias("_pos", "_x"))
            .withColumn(out, F.add_months(F.col(start), F.col("_pos")))
            .withColumn(index, (F.col("_pos") + 1).cast("int"))
            .drop("_pos", "_x"))


def cohort_ltv(purchases: DataFrame, user: str, ts: str, amount: str,
               dense: bool) -> DataFrame:
    """Cohort revenue, ARPU and running LTV per (cohort month, purchase month).

    ``purchases`` holds the rows that count; the cohort of a user is the month
    of the user's earliest row.  The source is read once: rows are summed per
    (user, month) first, so everything after that grows with active
    user-months rather than with rows, whatever one user's volume.  A user's
    cohort is the smallest of the user's months (a window over a handful of
    month rows per user), and since every user has a row in the cohort month,
    the cohort size is the number of users in that first month.

    With ``dense`` every calendar month from the cohort month to the cohort's
    last purchase month is present (0 revenue when none); without it only
    months with purchases appear.
    """
    per_user_month = (purchases
                      .groupBy(F.col(user).alias("_u"), month_start(ts).alias("purchase_month"))
                      .agg(F.sum(amount).alias("_rev")))
    with_cohort = per_user_month.withColumn(
        "cohort_month", F.min("purchase_month").over(Window.partitionBy("_u")))
    cells = (with_cohort.groupBy("cohort_month", "purchase_month")
             .agg(F.sum("_rev").alias("total_revenue"), F.count(F.lit(1)).alias("_users")))
    # One row per (cohort, active month) from here on: small windows only.
    per_cohort = Window.partitionBy("cohort_month")
    cells = cells.withColumn("cohort_size", F.max(
        F.when(F.col("purchase_month") == F.col("cohort_month"), F.col("_users"))).over(per_cohort))
    if dense:
        cells = cells.withColumn("_last", F.max("purchase_month").over(per_cohort))
        spans = cells.where(F.col("purchase_month") == F.col("cohort_month")) \
            .select("cohort_month", "cohort_size", "_last")
        months = _cohort_months(spans, "cohort_month", "_last", "purchase_month",
                                "month_index").drop("_last")
        zero = F.lit(0).cast(cells.schema["total_revenue"].dataType)
        out = (months.join(cells.select("cohort_month", "purchase_month", "total_revenue"),
                           ["cohort_month", "purchase_month"], "left")
               .withColumn("total_revenue", F.coalesce("total_revenue", zero)))
    else:
        out = cells.withColumn(
            "month_index",
            ((F.year("purchase_month") - F.year("cohort_month")) * 12
             + F.month("purchase_month") - F.month("cohort_month") + 1).cast("int"))
    arpu = F.try_divide(F.col("total_revenue").cast("double"), F.col("cohort_size").cast("double"))
    if dense:
        arpu = F.coalesce(arpu, F.lit(0.0))
    out = out.withColumn("arpu", arpu)
    w = (Window.partitionBy("cohort_month").orderBy("purchase_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.withColumn("cumulative_ltv", F.sum("arpu").over(w))


def cohort_ltv_dense(items: DataFrame,
                     exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Item revenue per first-purchase cohort with every calendar month filled.

    Valid items are rows with a status other than the excluded ones; repeated
    rows count again.  Columns: cohort_month, cohort_size, purchase_month,
    month_index (1 = cohort month), total_revenue, arpu, cumulative_ltv.
    """
    valid = items.where(valid_status("status", exclude_status))
    out = cohort_ltv(valid, "user_id", "created_at", "sale_price", dense=True)
    return out.select(
        "cohort_month", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        "purchase_month", "month_index",
        F.col("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
        "arpu", "cumulative_ltv")


def time_to_first_purchase(users: DataFrame, orders: DataFrame,
                           exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Buyers and mean days from sign-up to first valid order.

    Grouped by traffic source and sign-up month.  Users without a valid order
    and orders of unknown users drop out (inner join); negative gaps are kept.
    The first order date is aggregated per user before the join, so the join
    sees one row per buyer.
    """
    first = (orders.where(valid_status("status", exclude_status))
             .groupBy("user_id").agg(F.min(F.to_date("created_at")).alias("first_order_date")))
    joined = users.select("id", "traffic_source", F.to_date("created_at").alias("signup_date")) \
        .join(first, F.col("id") == F.col("user_id"))
    return (joined.groupBy("traffic_source", month_start("signup_date").alias("cohort_month"))
            .agg(F.count_distinct("id").alias("sample_size"),
                 F.avg(F.datediff("first_order_date", "signup_date").cast("double"))
                 .alias("days_to_first_purchase"))
            .select("traffic_source", "cohort_month",
                    F.col("sample_size").cast("bigint").alias("sample_size"),
                    "days_to_first_purchase"))


def cohort_retention(items: DataFrame,
                     exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Share of each first-purchase cohort that buys in each later calendar month.

    Cohorts are formed as in :func:`cohort_ltv_dense` (month of a user's first
    valid item).  One row per cohort and month from the cohort month to the
    cohort's last purchase month: active_users (distinct buyers that month),
    retention = active_users / cohort_size (1.0 in the cohort month).  Rows
    are first reduced to one per (user, month), so a very active buyer adds
    one row per month to everything after the first aggregate.
    """
    valid = items.where(valid_status("status", exclude_status))
    user_months = (valid.select(F.col("user_id").alias("_u"), month_start("created_at").alias("purchase_month"))
                   .distinct())
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("purchase_month").over(Window.partitionBy("_u")))
    cells = (with_cohort.groupBy("cohort_month", "purchase_month")
             .agg(F.count(F.lit(1)).alias("active_users")))
    per_cohort = Window.partitionBy("cohort_month")
    cells = cells.withColumns({
        "cohort_size": F.max(F.when(F.col("purchase_month") == F.col("cohort_month"),
                                    F.col("active_users"))).over(per_cohort),
        "_last": F.max("purchase_month").over(per_cohort)})
    spans = cells.where(F.col("purchase_month") == F.col("cohort_month")) \
        .select("cohort_month", "cohort_size", "_last")
    months = _cohort_months(spans, "cohort_month", "_last", "purchase_month", "month_index").drop("_last")
    out = (months.join(cells.select("cohort_month", "purchase_month", "active_users"),
                       ["cohort_month", "purchase_month"], "left")
           .withColumn("active_users", F.coalesce("active_users", F.lit(0)).cast("bigint")))
    return out.select("cohort_month", "purchase_month", "month_index",
                      F.col("cohort_size").cast("bigint").alias("cohort_size"), "active_users",
                      safe_ratio("active_users", "cohort_size").alias("retention"))


def buyers(items: DataFrame, exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """One row per buyer: days since the last purchase, number of orders and money spent."""
    valid = items.where(valid_status("status", exclude_status)).select(
        "id", "user_id", "order_id", "created_at", "sale_price").distinct()
    per_order = valid.groupBy("user_id", "order_id").agg(
        F.max("created_at").alias("last"), F.sum("sale_price").alias("paid"))
    found = per_order.groupBy("user_id").agg(
        F.to_date(F.max("last")).alias("last"), F.count("order_id").alias("frequency"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,4)").alias("monetary"))
    newest = found.agg(F.max("last").alias("newest"))
    return found.crossJoin(F.broadcast(newest)).select(
        "user_id", F.datediff("newest", "last").alias("recency_days"), "frequency", "monetary")


def customer_segments(found: DataFrame, scores: int = 5) -> DataFrame:
    """Score :func:`buyers`, read from a written table, from 1 to ``scores`` by recency, frequency and money.

    A score tells how many buyers are strictly worse, so equal values score
    alike.  It can only rise at ``scores`` - 1 values of a measure.  Those are
    found from counts per distinct value and sent to all tasks, instead of
    putting all buyers in order.
    """
    better = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    columns = []
    for name, value in better.items():
        counts = score_counts_desc(found.select(value.alias("value"), F.lit(1.0).alias("one")), "one", "value")
        worse = F.col("P") - F.col("pos_above") - F.col("pos")
        steps = counts.agg(*[F.min(F.when(worse * scores >= F.col("P") * k, F.col("s"))).alias(str(k))
                             for k in range(1, scores)]).first()
        score = F.lit(1)
        for step in steps:
            if step is not None:
                score += F.when(value >= F.lit(step), 1).otherwise(0)
        columns.append(score.cast("int").alias(f"{name}_score"))
    scored = found.select("user_id", "recency_days", "frequency", "monetary", *columns)
    return scored.withColumn("segment", F.concat(*[F.col(f"{name}_score").cast("string") for name in better]))


def products_bought_together(items: DataFrame, exclude_status: Sequence[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance.

    Orders are reduced to their distinct products before they are joined with
    themselves.  Tasks count pairs before they are shuffled, and adaptive
    execution splits the join where one order is very large.
    """
    baskets = items.where(valid_status("status", exclude_status)).select("order_id", "product_id").distinct()
    one, two = (baskets.select("order_id", F.col("product_id").alias(f"product_{k}")) for k in (1, 2))
    pairs = (one.join(two, "order_id").where("product_1 < product_2")
             .groupBy("product_1", "product_2").agg(F.count("*").alias("orders_both")))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for k in (1, 2):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{k}"), F.col("orders").alias(f"orders_{k}")),
                           f"product_{k}")
    orders = baskets.select("order_id").distinct().agg(F.count("*").alias("n"))
    both = F.col("orders_both")
    return pairs.crossJoin(F.broadcast(orders)).select(
        "product_1", "product_2", "orders_both", "orders_1", "orders_2", (both / F.col("orders_1")).alias("share_1"),
        (both / F.col("orders_2")).alias("share_2"),
        (both.cast("double") * F.col("n") / F.col("orders_1") / F.col("orders_2")).alias("lift"))
