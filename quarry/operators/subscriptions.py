"""App-store subscription analyses: refund exclusion, renewal chains,
per-subscriber state and net cohort LTV.

Events are ``trial``, ``purchase``, ``cancellation`` and ``refund`` rows.  A
refund names the purchase it reverses in ``refunded_transaction_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import months_crossed
from quarry.operators.commerce import cohort_ltv
from quarry.operators.relational import anti_join_not_null


def refunded_transactions(events: DataFrame) -> DataFrame:
    """Transaction ids named by a refund row that carries revenue (distinct)."""
    return (events.where(F.col("revenue_usd").isNotNull()
                         & F.col("refunded_transaction_id").isNotNull())
            .select(F.col("refunded_transaction_id").alias("transaction_id"))
            .distinct())


def exclude_refunded(events: DataFrame) -> DataFrame:
    """Drop rows whose transaction was refunded by a refund with revenue.

    A refund with NULL revenue removes nothing; a NULL ``transaction_id``
    (every cancellation) never matches, so those rows skip the join instead
    of all hashing to one partition.  The anti join never duplicates rows.
    """
    return anti_join_not_null(events, refunded_transactions(events), "transaction_id") \
        .select(*events.columns)


CHAIN_OPENERS = ("trial", "cancellation")
CHAIN_MEMBERS = ("trial", "purchase")


def _running_counts(df: DataFrame, keys: list[str], order: list, flags: dict, bucket) -> DataFrame:
    """Running counts of several flags per ``keys`` in ``order``, current row included.

    A very active key would make one huge window partition, so rows are cut
    into ``bucket`` slices (days) that follow the order: the flag counts of
    every (key, slice) are a partial aggregate, the slices' offsets come from
    a window over the slice totals (one row per key and day), and rows are
    ordered only within their own slice.  Keys must not be NULL.
    """
    rows = df.withColumn("_slice", bucket)
    for name, flag in flags.items():
        rows = rows.withColumn(f"_f_{name}", flag.cast("long"))
    totals = rows.groupBy(*keys, "_slice").agg(
        *[F.sum(f"_f_{name}").alias(f"_t_{name}") for name in flags])
    before = (Window.partitionBy(*keys).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_slice", *[
        F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in flags])
    within = (Window.partitionBy(*keys, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.join(offsets, [*keys, "_slice"])
    for name in flags:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_f_{name}").over(within))
    return out.drop("_slice", *[f"_f_{n}" for n in flags], *[f"_o_{n}" for n in flags])


def renewal_chains(events: DataFrame) -> DataFrame:
    """Chain of each trial and purchase, and its renewal number.

    Input is the event log after :func:`exclude_refunded`.  Within
    (uuid, product_id), ordered by time then event id, every trial or
    cancellation opens a new chain (the count includes the current row and is
    taken before cancellations are dropped).  Kept rows (trials and purchases)
    get the chain's first transaction id and a renewal number from 1.

    One pass of running counts (:func:`_running_counts`, split by day so one
    subscriber with a huge history never lands in a single task) gives each
    row its chain number and the number of kept rows so far; a partial
    aggregate per chain gives the chain's first transaction and the count
    before it, and the renewal number is the difference.
    """
    user = ["uuid", "product_id"]
    order = [F.col("event_timestamp"), F.col("event_id")]
    member = F.col("event_name").isin(*CHAIN_MEMBERS)
    counted = _running_counts(events, user, order,
                              {"chain": F.col("event_name").isin(*CHAIN_OPENERS), "_kept": member},
                              F.to_date("event_timestamp"))
    kept = counted.where(member)
    chains = (kept.groupBy(*user, "chain")
              .agg(F.min_by("transaction_id", F.struct(*order)).alias("original_transaction_id"),
                   F.min("_kept").alias("_first")))
    return kept.join(chains, [*user, "chain"]).select(
        "uuid", "product_id", "event_timestamp", "transaction_id", "original_transaction_id",
        "revenue_usd", (F.col("_kept") - F.col("_first") + 1).cast("int").alias("renewal_number"))


def subscriber_state(events: DataFrame) -> DataFrame:
    """One current-state row per subscriber, from all events (refunded included).

    Everything is one grouped aggregate per uuid, computed partially before the
    shuffle: the last event is the greatest (time, product, name, period)
    struct with NULLs lowest; expiry is the last purchase plus the last
    event's period in days.
    """
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    last = F.max(F.struct(ts.alias("t"), F.col("product_id").alias("p"),
                          name.alias("n"), F.col("period").alias("d")))
    g = events.groupBy("uuid").agg(
        last.alias("_last"),
        F.min(F.when(name == "trial", ts)).alias("trial_started_time"),
        F.min(F.when(name == "purchase", ts)).alias("first_purchase_time"),
        F.max(F.when(name == "purchase", ts)).alias("last_purchase_time"),
        F.count(F.when(name == "purchase", 1)).alias("total_purchases"),
        F.sum("revenue_usd").alias("total_revenue_usd"),
        F.max(F.when(name == "cancellation", ts)).alias("cancelation_time"),
        F.max(F.when(name == "refund", ts)).alias("refund_time"))
    return state_columns(g)


def state_columns(g: DataFrame) -> DataFrame:
    """Final projection of grouped subscriber state (shared with streaming)."""
    expiry = F.col("last_purchase_time") + F.make_interval(
        F.lit(0), F.lit(0), F.lit(0), F.col("_last.d"), F.lit(0), F.lit(0), F.lit(0))
    return g.select(
        "uuid", F.col("_last.p").alias("current_product_id"),
        "trial_started_time", "first_purchase_time", "last_purchase_time",
        F.col("total_purchases").cast("bigint").alias("total_purchases"),
        F.col("total_revenue_usd").cast("decimal(28,4)").alias("total_revenue_usd"),
        expiry.alias("expiration_time"), "cancelation_time", "refund_time")


def cohort_ltv_net(events: DataFrame) -> DataFrame:
    """Net LTV per first-purchase cohort and active month (empty months absent).

    Purchases are ``purchase`` rows left after :func:`exclude_refunded`.
    """
    purchases = exclude_refunded(events).where(F.col("event_name") == "purchase")
    out = cohort_ltv(purchases, "uuid", "event_timestamp", "revenue_usd", dense=False)
    return out.select(
        F.col("cohort_month").alias("cohort_date"),
        F.col("purchase_month").alias("event_date"),
        F.col("total_revenue").cast("decimal(28,4)").alias("revenue_usd"),
        F.col("cohort_size").cast("bigint").alias("cohort_user_count"),
        "arpu", "cumulative_ltv")


def cohort_age_curve(ltv: DataFrame) -> DataFrame:
    """Add ``age``: whole calendar months from the cohort month (0 at start)."""
    return ltv.select("cohort_date", "event_date",
                      months_crossed("cohort_date", "event_date").cast("int").alias("age"),
                      "cumulative_ltv")


def renewal_rates(chains: DataFrame) -> DataFrame:
    """Per product and renewal number n: lines reaching n, lines renewing to n+1, and the rate.

    A subscription line is a (uuid, product_id, original_transaction_id)
    from :func:`renewal_chains`; its length is its largest renewal number.
    ``reached`` counts lines of length >= n, ``renewed`` lines of length
    >= n + 1, ``renewal_rate`` = renewed / reached.  Lines are reduced to one
    row each before anything else, and the per-product window runs over one
    row per renewal number.
    """
    lines = (chains.groupBy("uuid", "product_id", "original_transaction_id")
             .agg(F.max("renewal_number").alias("_len")))
    steps = lines.select("product_id", F.explode(F.sequence(F.lit(1), F.col("_len"))).alias("renewal_number"))
    reached = steps.groupBy("product_id", "renewal_number").agg(F.count(F.lit(1)).alias("reached"))
    nxt = F.lead("reached").over(Window.partitionBy("product_id").orderBy("renewal_number"))
    return reached.select(
        "product_id", F.col("renewal_number").cast("int").alias("renewal_number"),
        F.col("reached").cast("bigint").alias("reached"),
        F.coalesce(nxt, F.lit(0)).cast("bigint").alias("renewed"),
        (F.coalesce(nxt, F.lit(0)) / F.col("reached")).alias("renewal_rate"))


def subscriber_movements(events: DataFrame) -> DataFrame:
    """Paying subscribers at each month's start and end, and who came, came back or left in between.

    A purchase pays for ``period`` days from its time.  It is turned into the
    month starts it covers, so overlapping and repeated purchases fall together
    when each subscriber's months are reduced to one row.  Who starts and
    lapses within a month is in no column but has no part in the totals either.
    """
    purchases = exclude_refunded(events).where((F.col("event_name") == "purchase") & (F.col("period") > 0)).select(
        "uuid", F.to_date("event_timestamp").alias("day"), F.trunc(F.to_date("event_timestamp"), "month").alias("month"),
        "period")
    range_ = purchases.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    # Month starts after the last reported month's end are never asked for.
    until = F.add_months("last", 1)
    paid_until = F.date_add("day", F.least(F.col("period"), F.datediff(until, "day")))
    starts = F.when(F.trunc(paid_until, "month") > F.col("month"), F.sequence(
        F.add_months("month", 1), F.trunc(paid_until, "month"), F.expr("INTERVAL 1 MONTH")))
    paying = purchases.crossJoin(F.broadcast(range_)).select("uuid", F.explode(starts).alias("start")).distinct()
    flags = {"opening": False, "closing": False, "starts": False}

    def marked(df: DataFrame, month: F.Column, name: str) -> DataFrame:
        return df.select("uuid", month.alias("month"), *[F.lit(flag == name).alias(flag) for flag in flags])

    months = (marked(paying, F.col("start"), "opening")
              .unionByName(marked(paying, F.add_months("start", -1), "closing"))
              .unionByName(marked(purchases.groupBy("uuid").agg(F.min("month").alias("month")), F.col("month"), "starts"))
              .groupBy("uuid", "month").agg(*[F.max(flag).alias(flag) for flag in flags]))
    came = F.col("closing") & ~F.col("opening")
    counts = months.groupBy("month").agg(
        F.count_if("opening").alias("opening"), F.count_if(came & F.col("starts")).alias("new_subscribers"),
        F.count_if(came & ~F.col("starts")).alias("returned"),
        F.count_if(F.col("opening") & ~F.col("closing")).alias("lost"), F.count_if("closing").alias("closing"))
    calendar = range_.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(counts, "month", "left").fillna(0)
