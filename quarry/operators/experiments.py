"""Experiment datasets from a click tracker and from app push events.

Tracker clicks and devices are replacing tables: a row is stored again with a
higher ``version`` when it changes, and the highest version is current.
Current state is resolved before any filter on a changeable column.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import anti_join_not_null, latest_version
from quarry.operators.stats import difference_of_means, holm_adjusted, two_proportion_ztest

# Campaign groups of the four experiment arms and their labels, in order.
ARM_GROUPS = {2101: "arm_a", 2102: "arm_b", 2103: "arm_c", 2104: "arm_d"}
TEST_WEEK = ("2025-05-22", "2025-05-29")
WEEK_BEFORE = ("2025-05-14", "2025-05-21")
PUSH_EVENT_TYPE = 7
HOLDOUT_TAG = "6"


def latest_click_versions(clicks: DataFrame) -> DataFrame:
    """Current state of every click id (highest version per ``sub_id``)."""
    return latest_version(clicks, ["sub_id"], "version")


def latest_device_versions(devices: DataFrame) -> DataFrame:
    """Current state of every device (highest version per ``id``)."""
    return latest_version(devices, ["id"], "version")


def _date_in(col: str, start: str, end: str):
    """Inclusive date range on a timestamp, written as a half-open timestamp
    range so the bounds push down to the Parquet scan."""
    return (F.col(col) >= F.to_timestamp(F.lit(start))) & \
           (F.col(col) < F.to_timestamp(F.date_add(F.to_date(F.lit(end)), 1)))


def campaign_outcomes(campaigns: DataFrame, clicks: DataFrame, conversions: DataFrame,
                      arms: dict[int, str] = ARM_GROUPS,
                      start: str = TEST_WEEK[0], end: str = TEST_WEEK[1]) -> DataFrame:
    """Per advertising id and arm: did its test-week clicks lead to a lead / a sale.

    Clicks are current versions of clicks on arm campaigns in the date range;
    they are linked by click id to the distinct (click id, advertising id)
    pairs of the arms' conversions (any date).  Clicks without such a pair
    drop out.  The arm campaign list is a small dimension; the planner
    broadcasts it when its measured size is under the broadcast threshold.
    """
    label = F.create_map(*[x for g, lab in arms.items() for x in (F.lit(g), F.lit(lab))])
    arm_campaigns = (campaigns.where(F.col("group_id").isin(*arms.keys()))
                     .select(F.col("id").alias("campaign_id"),
                             label[F.col("group_id")].alias("campaign_group")))
    # Only the columns used below travel through the latest-version shuffle.
    current = latest_version(clicks.select("sub_id", "version", "campaign_id", "date_key",
                                           "is_lead", "is_sale"), ["sub_id"], "version")
    test_clicks = (current.where((F.col("date_key") >= F.to_date(F.lit(start)))
                                 & (F.col("date_key") <= F.to_date(F.lit(end))))
                   .join(arm_campaigns, "campaign_id")
                   .select("sub_id", "campaign_group", "is_lead", "is_sale"))
    pairs = (conversions.join(arm_campaigns.select("campaign_id"), "campaign_id", "left_semi")
             .select("sub_id", F.col("sub_id_14").alias("gadid")).distinct())
    return (test_clicks.join(pairs, "sub_id")
            .groupBy("gadid", "campaign_group")
            .agg(F.max("is_lead").alias("is_lead"), F.max("is_sale").alias("is_sale")))


def campaign_arm_summary(outcomes: DataFrame) -> DataFrame:
    """People, leads, sales and their rates per experiment arm."""
    g = outcomes.groupBy("campaign_group").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("is_lead").cast("bigint").alias("leads"),
        F.sum("is_sale").cast("bigint").alias("sales"))
    return g.select("campaign_group", F.col("people").cast("bigint").alias("people"), "leads",
                    "sales", (F.col("leads") / F.col("people")).alias("lead_rate"),
                    (F.col("sales") / F.col("people")).alias("sale_rate"))


def eligible_devices(devices: DataFrame) -> DataFrame:
    """Current devices that are tagged, of type 1 and active."""
    cols = ["id", "version", "gadid", "tag", "country_name", "type", "active"]
    return latest_version(devices.select(*cols), ["id"], "version").where(
        F.col("tag").isNotNull() & (F.col("type") == 1) & (F.col("active") == F.lit(True)))


def contaminated_units(devices: DataFrame) -> DataFrame:
    """Advertising ids whose eligible devices carry more than one tag."""
    return (eligible_devices(devices).groupBy("gadid")
            .agg(F.count_distinct("tag").alias("tag_qty"))
            .where(F.col("tag_qty") > 1)
            .select("gadid", F.col("tag_qty").cast("bigint").alias("tag_qty")))


def push_filter(start: str = TEST_WEEK[0], end: str = TEST_WEEK[1]):
    return ((F.col("event_type") == PUSH_EVENT_TYPE) & (F.col("sub_1") == 1)
            & _date_in("created_at", start, end))


def exposure_counts(events: DataFrame, start: str = TEST_WEEK[0],
                    end: str = TEST_WEEK[1]) -> DataFrame:
    """Experiment pushes per device in the date range.

    A plain grouped count: each task counts its own rows per device before
    the shuffle, so a device producing a tenth of all events sends one
    partial count per task, not its rows.
    """
    return (events.where(push_filter(start, end))
            .groupBy("device_id").agg(F.count(F.lit(1)).cast("bigint").alias("push_qty")))


def exposed_devices(devices: DataFrame, events: DataFrame,
                    holdout_tag: str = HOLDOUT_TAG, start: str = TEST_WEEK[0],
                    end: str = TEST_WEEK[1]) -> DataFrame:
    """The devices of the push experiment with their push counts.

    Eligible, uncontaminated devices (a NULL gadid is never excluded) that got
    at least one push, plus holdout-tag devices that got none.  Devices
    without pushes read as 0 before the filter, so the holdout is kept.
    """
    eligible = eligible_devices(devices)
    contaminated = (eligible.groupBy("gadid").agg(F.count_distinct("tag").alias("n"))
                    .where(F.col("n") > 1).select("gadid"))
    clean = anti_join_not_null(eligible, contaminated, "gadid")
    counts = exposure_counts(events, start, end)
    joined = (clean.join(counts, clean["id"] == counts["device_id"], "left")
              .withColumn("push_qty", F.coalesce("push_qty", F.lit(0)).cast("bigint")))
    return joined.where((F.col("push_qty") > 0)
                        | ((F.col("tag") == holdout_tag) & (F.col("push_qty") == 0))).drop("device_id")


def exposed_population(devices: DataFrame, events: DataFrame,
                       holdout_tag: str = HOLDOUT_TAG, start: str = TEST_WEEK[0],
                       end: str = TEST_WEEK[1]) -> DataFrame:
    """Push experiment dataset: distinct (gadid, tag, country, push count) of :func:`exposed_devices`."""
    kept = exposed_devices(devices, events, holdout_tag, start, end)
    return kept.select("gadid", "tag", "country_name", "push_qty").distinct()


def tag_spans(devices: DataFrame) -> DataFrame:
    """Per device, the tag it carried from ``since`` until before ``until``, and its tag ``tag_now``.

    At any time the row with the greatest version among those updated so far
    counts, even if a lower version was updated later.  Each device also gets
    a span without a tag before its first update (``since`` NULL).
    """
    row = F.struct("version", "tag")
    past = Window.partitionBy("id").orderBy("updated_at", "version")
    known = devices.select(
        "id", "updated_at", F.max(row).over(past)["tag"].alias("tag"),
        F.lag("updated_at").over(past).isNull().alias("first"), F.lead("updated_at").over(past).alias("until"),
        F.max(row).over(Window.partitionBy("id"))["tag"].alias("tag_now"))
    span = F.struct(F.col("updated_at").alias("since"), "until", "tag")
    unknown = F.struct(F.lit(None).cast("timestamp").alias("since"), F.col("updated_at").alias("until"),
                       F.lit(None).cast("string").alias("tag"))
    return known.select("id", "tag_now", F.inline(F.when(F.col("first"), F.array(unknown, span)).otherwise(F.array(span))))


def pushes_by_tag_history(devices: DataFrame, events: DataFrame, start: str = TEST_WEEK[0],
                          end: str = TEST_WEEK[1]) -> DataFrame:
    """Experiment pushes by the device's tag when it was pushed and its tag now.

    Each push joins the one span of its device that holds its time, so no
    device's pushes are put in order; adaptive execution splits the rows of a
    device with very many pushes over several tasks.  Devices are counted
    from one row per device and pair of tags.
    """
    pushes = events.where(push_filter(start, end)).select("device_id", "created_at")
    spans = tag_spans(devices.select("id", "version", "tag", "updated_at").distinct())
    at = ((F.col("device_id") == F.col("id")) & (F.col("since").isNull() | (F.col("created_at") >= F.col("since")))
          & (F.col("until").isNull() | (F.col("created_at") < F.col("until"))))
    per_device = (pushes.join(spans, at, "left")
                  .groupBy(F.col("tag").alias("tag_at_push"), "tag_now", "device_id").agg(F.count("*").alias("n")))
    return per_device.groupBy("tag_at_push", "tag_now").agg(
        F.sum("n").alias("pushes"), F.count("*").alias("devices"))


def campaign_experiment_report(outcomes: DataFrame) -> DataFrame:
    """Significance tests between every two arms, for leads and for sales.

    People seen in more than one arm, and those without an advertising id, are
    left out.  P-values are corrected for the number of tests per outcome by
    Holm's method.  There are at most as many rows as pairs of arms, so the
    windows over them stay small.
    """
    people = (outcomes.where(F.trim("gadid") != "").groupBy("gadid")
              .agg(F.count("*").alias("arms"), F.first("campaign_group").alias("arm"),
                   F.max("is_lead").alias("is_lead"), F.max("is_sale").alias("is_sale"))
              .where("arms = 1"))
    totals = people.groupBy("arm").agg(F.count("*").alias("people"), F.count_if(F.col("is_lead") == 1).alias("lead"),
                                       F.count_if(F.col("is_sale") == 1).alias("sale"))
    arms = totals.select("arm", "people", F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.col(name).alias("reached")) for name in ("lead", "sale")])))
    one, two = (arms.select("outcome", *[F.col(c).alias(f"{c}_{k}") for c in ("arm", "people", "reached")]) for k in (1, 2))
    _, p_value = two_proportion_ztest("reached_2", "people_2", "reached_1", "people_1")
    pairs = one.join(two, "outcome").where("arm_1 < arm_2").select(
        "*", (F.col("reached_1") / F.col("people_1")).alias("rate_1"),
        (F.col("reached_2") / F.col("people_2")).alias("rate_2"), p_value.alias("p_value"))
    return holm_adjusted(pairs, ["arm_1", "arm_2"], family=["outcome"]).select(
        "outcome", "arm_1", "arm_2", "people_1", "people_2", "rate_1", "rate_2",
        (F.col("rate_2") - F.col("rate_1")).alias("difference"), "p_value", "p_adjusted")


def push_experiment_report(devices: DataFrame, events: DataFrame, holdout_tag: str = HOLDOUT_TAG,
                           before: tuple[str, str] = WEEK_BEFORE, during: tuple[str, str] = TEST_WEEK) -> DataFrame:
    """How much each tag's people changed their app use in the test week, against the holdout.

    Activity is every event but the pushes themselves.  Devices that share an
    advertising id are one person.  Events are summed up per device before
    they meet the devices, people per tag before tags are compared.
    """
    in_week = _date_in("created_at", *during)
    changes = (events.where((F.col("event_type") != PUSH_EVENT_TYPE) & (in_week | _date_in("created_at", *before)))
               .groupBy("device_id").agg(F.sum(F.when(in_week, 1).otherwise(-1)).alias("change")))
    single = F.when(F.col("gadid").isNull(), F.col("id")).alias("single")
    people = (exposed_devices(devices, events, holdout_tag, *during)
              .join(changes, F.col("id") == F.col("device_id"), "left")
              .groupBy("tag", "gadid", single).agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change")))
    tags = people.groupBy("tag").agg(F.count("*").alias("people"), F.avg("change").alias("mean_change"),
                                     F.var_samp("change").alias("variance"))
    holdout = tags.where(F.col("tag") == holdout_tag).agg(
        F.coalesce(F.max("people"), F.lit(0)).alias("people_holdout"), F.max("mean_change").alias("mean_change_holdout"),
        F.max("variance").alias("variance_holdout"))
    effect, lower, upper, p_value = difference_of_means(
        ("people", "mean_change", "variance"), ("people_holdout", "mean_change_holdout", "variance_holdout"))
    tests = tags.where(F.col("tag") != holdout_tag).crossJoin(F.broadcast(holdout)).select(
        "tag", "people", "people_holdout", "mean_change", "mean_change_holdout", effect.alias("effect"),
        lower.alias("effect_lower"), upper.alias("effect_upper"), p_value.alias("p_value"))
    return holm_adjusted(tests, ["tag"])
