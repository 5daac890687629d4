"""Advertising returns per country and media source.

``channel_economics`` sums spend, subscribers and expected 12-month revenue
per (country, source).  ``channel_matrix`` lays the six metrics of each source
side by side per country; every other report here reads that matrix, which
has one row per country and is therefore small whatever the raw volume.
ROI is revenue over spend, so break-even is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_decimal_comma, safe_ratio
from quarry.operators.relational import top_k

SOURCES = ("net_alpha", "net_beta", "net_gamma")
METRICS = ("spend_usd", "subscribers", "revenue", "ROI", "CPI", "ARPU")


def ad_spend_parse(raw: DataFrame) -> DataFrame:
    """Typed ad spend rows: decimal-comma amounts to ``decimal(18,2)``.

    ``country_code`` stays text exactly as given (``NA`` is Namibia); null,
    empty or unreadable amounts become NULL.
    """
    return raw.select(
        "row_id", "report_date", "country_code", "media_source",
        parse_decimal_comma("spend_usd").alias("spend_usd"),
        "subscribers",
        parse_decimal_comma("erevenue_12month_usd").alias("erevenue_12month_usd"))


def channel_economics(ads: DataFrame) -> DataFrame:
    """Per (country_code, media_source): sums, ROI, CPI and ARPU (0 on a zero divisor).

    ``ads`` is the parsed table; missing amounts and subscribers count as 0.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    g = (ads.groupBy("country_code", "media_source")
         .agg(F.sum(F.coalesce("spend_usd", zero)).alias("spend_usd"),
              F.sum(F.coalesce("subscribers", F.lit(0))).alias("subscribers"),
              F.sum(F.coalesce("erevenue_12month_usd", zero)).alias("revenue")))
    return g.select(
        "country_code", "media_source",
        F.col("spend_usd").cast("decimal(28,2)").alias("spend_usd"),
        F.col("subscribers").cast("bigint").alias("subscribers"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        safe_ratio("revenue", "spend_usd", 0.0).alias("ROI"),
        safe_ratio("spend_usd", "subscribers", 0.0).alias("CPI"),
        safe_ratio("revenue", "subscribers", 0.0).alias("ARPU"))


def channel_matrix(cells: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """One row per country: ``<metric>_<source>`` for the six metrics, plus total_spend.

    A country without rows for a source gets 0 in that source's columns.
    Rows of other sources are ignored.
    """
    rows = cells.where(F.col("media_source").isin(*sources))
    aggs = []
    for m in METRICS:
        for s in sources:
            aggs.append(F.coalesce(F.max(F.when(F.col("media_source") == s, F.col(m))),
                                   F.lit(0)).cast("double").alias(f"{m}_{s}"))
    out = rows.groupBy("country_code").agg(*aggs)
    total = sum((F.col(f"spend_usd_{s}") for s in sources), F.lit(0.0))
    return out.withColumn("total_spend", total)


def _roi_cols(sources):
    return [F.col(f"ROI_{s}") for s in sources]


def unprofitable_flag(sources: Sequence[str] = SOURCES):
    """Positive spend and ROI below 1 in every source."""
    cond = F.col("total_spend") > 0
    for c in _roi_cols(sources):
        cond = cond & (c < 1)
    return cond


def unprofitable_markets(matrix: DataFrame, k: int = 10,
                         sources: Sequence[str] = SOURCES) -> DataFrame:
    """The k biggest-spending countries below break-even in every source."""
    flagged = matrix.where(unprofitable_flag(sources))
    top = top_k(flagged, [F.col("total_spend").desc(), F.col("country_code").asc_nulls_last()], k)
    return top.select("country_code", "total_spend", *[f"ROI_{s}" for s in sources])


def viable_markets(matrix: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Countries that are not unprofitable (including those with no spend)."""
    return matrix.where(~unprofitable_flag(sources))


def viable_market_totals(matrix: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Spend, revenue and subscribers over viable countries, against break-even."""
    v = viable_markets(matrix, sources)
    rev = sum((F.col(f"revenue_{s}") for s in sources), F.lit(0.0))
    subs = sum((F.col(f"subscribers_{s}") for s in sources), F.lit(0.0))
    out = v.agg(F.count(F.lit(1)).cast("bigint").alias("countries"),
                F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"),
                F.coalesce(F.sum(rev), F.lit(0.0)).alias("total_revenue"),
                F.coalesce(F.sum(subs), F.lit(0.0)).alias("total_subscribers"))
    return out.select("*", safe_ratio("total_revenue", "total_spend", 0.0).alias("roi"),
                      (F.col("total_revenue") > F.col("total_spend")).alias("above_break_even"))


def top_spend_breakdown(matrix: DataFrame, k: int = 10,
                        sources: Sequence[str] = SOURCES) -> DataFrame:
    """Spend per source for the k countries with the largest total spend."""
    top = top_k(matrix, [F.col("total_spend").desc(), F.col("country_code").asc_nulls_last()], k)
    # At most k rows remain, so a single-partition window is harmless here.
    ranked = top.withColumn("spend_rank", F.row_number().over(
        Window.orderBy(F.col("total_spend").desc(), F.col("country_code").asc_nulls_last())))
    long = ranked.select(
        "country_code", "total_spend", "spend_rank",
        F.explode(F.array(*[F.struct(F.lit(s).alias("media_source"),
                                     F.col(f"spend_usd_{s}").alias("spend_usd"))
                            for s in sources])).alias("_p"))
    return long.select("country_code", "_p.media_source", "_p.spend_usd", "total_spend",
                       F.col("spend_rank").cast("int").alias("spend_rank"))


def channel_averages(matrix: DataFrame, sources: Sequence[str] = SOURCES,
                     metrics: Sequence[str] = ("ARPU", "CPI", "ROI")) -> DataFrame:
    """Unweighted mean per (source, metric) over viable countries, zeros skipped."""
    v = viable_markets(matrix, sources)
    aggs = [F.avg(F.nullif(F.col(f"{m}_{s}"), F.lit(0.0))).alias(f"{m}_{s}")
            for s in sources for m in metrics]
    wide = v.agg(*aggs)
    pairs = [F.struct(F.lit(s).alias("media_source"), F.lit(m).alias("metric"),
                      F.col(f"{m}_{s}").alias("value")) for s in sources for m in metrics]
    return wide.select(F.inline(F.array(*pairs)))


def high_value_markets(matrix: DataFrame, min_spend: float = 1000.0, k: int = 10,
                       sources: Sequence[str] = SOURCES) -> DataFrame:
    """Top k countries spending above ``min_spend`` by mean ARPU across sources.

    Zeros count in the mean, so a missing source pulls it down.
    """
    avg = sum((F.col(f"ARPU_{s}") for s in sources), F.lit(0.0)) / F.lit(float(len(sources)))
    rows = matrix.where(F.col("total_spend") > min_spend).withColumn("avg_arpu", avg)
    return top_k(rows, [F.col("avg_arpu").desc(), F.col("country_code").asc_nulls_last()],
                 k).select("country_code", "avg_arpu", "total_spend")


def budget_recommendation(matrix: DataFrame, share: float = 0.5,
                          sources: Sequence[str] = SOURCES) -> DataFrame:
    """Budget action per country; the first matching rule wins.

    * ``withdraw``: every source's ROI is below 1 (also when nothing was spent);
    * ``shift``: some ROI is strictly between 0 and 1 and some ROI is above 1;
    * ``optimize``: a source holding at least ``share`` of the spend has an ROI
      below the best source's ROI;
    * ``ok`` otherwise.
    """
    rois = _roi_cols(sources)
    all_below = F.lit(True)
    some_weak = F.lit(False)
    some_good = F.lit(False)
    for r in rois:
        all_below = all_below & (r < 1)
        some_weak = some_weak | ((r > 0) & (r < 1))
        some_good = some_good | (r > 1)
    best = F.greatest(*rois)
    heavy_not_best = F.lit(False)
    for s in sources:
        heavy_not_best = heavy_not_best | (
            (F.try_divide(F.col(f"spend_usd_{s}"), F.col("total_spend")) >= share)
            & (F.col(f"ROI_{s}") < best))
    optimize = (F.col("total_spend") > 0) & heavy_not_best
    label = (F.when(all_below, "withdraw")
             .when(some_weak & some_good, "shift")
             .when(optimize, "optimize")
             .otherwise("ok"))
    return matrix.select("country_code", "total_spend", *[f"ROI_{s}" for s in sources],
                         label.alias("recommendation"))


def budget_increase_forecast(ads: DataFrame, growth: float = 0.2) -> DataFrame:
    """Return on ad spend of each country and media source if its budget grows by the share ``growth``.

    Revenue is taken to follow a power of spend.  The power, ``elasticity``, is
    the slope of log revenue on log spend over the days that have both; under
    1, each further dollar brings in less than the one before.  Days are summed
    up first, and everything else comes from running sums over them.
    """
    if growth <= 0:
        raise ValueError("growth must be above 0")
    zero = F.lit(0).cast("decimal(18,2)")
    daily = ads.groupBy("country_code", "media_source", "report_date").agg(
        F.sum(F.coalesce("spend_usd", zero)).alias("spend"), F.sum(F.coalesce("erevenue_12month_usd", zero)).alias("revenue"))
    both = (F.col("spend") > 0) & (F.col("revenue") > 0)
    x, y = (F.when(both, F.log(F.col(c).cast("double"))) for c in ("spend", "revenue"))
    sources = daily.groupBy("country_code", "media_source").agg(
        safe_ratio(F.sum("revenue"), F.sum("spend"), 0.0).alias("ROI"), F.count_if(both).alias("days"),
        (F.min(F.when(both, F.col("spend"))) < F.max(F.when(both, F.col("spend")))).alias("varies"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"))
    slope = F.when((F.col("days") > 2) & F.col("varies"), F.try_divide("sxy", "sxx"))
    unexplained = F.greatest(F.col("syy") - F.col("elasticity") * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(F.try_divide(F.try_divide(unexplained, F.col("days") - 2), F.col("sxx")))
    added = lambda power: F.col("ROI") * (F.pow(F.lit(1 + growth), power) - 1) / growth
    power = F.col("elasticity")
    return sources.withColumn("elasticity", slope).select(
        "country_code", "media_source", "ROI",
        (F.col("ROI") == F.max("ROI").over(Window.partitionBy("country_code"))).alias("best_source"), "days", "elasticity",
        (F.col("ROI") * F.pow(F.lit(1 + growth), power - 1)).alias("roi_forecast"), added(power).alias("added_return"),
        added(power - 1.96 * error).alias("added_return_lower"), added(power + 1.96 * error).alias("added_return_upper"))
