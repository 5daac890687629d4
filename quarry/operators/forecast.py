"""Saturating-growth forecast of cumulative LTV per cohort.

Per cohort the curve is logistic between 0 and ``cap = cap_factor * last y``:
``y(t) = cap / (1 + exp(-(a + b t)))`` with ``t`` in days since the cohort's
first point.  It is fitted by least squares on the logit scale,
``ln(y / (cap - y)) = a + b t``, which is a grouped linear regression: every
cohort is one group of ``regr_slope``/``regr_intercept`` aggregates, so any
number of cohorts fit in one pass with no Python.  The slope is floored at 0
so forecasts never fall.  The 80% band is the regression's prediction
interval on the logit scale mapped through the same curve; it needs at least
three fitted points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import months_crossed, safe_ratio

Z80 = 1.2815515655446004  # two-sided 80% standard normal quantile


def _future_rows(fit: DataFrame, params: list[str], horizon: int) -> DataFrame:
    """``horizon`` month ends per cohort, from the end of its last observed month."""
    months = fit.select("_k", "_t0", "_last_ds", *params,
                        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i"))
    ds = F.last_day(F.add_months(F.col("_last_ds"), F.col("_i")))
    return months.select("_k", ds.alias("ds"), F.lit(None).cast("double").alias("y"),
                         F.lit(True).alias("is_forecast"),
                         F.datediff(ds, F.col("_t0")).cast("double").alias("_t"), *params)


PARAMETERS = ["_n", "_tbar", "_sxx", "_b", "_a", "_s", "_cap"]


def _points(curve: DataFrame, key: str, ds: str, y: str, cap_factor: float) -> DataFrame:
    """History rows with their cohort's first and last date and capacity.

    These come from a window over the cohort's few rows, so the curve is read once.
    """
    per = Window.partitionBy("_k")
    hist = curve.select(F.col(key).alias("_k"), F.col(ds).cast("date").alias("ds"),
                        F.col(y).cast("double").alias("y"))
    pts = hist.select(
        "*", F.min("ds").over(per).alias("_t0"), F.max("ds").over(per).alias("_last_ds"),
        (F.lit(cap_factor) * F.max_by("y", "ds").over(per)).alias("_cap"))
    return pts.withColumn("_t", F.datediff("ds", "_t0").cast("double"))


def _fit(pts: DataFrame) -> DataFrame:
    """One row of ``PARAMETERS`` per cohort, with its first and last date."""
    usable = (F.col("y") > 0) & (F.col("y") < F.col("_cap"))
    pts = pts.withColumn("_z", F.when(usable, F.log(F.col("y") / (F.col("_cap") - F.col("y")))))
    fit = pts.groupBy("_k").agg(
        F.first("_t0").alias("_t0"), F.first("_cap").alias("_cap"),
        F.first("_last_ds").alias("_last_ds"),
        F.count("_z").alias("_n"),
        F.regr_slope("_z", "_t").alias("_b0"),
        F.regr_intercept("_z", "_t").alias("_a0"),
        F.avg(F.when(F.col("_z").isNotNull(), F.col("_t"))).alias("_tbar"),
        F.avg("_z").alias("_zbar"),
        F.regr_sxx("_z", "_t").alias("_sxx"),
        F.regr_syy("_z", "_t").alias("_syy"),
        F.regr_sxy("_z", "_t").alias("_sxy"))
    # Floor the slope at 0; with a flat slope the intercept is the mean logit.
    b = F.greatest(F.coalesce(F.col("_b0"), F.lit(0.0)), F.lit(0.0))
    a = F.when(F.coalesce(F.col("_b0"), F.lit(0.0)) > 0, F.col("_a0")).otherwise(F.col("_zbar"))
    fit = fit.select("_k", "_t0", "_cap", "_last_ds", "_n", "_tbar", "_sxx", b.alias("_b"),
                     a.alias("_a"), "_syy", "_sxy", "_zbar")
    # Residual sum of squares of the fitted (possibly floored) line.
    sse = (F.col("_syy") - F.lit(2.0) * F.col("_b") * F.col("_sxy")
           + F.col("_b") * F.col("_b") * F.col("_sxx")
           + F.col("_n") * F.pow(F.col("_zbar") - F.col("_a") - F.col("_b") * F.col("_tbar"), 2))
    return fit.withColumn("_s", F.when(F.col("_n") >= 3, F.sqrt(F.greatest(
        sse / (F.col("_n") - F.lit(2.0)), F.lit(0.0)))))


def _estimates(z: float) -> list[Column]:
    """``yhat`` with its interval, for rows with a time ``_t`` and their cohort's ``PARAMETERS``."""
    zhat = F.col("_a") + F.col("_b") * F.col("_t")
    se = F.col("_s") * F.sqrt(F.lit(1.0) + F.lit(1.0) / F.col("_n")
                              + F.when(F.col("_sxx") > 0,
                                       F.pow(F.col("_t") - F.col("_tbar"), 2) / F.col("_sxx"))
                              .otherwise(F.lit(0.0)))
    cap = F.col("_cap")

    def curve_at(zc):
        return F.when(cap > 0, cap / (F.lit(1.0) + F.exp(-zc)))

    # A cohort with no usable point (every y at or below 0) stays flat at 0.
    yhat = F.when(F.col("_n") > 0, curve_at(zhat)).otherwise(F.lit(0.0))
    return [yhat.alias("yhat"), curve_at(zhat - F.lit(z) * se).alias("yhat_lower"),
            curve_at(zhat + F.lit(z) * se).alias("yhat_upper")]


def ltv_forecast(curve: DataFrame, key: str = "cohort_date", ds: str = "event_date",
                 y: str = "cumulative_ltv", horizon: int = 6,
                 cap_factor: float = 1.03, z: float = Z80) -> DataFrame:
    """History fit plus ``horizon`` month-end forecasts per cohort.

    Output: cohort key, ``ds``, ``is_forecast``, ``y`` (NULL for forecasts),
    ``yhat``, ``yhat_lower``, ``yhat_upper``.  Future rows are the end of the
    last observed month and the following month ends.
    """
    pts = _points(curve, key, ds, y, cap_factor)
    fit = _fit(pts)
    future = _future_rows(fit, PARAMETERS, horizon)
    history = pts.select("_k", "ds", "y", F.lit(False).alias("is_forecast"), "_t") \
        .join(fit.select("_k", *PARAMETERS), "_k")
    return history.unionByName(future).select(F.col("_k").alias(key), "ds", "is_forecast", "y", *_estimates(z))


def ltv_forecast_backtest(curve: DataFrame, held_back: int = 6, cap_factor: float = 1.03, z: float = Z80) -> DataFrame:
    """Fit each cohort without the latest ``held_back`` calendar months and compare the curve with what followed.

    Cohorts that began within those months have nothing to fit and drop out.
    """
    latest = curve.agg(F.add_months(F.trunc(F.max("event_date"), "month"), 1 - held_back).alias("_from"))
    rows = curve.crossJoin(F.broadcast(latest))
    fit = _fit(_points(rows.where("event_date < _from"), "cohort_date", "event_date", "cumulative_ltv", cap_factor))
    later = rows.where("event_date >= _from").join(fit.withColumnRenamed("_k", "cohort_date"), "cohort_date").withColumn(
        "_t", F.datediff("event_date", "_t0").cast("double"))
    return later.select("cohort_date", "event_date", months_crossed("_last_ds", "event_date").cast("int").alias("months_ahead"),
                        "cumulative_ltv", *_estimates(z)).withColumn(
        "pct_error", 100 * safe_ratio(F.col("yhat") - F.col("cumulative_ltv"), "cumulative_ltv"))
