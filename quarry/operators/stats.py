"""Statistical comparisons of two proportions, as column expressions and
distributed sums.

* :func:`two_proportion_ztest` -- pooled two-sided z-test.
* :func:`beta_prob_greater` -- exact probability that a Beta(a_t, b_t) draw
  exceeds an independent Beta(a_c, b_c) draw, for integer parameters:

      P = sum_{i=0}^{a_t-1} B(a_c+i, b_c+b_t) / ((b_t+i) B(1+i, b_t) B(a_c, b_c))

  Each term is independent of the others (it uses log-gamma, not a
  recurrence), so the sum is an ordinary grouped ``sum`` over exploded term
  rows.  The terms are generated in two levels (chunks, then indices within
  a chunk) so that no single row ever holds a huge array and the work spreads
  over tasks however many buyers an arm has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import col_of, normal_two_sided_p

# Lanczos approximation (g = 7, nine coefficients) of the gamma function.
_LANCZOS_G = 7.0
_LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028,
            771.32342877765313, -176.61502916214059, 12.507343278686905,
            -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7)


def log_gamma(x) -> Column:
    """ln Gamma(x) for x >= 0.5, relative error around 1e-15."""
    xm1 = col_of(x).cast("double") - F.lit(1.0)
    series = F.lit(_LANCZOS[0])
    for k, coef in enumerate(_LANCZOS[1:], start=1):
        series = series + F.lit(coef) / (xm1 + F.lit(float(k)))
    t = xm1 + F.lit(_LANCZOS_G + 0.5)
    return (F.lit(0.5 * math.log(2 * math.pi)) + (xm1 + F.lit(0.5)) * F.log(t) - t
            + F.log(series))


def log_beta(a, b) -> Column:
    return log_gamma(a) + log_gamma(b) - log_gamma(col_of(a) + col_of(b))


def two_proportion_ztest(xt, nt, xc, nc) -> tuple[Column, Column]:
    """Pooled two-sided z-test of x_t/n_t against x_c/n_c: (z, p-value).

    NULL when either arm is empty or the pooled rate is 0 or 1.
    """
    xt, nt, xc, nc = (col_of(c).cast("double") for c in (xt, nt, xc, nc))
    pooled = F.try_divide(xt + xc, nt + nc)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / nt + F.lit(1.0) / nc))
    ok = (nt > 0) & (nc > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(ok, (xt / nt - xc / nc) / se)
    return z, F.when(ok, normal_two_sided_p(z))


def difference_of_means(test: tuple, control: tuple) -> tuple[Column, Column, Column, Column]:
    """Compare two arms given as (count, mean, sample variance): delta, its 95 % bounds and the two-sided p-value.

    The bounds and the p-value are NULL when an arm has fewer than two members,
    the p-value also when no member differs from its arm's mean.
    """
    (n_t, mean_t, var_t), (n_c, mean_c, var_c) = ([col_of(c) for c in arm] for arm in (test, control))
    error = F.when((n_t > 1) & (n_c > 1), F.sqrt(F.try_divide(var_t, n_t) + F.try_divide(var_c, n_c)))
    delta = mean_t - mean_c
    return delta, delta - 1.96 * error, delta + 1.96 * error, normal_two_sided_p(F.try_divide(delta, error))


def holm_adjusted(tests: DataFrame, keys: list[str], family: list[str] | None = None,
                  p_value: str = "p_value", out: str = "p_adjusted") -> DataFrame:
    """Add p-values corrected for the number of tests per ``family`` by Holm's method; NULL stays NULL.

    ``keys`` put tests of equal p-value in order.  For summaries with few rows
    a family, such as one per arm: a family is ordered in one task.
    """
    whole = Window.partitionBy(*(family or []))
    ascending = whole.orderBy(F.col(p_value).asc_nulls_last(), *keys)
    scaled = tests.withColumn(out, (F.count(p_value).over(whole) - F.row_number().over(ascending) + 1) * F.col(p_value))
    return scaled.withColumn(out, F.when(F.col(p_value).isNotNull(), F.least(F.max(out).over(ascending), F.lit(1.0))))


def clip_probability(c) -> Column:
    """Clamp a summed probability into [0, 1] (rounding can overshoot slightly)."""
    v = col_of(c)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))


def beta_prob_greater(df: DataFrame, key: str, at: str, bt: str, ac: str, bc: str,
                      out: str = "prob", chunk: int = 4096) -> DataFrame:
    """Per ``key``: exact P(Beta(at, bt) > Beta(ac, bc)) for integer parameters.

    Rows with any NULL parameter get a NULL probability.  ``df`` has one row
    per key (e.g. one per promotion); the result has the same keys.
    """
    sums = beta_prob_sums(df, key, at, bt, ac, bc, out, chunk)
    return df.select(key).join(sums.select(key, clip_probability(out).alias(out)), key, "left")


def beta_prob_sums(df: DataFrame, key: str, at: str, bt: str, ac: str, bc: str,
                   out: str = "prob", chunk: int = 4096) -> DataFrame:
    """The unclipped term sums of :func:`beta_prob_greater`, for keys with valid parameters."""
    params = df.select(key, *[col_of(c).cast("long").alias(c) for c in (at, bt, ac, bc)])
    valid = params.where(F.col(at).isNotNull() & F.col(bt).isNotNull()
                         & F.col(ac).isNotNull() & F.col(bc).isNotNull() & (F.col(at) > 0))
    b_t, a_c, b_c = (F.col(c).cast("double") for c in (bt, ac, bc))
    # What all terms of a key have in common is computed once per key.
    valid = valid.withColumn("_common", log_gamma(b_c + b_t) - log_gamma(b_t) - log_beta(a_c, b_c))
    n_chunks = ((F.col(at) + F.lit(chunk - 1)) / F.lit(chunk)).cast("long")
    chunks = valid.select("*", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_c"))
    # Spread the chunk rows over tasks before the inner explode.  Adaptive execution
    # merges such small rows into one task unless the number of partitions is stated.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(tasks, F.col(key), F.col("_c"))
    lo = F.col("_c") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk - 1), F.col(at) - 1)
    terms = chunks.select("*", F.explode(F.sequence(lo, hi)).alias("_i"))
    i = F.col("_i").cast("double")
    log_term = (F.col("_common") + log_gamma(a_c + i) - log_gamma(a_c + b_c + b_t + i)
                + log_gamma(b_t + i) - log_gamma(i + F.lit(1.0)))
    return terms.groupBy(key).agg(F.sum(F.exp(log_term)).alias(out))
