"""Relational building blocks used across the domain operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import col_of


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep each key's row with the greatest ``version`` (a replacing table).

    Rows equal in key and version are identical copies, so any one of them is
    the answer.  This is written as a grouped ``max_by`` over a struct of the
    remaining columns rather than a window: the aggregate is computed
    partially before the shuffle, so a key with millions of versions (a hot
    click or device) never has to be sorted as one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    out = (df.groupBy(*keys)
           .agg(F.max_by(packed, F.col(version)).alias("_latest")))
    return out.select(*[F.col(k) for k in keys],
                      *[F.col("_latest")[c].alias(c) for c in others]).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (top-k is the feature here).

    Spark plans ``orderBy(...).limit(k)`` as ``TakeOrderedAndProject``: each
    task keeps its own k best rows, so only k rows per task are shuffled.
    """
    return df.orderBy(*order).limit(k)


def anti_join_not_null(df: DataFrame, other: DataFrame, key: str,
                       other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not among the non-null keys of ``other``.

    A NOT IN over a subquery that contains NULL returns nothing in SQL; this
    drops the NULLs first and then anti-joins, which is what is meant.  Rows
    of ``df`` with a NULL key can never match, so they skip the join: a NULL
    key shared by many rows would otherwise land in one join partition.
    """
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    matched = df.where(F.col(key).isNotNull()).join(keys, F.col(key) == keys["_k"], "left_anti")
    return matched.unionByName(df.where(F.col(key).isNull()))


def unpivot_long(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                 name_col: str, value_col: str) -> DataFrame:
    """Wide to long, one row per id row and value column, NULLs kept."""
    return df.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def pivot_wide(df: DataFrame, index: Sequence[str], pivot_col: str,
               values: Sequence[str], metrics: Sequence[str],
               fill: float | None = 0.0) -> DataFrame:
    """Pivot several metrics over known values, naming columns ``<metric>_<value>``.

    The pivot values are given explicitly so Spark does not run an extra job
    to discover them; the grouping is a single shuffle on ``index``.
    """
    aggs = []
    for m in metrics:
        for v in values:
            aggs.append(F.sum(F.when(F.col(pivot_col) == F.lit(v), F.col(m)))
                        .cast("double").alias(f"{m}_{v}"))
    out = df.groupBy(*index).agg(*aggs)
    if fill is not None:
        out = out.fillna(fill, subset=[f"{m}_{v}" for m in metrics for v in values])
    return out


def dense_rank_desc(df: DataFrame, by: str, out: str, eligible: Column | None = None,
                    tie: Sequence[str] = ()) -> DataFrame:
    """Global dense rank by ``by`` descending; rows not ``eligible`` get NULL.

    Meant for already-aggregated, small inputs (one row per entity), where a
    single-partition window is harmless.
    """
    cond = eligible if eligible is not None else F.col(by).isNotNull()
    w = Window.partitionBy(cond).orderBy(F.col(by).desc_nulls_last(), *tie)
    return df.withColumn(out, F.when(cond, F.dense_rank().over(w)).cast("int"))


def normalize_missing(df: DataFrame, cols: Sequence[str], sentinels: Sequence = ()) -> DataFrame:
    """NULL for NaN, infinities and the given sentinel values (e.g. '-')."""
    out = df
    types = dict(df.dtypes)
    for c in cols:
        v = F.col(c)
        bad = F.lit(False)
        if types[c] in ("double", "float"):
            bad = F.isnan(v) | v.isin(float("inf"), float("-inf"))
        text = types[c] == "string"
        same_kind = [x for x in sentinels if isinstance(x, str) == text]
        if same_kind:
            bad = bad | v.isin(*same_kind)
        out = out.withColumn(c, F.when(bad, None).otherwise(v))
    return out


def case_label(col, mapping: dict, default=None) -> Column:
    """CASE from code to label; codes not in ``mapping`` give ``default`` (NULL)."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col_of(col) == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col_of(col) == F.lit(code), F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def filter_between(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose timestamp falls on a date from ``start`` to ``end`` inclusive.

    Written as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters.
    """
    return df.where((F.col(col) >= F.to_timestamp(F.lit(start)))
                    & (F.col(col) < F.to_timestamp(F.date_add(F.to_date(F.lit(end)), 1))))


def join_left_default(left: DataFrame, right: DataFrame, on, defaults: dict) -> DataFrame:
    """Left join whose unmatched right-side values read as the given defaults."""
    out = left.join(right, on, "left")
    for c, v in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def except_rows(df: DataFrame, subset: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``subset`` (complement by row identity)."""
    return df.join(subset.select(*keys).distinct(), list(keys), "left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name (missing columns are NULL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register ``df`` as a temporary view; optionally run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query) if query else df


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], sums: dict[str, Column],
                 part: Column) -> DataFrame:
    """Running sums per ``keys`` in ``order``, current row included.

    ``part`` cuts a key's rows into consecutive parts, numbered in the same
    order.  Each part is summed first and gives the next ones their start, so
    rows are ordered only within a part and a very large key is spread over
    many tasks.  Keys must not be NULL.
    """
    rows = df.withColumns({"_part": part} | {f"_add_{name}": value for name, value in sums.items()})
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_part").agg(*[F.sum(f"_add_{name}").alias(f"_sum_{name}") for name in sums]).select(
        *keys, "_part", *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_start_{name}") for name in sums])
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, [*keys, "_part"]).select(
        *df.columns, *[(F.col(f"_start_{name}") + F.sum(f"_add_{name}").over(within)).alias(name) for name in sums])


def range_number(df: DataFrame, col: str) -> Column:
    """Which of several ranges of about equally many rows a value lies in, lowest first.

    There are as many ranges as the session has shuffle partitions, so that work
    done range by range is spread over the cluster.  Equal values share a range; null lies in the first.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.percentile_approx(col, [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0]
    cuts = sorted(set(found or []))

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(col) > cuts[middle], between(middle + 1, high)).otherwise(between(low, middle))

    return between(0, len(cuts))
