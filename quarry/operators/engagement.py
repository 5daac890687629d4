"""Engagement rankings over users and their posts.

``users`` has one row per user (``user_id`` and profile columns such as
``city``); ``posts`` has ``post_id``, the author's ``userId`` and ``likes``.
Rankings are computed over posts joined to known authors, so posts by
unknown users never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import range_number, top_k


def users_from_api(users: DataFrame) -> DataFrame:
    """Flatten API user records (nested address) to ``user_id, city``."""
    return users.select(F.col("id").cast("bigint").alias("user_id"),
                        F.col("address.city").alias("city"))


def posts_from_api(posts: DataFrame) -> DataFrame:
    """API post records to ``post_id, userId, likes`` (likes from reactions)."""
    likes = F.col("reactions")["likes"]
    return posts.select(F.col("id").cast("bigint").alias("post_id"),
                        F.col("userId").cast("bigint").alias("userId"),
                        likes.cast("bigint").alias("likes"))


def posts_with_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post with its author's city; posts by unknown users drop out."""
    return (posts.join(users, posts["userId"] == users["user_id"])
            .select("post_id", "user_id", "likes", "city"))


def segment_posts(posts: DataFrame, users: DataFrame, key: str, value) -> DataFrame:
    """Posts written by users whose ``key`` equals ``value`` (exact match)."""
    chosen = users.where(F.col(key) == F.lit(value)).select("user_id")
    return (posts.join(chosen, posts["userId"] == chosen["user_id"], "left_semi")
            .select("post_id", F.col("userId").alias("user_id"), "likes"))


def top_posts(joined: DataFrame, k: int = 10) -> DataFrame:
    return top_k(joined, [F.col("likes").desc_nulls_last(), F.col("post_id").asc()], k) \
        .select("post_id", "likes")


def top_authors(joined: DataFrame, k: int = 10) -> DataFrame:
    totals = joined.groupBy("user_id").agg(F.sum("likes").alias("total_likes"))
    return top_k(totals, [F.col("total_likes").desc_nulls_last(), F.col("user_id").asc()], k)


def posts_per_author(joined: DataFrame) -> DataFrame:
    return joined.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("posts_count"))


def avg_likes_per_author(joined: DataFrame) -> DataFrame:
    return joined.groupBy("user_id").agg(F.avg("likes").alias("avg_likes"))


def inactive_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    authors = posts.select(F.col("userId").alias("user_id")).where(F.col("user_id").isNotNull())
    return users.select("user_id").join(authors, "user_id", "left_anti")


def top_cities(joined: DataFrame, k: int = 3) -> DataFrame:
    totals = joined.groupBy("city").agg(F.sum("likes").alias("total_likes"))
    return top_k(totals, [F.col("total_likes").desc_nulls_last(), F.col("city").asc_nulls_last()], k)


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact lower quantiles: the smallest value v with share(x <= v) >= p.

    Values are counted per distinct value and split into ranges, and running
    counts are taken inside each range plus the (small) per-range offsets, so no task ever sorts all values.
    """
    g = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    g = g.withColumn("_b", range_number(g, "v"))
    tot = g.groupBy("_b").agg(F.sum("c").alias("_bc"))
    # One row per range: the global window and the broadcast are bounded.
    off = tot.select("_b", F.coalesce(F.sum("_bc").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy()).alias("_n"))
    w = Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = g.join(F.broadcast(off), "_b").withColumn("_cum", F.col("_off") + F.sum("c").over(w))
    row = cum.agg(*[F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col("v"))).alias(f"q{i}")
                    for i, p in enumerate(probs)]).first()
    return [row[f"q{i}"] for i in range(len(probs))]


def iqr_outliers(df: DataFrame, col: str = "avg_likes", k: float = 1.5, floor: float = 0.0,
                 exact: bool = False, relative_error: float = 0.001) -> DataFrame:
    """Rows at or above Q3 + k IQR, or at or below max(floor, Q1 - k IQR).

    Quartiles are approximate (rank error ``relative_error`` x n) unless
    ``exact``.  The two quartiles are the only values brought to the driver;
    the flagging filter then runs on the executors.
    """
    rows = df.where(F.col(col).isNotNull())
    if exact:
        q1, q3 = exact_quantiles(rows, col, [0.25, 0.75])
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        q = rows.agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("q")).first()["q"]
        q1, q3 = (q or [None, None])
    if q1 is None or q3 is None:
        return rows.limit(0)
    iqr = q3 - q1
    upper, lower = q3 + k * iqr, max(floor, q1 - k * iqr)
    return rows.where((F.col(col) >= F.lit(upper)) | (F.col(col) <= F.lit(lower)))
