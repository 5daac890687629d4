"""Engagement jobs over landed users and posts tables.

The jobs take the two frames (or read them from landed Parquet), so the
same code runs on API data landed by :mod:`quarry.sources.paged_api` or on
any other users/posts source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import engagement as eng
from quarry.sources.files import write_report

REPORTS = ("posts_per_user", "avg_likes_per_user", "users_without_posts", "likes_by_city",
           "anomalies")


def engagement_reports(spark: SparkSession, posts: DataFrame, users: DataFrame,
                       target: str) -> DataFrame:
    """Write five CSV folders (with header) and return rows written per folder.

    The post/author join is kept (memory, spilling to disk) because four of
    the reports read it.
    """
    joined = eng.posts_with_authors(posts, users).persist()
    try:
        avg = eng.avg_likes_per_author(joined)
        outputs = {
            "posts_per_user": eng.posts_per_author(joined),
            "avg_likes_per_user": avg,
            "users_without_posts": eng.inactive_users(users, posts),
            "likes_by_city": eng.top_cities(joined),
            "anomalies": eng.iqr_outliers(avg),
        }
        counts = []
        for name, df in outputs.items():
            path = write_report(df, f"{target}/{name}", fmt="csv")
            counts.append((name, spark.read.option("header", "true").csv(path).count()))
    finally:
        joined.unpersist()
    return spark.createDataFrame(counts, "output string, row_count bigint")
