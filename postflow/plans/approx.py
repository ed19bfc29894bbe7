"""Approximate reports with bounded memory per group: distinct users, top hashtags, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.operators.hashtags import carried_tags, post_tags
from postflow.plans import common


def approx_hashtag_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per (UTC day, hashtag) by HyperLogLog++ sketches (fixed size per group).

    Sketches merge map-side, so a hot hashtag reaches the final stage as one
    small sketch per task.
    """
    pairs = carried_tags(common.posts(spark, data_dir), day=tp.utc_date("created_at"), user_id=F.col("user.id"))
    return pairs.groupBy("day", "hashtag").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` hashtags on the most distinct posts, in one scan of the feed.

    Distinct (post, hashtag) pairs are counted per hashtag with map-side partial
    counts; the top ``k`` is taken with a bounded per-task heap
    (TakeOrderedAndProject), so no task holds more than ``k`` candidates.
    Counts here are exact, which satisfies any error bound on the estimate.
    """
    pairs = post_tags(common.posts(spark, data_dir)).distinct()
    counts = pairs.groupBy("hashtag").agg(F.count("*").alias("approx_posts"))
    top = counts.orderBy(F.col("approx_posts").desc(), F.col("hashtag")).limit(k)
    w = Window.orderBy(F.col("approx_posts").desc(), F.col("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "approx_posts")


def approx_follower_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p90 and p99 of author follower counts (rank error at most 1/accuracy of the day's rows)."""
    posts = common.posts(spark, data_dir).where(F.col("user.followers_count").isNotNull())
    q = F.percentile_approx("user.followers_count", [0.5, 0.9, 0.99], accuracy)
    out = posts.groupBy(tp.utc_date("created_at").alias("day")).agg(q.alias("__q"), F.count("*").alias("rows"))
    return out.select(
        "day", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"), "rows",
    )
