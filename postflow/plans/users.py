"""Account reports: latest profile, profile history, top accounts, activity, cohorts, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import lower_tags
from postflow.functions.text import trim_white
from postflow.operators.snapshots import latest_rows
from postflow.plans import common
from postflow.session import run_dir, unique_name
from postflow.sources import tables


def _with_user(spark, data_dir) -> DataFrame:
    return common.posts(spark, data_dir).where(F.col("user").isNotNull() & F.col("user.id").isNotNull())


def _newest_first() -> F.Column:
    """Order of a user's rows: the newest post wins, then the later snapshot of it."""
    return F.struct("created_at", "id", "received_at")


def user_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per account from its newest row, with its distinct posts and posting span.

    Every aggregate combines map-side, so an account that writes a large share
    of all rows still reaches the final stage as one partial row per task.
    """
    u = F.col("user")
    profile = F.struct(
        u["name"].alias("name"), u["location"].alias("location"), u["followers_count"].alias("followers_count"),
        u["verified"].alias("verified"), u["created_at"].alias("account_created_at"), u["time_zone"].alias("time_zone"),
    )
    rows = _with_user(spark, data_dir)
    out = rows.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max_by(profile, _newest_first()).alias("__p"),
        F.countDistinct("id").alias("posts"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
    )
    return out.select(
        "user_id", "__p.name", "__p.location", "__p.followers_count", "__p.verified", "__p.account_created_at",
        "__p.time_zone", "posts", "first_post_at", "last_post_at",
    )


def profile_versions(rows: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Dated versions of each account's (name, location, verified, time zone).

    A version is a maximal run of consecutive rows, ordered by (created_at,
    post id, received_at), with the same profile.  To keep one busy account
    from being sorted in a single task, rows are windowed per (user, time
    bucket of ``bucket_seconds``) and only the bucket boundaries are stitched
    together, on a compact table with one row per (user, bucket).
    """
    prof = F.struct(
        F.col("user.name").alias("name"), F.col("user.location").alias("location"),
        F.col("user.verified").alias("verified"), F.col("user.time_zone").alias("time_zone"),
    )
    bucket = F.floor(F.unix_micros("created_at") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    base = rows.select(
        F.col("user.id").alias("user_id"), bucket.alias("bucket"),
        "created_at", "id", "received_at", prof.alias("prof"),
    )
    order = ["created_at", "id", "received_at"]
    w_in = Window.partitionBy("user_id", "bucket").orderBy(*order)
    local = base.withColumn("__prev", F.lag("prof").over(w_in)).withColumn("__rn", F.row_number().over(w_in))

    # Compact (user, bucket) table: last profile of each bucket, carried to the next bucket.
    # Built from the windowed rows, which are already partitioned by (user, bucket): no second shuffle.
    ends = local.groupBy("user_id", "bucket").agg(F.max_by("prof", F.struct(*order)).alias("__last"))
    w_b = Window.partitionBy("user_id").orderBy("bucket")
    carried = ends.select("user_id", "bucket", F.lag("__last").over(w_b).alias("__carry"))

    flagged = local.join(carried, ["user_id", "bucket"]).withColumn(
        "__prev", F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col("__prev"))
    ).withColumn("__new", F.when(F.col("__prev").isNull() | ~F.col("prof").eqNullSafe(F.col("__prev")), 1).otherwise(0))

    # Version numbers: new-version flags counted before each bucket, plus the running count inside it.
    starts = flagged.where(F.col("__new") == 1)
    per_bucket = starts.groupBy("user_id", "bucket").agg(F.count("*").alias("__n"))
    w_c = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("user_id", "bucket", F.coalesce(F.sum("__n").over(w_c), F.lit(0)).alias("__off"))
    w_s = Window.partitionBy("user_id", "bucket").orderBy(*order)
    versions = starts.withColumn("__k", F.row_number().over(w_s)).join(offsets, ["user_id", "bucket"]).select(
        "user_id", (F.col("__off") + F.col("__k")).cast("int").alias("version"), "prof", F.col("created_at").alias("valid_from")
    )
    w_v = Window.partitionBy("user_id").orderBy("version")
    return versions.select(
        "user_id", "version", "prof.name", "prof.location", "prof.verified", "prof.time_zone", "valid_from",
        F.lead("valid_from").over(w_v).alias("valid_to"),
    )


def user_profile_history(spark: SparkSession, data_dir: str, table: str = "user_profile_history") -> DataFrame:
    """Write each account's profile versions to ``table`` (a rerun replaces them) and read it back."""
    return tables.replace_table(profile_versions(_with_user(spark, data_dir)), table)


def top_users_by_followers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most followers (largest count seen), ties to the smaller id."""
    rows = _with_user(spark, data_dir).where(F.col("user.followers_count").isNotNull())
    per_user = rows.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max("user.followers_count").alias("followers"),
        F.max_by(F.col("user.name"), _newest_first()).alias("name"),
    )
    top = per_user.orderBy(F.col("followers").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("followers").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "followers", "name")


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, UTC day): distinct posts, retweets drawn (largest per post) and distinct hashtags."""
    rows = _with_user(spark, data_dir).select(
        F.col("user.id").alias("user_id"), tp.utc_date("created_at").alias("day"), "id", "retweet_count",
        "hashtag_entities",
    )
    retweets = rows.groupBy("id").agg(F.max("retweet_count").alias("rt"))
    days = rows.select("user_id", "day", "id").distinct()
    per_post = days.join(retweets, "id")
    counts = per_post.groupBy("user_id", "day").agg(F.count("*").alias("posts"), F.sum("rt").cast("long").alias("retweets"))
    tags = rows.select("id", F.explode(lower_tags("hashtag_entities")).alias("tag")).distinct()
    tags = days.join(tags, "id").groupBy("user_id", "day").agg(F.countDistinct("tag").alias("hashtags"))
    return counts.join(tags, ["user_id", "day"], "left").select(
        "user_id", "day", "posts", "retweets", F.coalesce(F.col("hashtags"), F.lit(0)).alias("hashtags")
    )


def account_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-creation (year, month): distinct posting accounts and their distinct posts."""
    rows = _with_user(spark, data_dir).where(F.col("user.created_at").isNotNull())
    return rows.groupBy(
        tp.utc_year("user.created_at").alias("cohort_year"), tp.utc_month("user.created_at").alias("cohort_month")
    ).agg(F.countDistinct("user.id").alias("users"), F.countDistinct("id").alias("posts"))


def post_volume_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (author time zone, UTC hour of day), from each post's latest snapshot."""
    latest = latest_rows(common.posts(spark, data_dir), ["created_at", "user"])
    return latest.groupBy(F.col("user.time_zone").alias("time_zone"), tp.utc_hour("created_at").alias("post_hour")).agg(
        F.count("*").alias("posts")
    )


def location_form(c) -> F.Column:
    """Location up to its first comma, trimmed of white space, lower-cased; NULL when blank."""
    form = F.lower(trim_white(F.substring_index(c, ",", 1)))
    return F.when(form != "", form)


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and posts per normalised location (NULL included)."""
    posts = common.posts(spark, data_dir)
    return posts.groupBy(location_form(F.col("user.location")).alias("location")).agg(
        F.countDistinct("user.id").alias("users"), F.countDistinct("id").alias("posts")
    )
