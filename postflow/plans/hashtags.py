"""Hashtag tables and hashtag reports.

Reports count distinct post ids, because the feed repeats rows and re-delivers
snapshots.  Tags are lower-cased for reports (``AI``, ``Ai`` and ``ai`` are one
hashtag); the hashtag *table* keeps every tag as written.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import entity_tags, lower_tags, unpack_tags
from postflow.operators.filters import DEFAULT_PHRASES, filter_keywords
from postflow.operators.hashtags import carried_tags, hashtag_rows, post_tags, tag_pairs
from postflow.operators.sentiment import with_post_sentiment
from postflow.operators.snapshots import latest_rows
from postflow.plans import common
from postflow.schema import HASHTAG_TABLE_SCHEMA
from postflow.session import folder_exists, run_dir, unique_name
from postflow.sources import tables


# ------------------------------------------------------------ hashtag table

def tracked_hashtag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_hour, hashtag) for every tag on posts about the tracked topics.

    The whole flow (filter, enrich, publish, ingest, hashtag table) as one
    map-only plan: tracked-phrase filter, then one row per tag occurrence with
    the post's UTC hour.
    """
    return hashtag_rows(filter_keywords(common.posts(spark, data_dir, text_heavy=True), DEFAULT_PHRASES))


def hashtag_table_rows(posts: DataFrame) -> DataFrame:
    """Rows of the hashtag table from nested posts: every tag occurrence, no filter."""
    return hashtag_rows(posts)


def write_hashtag_table(rows: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Declare the hashtag table if absent and write ``rows`` by column name.

    ``overwrite`` (the default) is idempotent; ``append`` adds the rows again.
    """
    spark = rows.sparkSession
    tables.table_hashtags(spark, name, path)
    if mode == "overwrite":
        tables.table_overwrite(rows, name)
    elif mode == "append":
        tables.table_append(rows, name)
    else:
        raise ValueError("mode must be 'overwrite' or 'append'")
    return spark.table(name)


def build_hashtag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashtag table from one scan of posts, replacing its contents."""
    out = run_dir(spark, "hashtag_table")
    name = unique_name("hashtags")
    rows = hashtag_table_rows(common.posts(spark, data_dir))
    return write_hashtag_table(rows, name, out, "overwrite").select("post_hour", "hashtag")


_RUNS = "run int, version string, taken_until timestamp, post_date date"


def _refresh_runs(spark: SparkSession, path: str) -> DataFrame:
    """What earlier runs renewed: a row for each run and date."""
    return spark.read.schema(_RUNS).parquet(f"{path}/runs") if folder_exists(spark, f"{path}/runs") else spark.createDataFrame([], _RUNS)


def refresh_hashtags(posts: DataFrame, path: str, until: datetime | None = None) -> list[date]:
    """Renew the hashtag table at ``path`` for the dates of posts received since the last run, and return these dates.

    Posts received before ``until`` are taken (all, by default).  Each touched date is written anew, from all posts of
    that date taken so far, to a folder of its own; other dates are neither read nor written.  A run counts once its
    last file, the list of its dates, is there, so one that was interrupted or repeated adds nothing twice.  Readers
    of :func:`read_hashtags` see each date as its latest run left it.
    """
    spark = posts.sparkSession
    last = _refresh_runs(spark, path).agg(F.max("run").alias("run"), F.max("taken_until").alias("until")).first()
    if until is None:
        newest = posts.agg(F.max("received_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("until")
        taken = posts.join(F.broadcast(newest.toDF("__until")), F.col("received_at") < F.col("__until")).drop("__until")
        limit = newest.toDF("until")
    else:
        taken = posts.where(F.col("received_at") < F.lit(until))
        limit = spark.range(1).select(F.lit(until).cast("timestamp").alias("until"))
    new = taken if last.until is None else taken.where(F.col("received_at") >= F.lit(last.until))
    day = tp.utc_date("created_at")
    dates = sorted(r[0] for r in new.select(day.alias("day")).distinct().collect())
    if not dates:
        return []
    version = unique_name("v")
    first, end = (F.lit(datetime.combine(d, time(), timezone.utc)) for d in (dates[0], dates[-1] + timedelta(days=1)))
    # The range of times is pushed to the scan.
    rows = taken.where((F.col("created_at") >= first) & (F.col("created_at") < end) & day.isin(dates))
    rows = rows.select(day.alias("post_date"), tp.utc_hour("created_at").alias("post_hour"), F.explode(entity_tags()).alias("hashtag"))
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", "post_date").parquet(f"{path}/rows")
    run = (last.run or 0) + 1
    log = spark.createDataFrame([(run, version, d) for d in dates], "run int, version string, post_date date").crossJoin(limit)
    log.select("run", "version", F.col("until").alias("taken_until"), "post_date").coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return dates


def read_hashtags(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`refresh_hashtags` keeps: ``(post_date, post_hour, hashtag, last_run)``."""
    latest = _refresh_runs(spark, path).groupBy("post_date").agg(F.max(F.struct("run", "version")).alias("at"))
    latest = latest.select("post_date", "at.version", F.col("at.run").alias("last_run"))  # one row for each date
    rows = spark.read.schema("post_hour int, hashtag string, version string, post_date date").parquet(f"{path}/rows")
    return rows.join(F.broadcast(latest), ["version", "post_date"]).select("post_date", "post_hour", "hashtag", "last_run")


def refresh_hashtag_table(spark: SparkSession, data_dir: str, first_until: datetime = datetime(2026, 3, 8, tzinfo=timezone.utc)) -> DataFrame:
    """Build the hashtag table from the posts received before ``first_until``, and renew it by the later ones."""
    path, posts = run_dir(spark, "refreshed_hashtags"), common.posts(spark, data_dir)
    refresh_hashtags(posts, path, first_until)
    refresh_hashtags(posts, path)
    return read_hashtags(spark, path)


def legacy_hashtag_rows(legacy: DataFrame) -> DataFrame:
    """Hashtag rows from the old 17-string table: one row per packed tag, hour as an integer."""
    hour = F.when(F.trim(F.col("tweethours")).rlike(r"^[+-]?[0-9]+$"), F.trim(F.col("tweethours")).try_cast("int"))
    kept = legacy.filter(F.col("hashtags").isNotNull() & (F.col("hashtags") != ""))
    return kept.select(hour.alias("post_hour"), F.explode(unpack_tags("hashtags")).alias("hashtag"))


def legacy_hashtag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hashtag table from the old posts table, overwriting by column name."""
    out = run_dir(spark, "legacy_hashtag_table")
    name = unique_name("legacy_hashtags")
    rows = legacy_hashtag_rows(common.legacy_posts(spark, data_dir))
    return write_hashtag_table(rows, name, out, "overwrite").select("post_hour", "hashtag")


def append_hashtag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hashtag rows twice into a table declared as (hashtag, post_hour).

    Shows that appends match by name: no hour ever lands in the tag column.
    """
    out = run_dir(spark, "append_hashtag_table")
    name = unique_name("hashtags_swapped")
    swapped = T.StructType(list(reversed(HASHTAG_TABLE_SCHEMA.fields)))
    tables.table_hashtags(spark, name, out, schema=swapped)
    rows = hashtag_table_rows(common.posts(spark, data_dir))
    for _ in range(2):
        tables.table_append(rows, name)
    return spark.table(name).select("hashtag", "post_hour")


# ------------------------------------------------------------------ reports

def _posts(spark, data_dir):
    return common.posts(spark, data_dir)


def hashtag_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (UTC hour, lower-cased hashtag)."""
    return counts_by_hour(_posts(spark, data_dir))


def counts_by_hour(posts: DataFrame) -> DataFrame:
    return carried_tags(posts, hour=tp.utc_hour_start("created_at")).groupBy("hour", "hashtag").agg(F.count("*").alias("posts"))


def top_hashtags_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags on the most distinct posts each UTC day; ties to the smaller tag.

    ``row_number() <= k`` lets Spark apply a per-task group limit before the
    shuffle by day, so each day's shuffle carries at most k rows per task.
    """
    pairs = carried_tags(_posts(spark, data_dir), day=tp.utc_date("created_at"))
    counts = pairs.groupBy("day", "hashtag").agg(F.count("*").alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "hashtag", "posts")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts carrying each unordered pair of different hashtags."""
    return cooccurrence(_posts(spark, data_dir))


def post_tag_sets(posts: DataFrame) -> DataFrame:
    """One row per post id with the set of its lower-cased tags over all its rows."""
    return post_tags(posts).groupBy("post_id").agg(F.collect_set("hashtag").alias("tags"))


def cooccurrence(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    sets = post_tag_sets(posts).filter(F.size("tags") >= 2)
    pairs = sets.select(F.explode(tag_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    out = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts"))
    return out.filter(F.col("posts") >= min_posts) if min_posts > 1 else out


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of hashtags written in two or more case variants, with its post count."""
    posts = _posts(spark, data_dir)
    spellings = posts.select(
        F.col("id").alias("post_id"), F.explode(F.array_distinct(entity_tags("hashtag_entities"))).alias("spelling")
    ).withColumn("hashtag", F.lower("spelling"))
    counts = spellings.groupBy("hashtag", "spelling").agg(F.countDistinct("post_id").alias("posts"))
    w = Window.partitionBy("hashtag")
    return (
        counts.withColumn("__n", F.count("*").over(w))
        .filter(F.col("__n") >= 2)
        .select("hashtag", "spelling", "posts")
    )


def first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, and on which post, each hashtag first appeared, and its distinct posts overall."""
    pairs = carried_tags(_posts(spark, data_dir), created_at=F.col("created_at"))
    per_post = pairs.groupBy("hashtag", "post_id").agg(F.min("created_at").alias("created_at"))
    first = F.min(F.struct("created_at", "post_id"))
    return per_post.groupBy("hashtag").agg(first.alias("__f"), F.count("*").alias("posts")).select(
        "hashtag",
        F.col("__f.created_at").alias("first_seen"),
        F.col("__f.post_id").alias("first_post_id"),
        "posts",
    )


def hashtag_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and distinct posts per (UTC day, hashtag)."""
    rows = carried_tags(_posts(spark, data_dir), day=tp.utc_date("created_at"), user_id=F.col("user.id"))
    return rows.groupBy("day", "hashtag").agg(F.countDistinct("user_id").alias("users"), F.countDistinct("post_id").alias("posts"))


def retweets_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: distinct posts, and the sum and maximum of their retweets, the most that any row of a post shows."""
    posts = _posts(spark, data_dir)
    retweets = posts.groupBy(F.col("id").alias("post_id")).agg(F.max("retweet_count").alias("rt"))
    per_post = post_tags(posts).distinct().join(retweets, "post_id")
    return per_post.groupBy("hashtag").agg(
        F.count("*").alias("posts"), F.sum("rt").cast("long").alias("retweets"), F.max("rt").alias("max_retweets")
    )


def trending_hashtag_alerts(
    spark: SparkSession, data_dir: str, min_posts: int = 20, factor: float = 3.0
) -> DataFrame:
    """(hour, hashtag) whose distinct posts reach ``min_posts`` and ``factor`` x the previous hour.

    The window runs over the hourly counts, so a hashtag's partition holds at
    most one row per hour of the period, however many posts carry it.
    """
    counts = counts_by_hour(_posts(spark, data_dir))
    w = Window.partitionBy("hashtag").orderBy("hour")
    prev_hour, prev_count = F.lag("hour").over(w), F.lag("posts").over(w)
    adjacent = prev_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    prev_posts = F.when(adjacent, prev_count).otherwise(F.lit(0)).cast("long")
    out = counts.select("hour", "hashtag", "posts", prev_posts.alias("prev_posts"))
    return out.where((F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("prev_posts")))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix of the distinct posts carrying each hashtag (latest snapshot's label)."""
    posts = common.posts(spark, data_dir, text_heavy=True)
    tags = post_tags(posts).distinct()
    latest = with_post_sentiment(latest_rows(posts, ["text"]), common.lexicon(spark, data_dir))
    labelled = tags.join(latest.select(F.col("id").alias("post_id"), "sentiment"), "post_id")
    return labelled.groupBy("hashtag", "sentiment").agg(F.count("*").alias("posts"))


def hashtag_hours_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """When in the day each hashtag is used: tag occurrences and distinct posts per (UTC hour of day, tag).

    The aggregate view of the hashtag table: every posts row counts for
    occurrences (as in the table), each post id once for ``posts``; tags are
    lower-cased so spellings that differ only in case are one hashtag.
    """
    posts = _posts(spark, data_dir)
    rows = posts.select(
        F.col("id").alias("post_id"), tp.utc_hour("created_at").alias("post_hour"),
        F.explode(lower_tags("hashtag_entities")).alias("hashtag"),
    )
    return rows.groupBy("post_hour", "hashtag").agg(
        F.count("*").alias("occurrences"), F.countDistinct("post_id").alias("posts")
    )
