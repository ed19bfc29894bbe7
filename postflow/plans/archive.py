"""Posts of all sources in one archive, and an export without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.hashtags import entity_tags
from postflow.operators import snapshots as snap
from postflow.operators.enrich import enrich_posts
from postflow.operators.sentiment import Scorer
from postflow.plans import common
from postflow.plans.pipelines import migrate_legacy
from postflow.plans.topic import clean_messages
from postflow.schema import ENRICHED_COLUMNS
from postflow.session import run_dir
from postflow.sources import tables


def unified_posts(posts: DataFrame, messages: DataFrame, legacy: DataFrame, scorer: Scorer) -> DataFrame:
    """One enriched row per post id, with its ``source``: live before topic before legacy, and then the latest."""

    def ranked(rows: DataFrame, source: str, rank: int, *order: str) -> DataFrame:
        row = F.struct(*ENRICHED_COLUMNS, F.lit(source).alias("source")).alias("row")
        at, a, b = (F.expr(x).cast(t) for x, t in zip(order, ("timestamp", "long", "long"), strict=True))
        return rows.where("post_id is not null").select("post_id", row, F.struct(F.lit(rank), at.alias("at"), a.alias("a"), b.alias("b")).alias("order"))

    received = posts.select(F.col("id").alias("post_id"), "received_at", "retweet_count", F.struct(*posts.columns).alias("post"))
    newest = received.groupBy("post_id").agg(F.max_by("post", F.struct("received_at", "retweet_count")).alias("post")).select("post.*")
    rows = ranked(enrich_posts(newest, scorer), "live", 3, "null", "0", "0")
    rows = rows.unionByName(ranked(clean_messages(messages), "topic", 2, "timestamp", "partition", "offset"))
    rows = rows.unionByName(ranked(migrate_legacy(legacy).where("_corrupt_record is null"), "legacy", 1, "null", "0", "0"))
    return rows.groupBy("post_id").agg(F.max_by("row", "order").alias("row")).select("row.*")


def unify_post_sources(spark: SparkSession, data_dir: str, table: str = "post_archive") -> DataFrame:
    """Write live posts, topic messages and old posts to one archive table (a rerun replaces it) and read it back."""
    sources = (common.posts(spark, data_dir, text_heavy=True), common.messages(spark, data_dir), common.legacy_posts(spark, data_dir))
    return tables.replace_table(unified_posts(*sources, common.lexicon(spark, data_dir)), table)


def anonymous_posts(posts: DataFrame, secret: str) -> DataFrame:
    """Posts with keyed digests for post and author, and without names in the text.

    The same ``secret`` gives the same keys in every export; without it they can't be traced back to ids.
    """

    def key(kind: str, number: Column) -> Column:
        return F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), number.cast("string")), 256)

    return posts.select(
        key("post", F.col("id")).alias("post_key"), key("user", F.col("user.id")).alias("author_key"), "created_at",
        F.regexp_replace("text", r"@[\p{L}\p{N}_]+", "@user").alias("text"), entity_tags().alias("hashtags"), "retweet_count",
    )


def export_anonymous_posts(spark: SparkSession, data_dir: str, secret: str = "demo") -> DataFrame:
    """Write the current posts, without deleted ones and personal data, to a folder of their own and read it back."""
    current = snap.latest_rows(snap.apply_deletions(common.posts(spark, data_dir), common.feed_notices(spark, data_dir)))
    out = run_dir(spark, "anonymous_posts")
    anonymous_posts(current, secret).write.parquet(out)
    return spark.read.parquet(out)
