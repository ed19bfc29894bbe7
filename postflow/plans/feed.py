"""Feed maintenance and feed reports: snapshots, deletions, location scrubs, merges, delays."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions import timeparts as tp
from postflow.operators import snapshots as snap
from postflow.plans import common
from postflow.schema import POST_COLUMNS, POST_SCHEMA
from postflow.session import reliable_checkpoint, run_dir, unique_name
from postflow.sources import tables


def latest_post_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its latest snapshot, all columns unchanged."""
    return snap.latest_rows(common.posts(spark, data_dir))


# --------------------------------------------------------- stored posts table

def store_posts(posts: DataFrame, name: str, path: str) -> None:
    """Declare a raw posts table over ``path`` and fill it with ``posts``."""
    tables.declare_table(posts.sparkSession, name, POST_SCHEMA, path)
    tables.table_overwrite(posts, name)


def rewrite_table(spark: SparkSession, name: str, rows: DataFrame, new_path: str) -> DataFrame:
    """Write ``rows`` to a fresh folder and point table ``name`` at it.

    Readers of the catalog table see the old folder or the new one, never a
    mix; the old folder stays untouched for readers still scanning it.
    """
    rows.write.mode("errorifexists").parquet(new_path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _stored(spark: SparkSession, data_dir: str, job: str):
    base = run_dir(spark, job)
    name = unique_name("posts")
    store_posts(common.posts(spark, data_dir), name, f"{base}/v0")
    return base, name


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored posts table with its rows minus every post the feed reported deleted."""
    base, name = _stored(spark, data_dir, "apply_deletions")
    cleaned = snap.apply_deletions(spark.table(name), common.feed_notices(spark, data_dir))
    return rewrite_table(spark, name, cleaned, f"{base}/v1").select(*POST_COLUMNS)


def apply_geo_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a stored posts table with author locations erased where scrub notices cover them."""
    base, name = _stored(spark, data_dir, "apply_geo_scrub")
    scrubbed = snap.apply_geo_scrub(spark.table(name), common.feed_notices(spark, data_dir))
    return rewrite_table(spark, name, scrubbed, f"{base}/v1").select(*POST_COLUMNS)


# ------------------------------------------------------------------- merge

def _rank() -> F.Column:
    """Of an id's rows, the stored posts table keeps the one with the highest rank."""
    return F.struct("deleted", "received_at", "retweet_count")


class PostsTable:
    """A posts table kept current by merges: one latest row per id, deleted ids kept out.

    Rows are stored partitioned by ``id_range = id >> range_shift``.  Post ids
    carry their creation time in the high bits, so re-delivered snapshots and
    deletion notices fall in recent ranges, and a merge writes new versions of
    only the ranges that its input changes, not the table.

    A deletion is stored as a *tombstone* row (``deleted`` true) for its id; it
    outranks every snapshot, so a deleted id never comes back, even when its
    post arrives after the notice.  Readers use the view ``name``, which hides
    tombstones; ``<name>_store`` holds the rows.  Merging the same input again
    leaves the rows unchanged and writes nothing.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, range_shift: int = 48):
        self.spark, self.name, self.path, self.shift = spark, name, path.rstrip("/"), range_shift
        self.store = f"{name}_store"
        store_schema = T.StructType(
            POST_SCHEMA.fields + [T.StructField("deleted", T.BooleanType()), T.StructField("id_range", T.LongType())]
        )
        tables.declare_table(spark, self.store, store_schema, f"{self.path}/base", partitioned_by=("id_range",))
        cols = ", ".join(f"`{c}`" for c in POST_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM {self.store} WHERE NOT deleted")

    def _range(self) -> F.Column:
        return F.shiftright(F.col("id"), self.shift)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def _changed_ranges(self, batch: DataFrame) -> list[int]:
        """The id ranges in which ``batch`` has a new id, or a row that outranks the stored one.

        Ranges that the table doesn't have yet need no look; in the others, only ids and ranks are compared.
        """
        touched = {r["id_range"] for r in batch.select("id_range").distinct().collect()}
        stored = {r["partition"].removeprefix("id_range=") for r in self.spark.sql(f"SHOW PARTITIONS {self.store}").collect()}
        known = [k for k in touched if str(k) in stored]
        if not known:
            return list(touched)
        ranks = self.spark.table(self.store).where(F.col("id_range").isin(known)).select("id", "id_range", _rank().alias("stored"))
        best = batch.where(F.col("id_range").isin(known)).groupBy("id", "id_range").agg(F.max(_rank()).alias("best"))
        news = best.join(ranks, ["id", "id_range"], "left").where("stored IS NULL OR best > stored")
        return [*touched.difference(known), *(r["id_range"] for r in news.select("id_range").distinct().collect())]

    def merge(self, posts: DataFrame, notices: DataFrame) -> DataFrame:
        """Upsert ``posts`` by id and apply the deletion notices in ``notices``.

        The changed id ranges are written to a new version folder and each
        changed partition of the table is pointed at its new folder; no file is
        deleted, and unchanged ranges keep their files.
        """
        incoming = posts.select(*POST_COLUMNS).withColumn("deleted", F.lit(False))
        dead = snap.deleted_ids(notices).select(
            "id", *[F.lit(None).cast(POST_SCHEMA[c].dataType).alias(c) for c in POST_COLUMNS if c != "id"]
        ).withColumn("deleted", F.lit(True))
        batch = reliable_checkpoint(incoming.unionByName(dead).withColumn("id_range", self._range()))
        changed = self._changed_ranges(batch)
        if not changed:
            return self.rows()
        current = self.spark.table(self.store)
        value_cols = [c for c in POST_COLUMNS if c != "id"] + ["deleted", "id_range"]
        winners = (
            current.unionByName(batch)
            .where(F.col("id_range").isin(changed))
            .groupBy("id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), _rank()).alias("__w"))
            .select("id", *[F.col("__w")[c].alias(c) for c in value_cols])
        )
        version = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
        winners.write.mode("errorifexists").partitionBy("id_range").parquet(version)
        for k in changed:
            loc = f"{version}/id_range={k}"
            self.spark.sql(f"ALTER TABLE {self.store} ADD IF NOT EXISTS PARTITION (id_range={k}) LOCATION '{loc}'")
            self.spark.sql(f"ALTER TABLE {self.store} PARTITION (id_range={k}) SET LOCATION '{loc}'")
        self.spark.catalog.refreshTable(self.store)
        return self.rows()


def merge_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all posts and notices into a fresh keyed table twice; the second merge changes nothing."""
    table = PostsTable(spark, unique_name("posts_current"), run_dir(spark, "merge_posts"))
    posts, notices = common.posts(spark, data_dir), common.feed_notices(spark, data_dir)
    table.merge(posts, notices)
    return table.merge(posts, notices).select(*POST_COLUMNS)


# ------------------------------------------------------------------ reports

def top_retweeted_posts_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted posts per UTC day (largest snapshot count; ties to the smaller id)."""
    posts = common.posts(spark, data_dir)
    per_post = posts.groupBy("id").agg(
        F.max("retweet_count").alias("retweets"),
        F.max_by(F.struct("created_at", F.col("user.id").alias("user_id")), snap.snapshot_order()).alias("__l"),
    )
    days = per_post.select(
        F.col("id").alias("post_id"), "retweets", F.col("__l.user_id").alias("user_id"),
        tp.utc_date("__l.created_at").alias("day"),
    )
    w = Window.partitionBy("day").orderBy(F.col("retweets").desc(), F.col("post_id"))
    top = days.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("day", F.col("rank").cast("int"), "post_id", "retweets", "user_id")


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct control notices per (UTC hour, type), with the largest withheld count for 'limit'."""
    notices = common.feed_notices(spark, data_dir).distinct()
    out = notices.groupBy(tp.utc_hour_start("received_at").alias("hour"), "notice_type").agg(
        F.count("*").alias("notices"),
        F.max(F.when(F.col("notice_type") == "limit", F.col("limited_count"))).alias("max_limited"),
    )
    return out


def late_posts(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Post ids first received more than an hour after they were written."""
    posts = common.posts(spark, data_dir)
    per_post = posts.groupBy(F.col("id").alias("post_id")).agg(
        F.min("created_at").alias("created_at"), F.min("received_at").alias("first_received_at")
    )
    delay_us = F.unix_micros("first_received_at") - F.unix_micros("created_at")
    return per_post.where(delay_us > late_after_seconds * 1_000_000).select(
        "post_id", "created_at", "first_received_at",
        ((delay_us - F.pmod(delay_us, F.lit(1_000_000))) / 1_000_000).cast("long").alias("delay_seconds"),
    )
