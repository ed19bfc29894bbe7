"""Catalog tables: writes by column name, idempotent overwrite, append."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T

from postflow.plans.hashtags import write_hashtag_table
from postflow.sources import tables


def _name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_append_matches_columns_by_name(spark, tmp_path):
    name = _name()
    swapped = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("post_hour", T.IntegerType())])
    tables.table_hashtags(spark, name, str(tmp_path / "h"), schema=swapped)
    rows = spark.createDataFrame([(9, "AI"), (23, "data")], "post_hour int, hashtag string")
    tables.table_append(rows, name)
    got = sorted((r.hashtag, r.post_hour) for r in spark.table(name).collect())
    assert got == [("AI", 9), ("data", 23)]


def test_overwrite_is_idempotent_and_append_doubles(spark, tmp_path):
    name = _name()
    rows = spark.createDataFrame([(9, "AI"), (9, "AI"), (1, "x")], "post_hour int, hashtag string")
    for _ in range(2):
        write_hashtag_table(rows, name, str(tmp_path / "h"), "overwrite")
    assert spark.table(name).count() == 3
    write_hashtag_table(rows, name, str(tmp_path / "h"), "append")
    assert spark.table(name).count() == 6


def test_drop_keeps_external_files(spark, tmp_path):
    name = _name()
    path = str(tmp_path / "h")
    rows = spark.createDataFrame([(9, "AI")], "post_hour int, hashtag string")
    write_hashtag_table(rows, name, path, "overwrite")
    location = tables.table_location(spark, name)
    tables.table_drop(spark, name)
    assert spark.read.parquet(location).count() == 1


def test_overwrite_deletes_no_file(spark, tmp_path):
    import glob

    name = _name()
    path = str(tmp_path / "h")
    rows = spark.createDataFrame([(9, "AI")], "post_hour int, hashtag string")
    write_hashtag_table(rows, name, path, "overwrite")
    before = set(glob.glob(f"{tmp_path}/**/*.parquet", recursive=True))
    write_hashtag_table(rows, name, path, "overwrite")
    after = set(glob.glob(f"{tmp_path}/**/*.parquet", recursive=True))
    assert before < after and spark.table(name).count() == 1


def test_incremental_merge_equals_one_merge(spark, tmp_path):
    """Merging the feed in two halves, notices first, gives the same table as one merge; reruns change nothing."""
    import os

    from pyspark.sql import functions as F

    from postflow.plans import common
    from postflow.plans.feed import PostsTable

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    posts, notices = common.posts(spark, folder), common.feed_notices(spark, folder)
    once = PostsTable(spark, _name(), str(tmp_path / "a"))
    once.merge(posts, notices)
    want = once.rows().select("id", "received_at", "retweet_count")

    split = PostsTable(spark, _name(), str(tmp_path / "b"))
    cut = posts.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    split.merge(posts.limit(0), notices)
    split.merge(posts.where(F.unix_micros("received_at") <= cut), notices.limit(0))
    split.merge(posts.where(F.unix_micros("received_at") > cut), notices)
    split.merge(posts, notices)
    got = split.rows().select("id", "received_at", "retweet_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    deleted = notices.where("notice_type = 'deletion'").select(F.col("status_id").alias("id"))
    assert split.rows().join(deleted, "id").count() == 0


def test_a_merge_writes_only_the_ranges_it_changes(spark, tmp_path):
    import datetime as dt

    from postflow.plans.feed import PostsTable
    from postflow.schema import FEED_NOTICE_SCHEMA, POST_SCHEMA

    def posts(*rows):
        made = [{"id": i, "text": text, "retweet_count": n, "received_at": hour and dt.datetime(2026, 3, 1, hour)} for i, text, n, hour in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in POST_SCHEMA.names) for r in made], POST_SCHEMA)

    def notices(*ids):
        made = [{"notice_type": "deletion", "status_id": i, "received_at": dt.datetime(2026, 3, 2)} for i in ids]
        return spark.createDataFrame([tuple(r.get(c) for c in FEED_NOTICE_SCHEMA.names) for r in made], FEED_NOTICE_SCHEMA)

    def merged(*args):
        before = set((tmp_path / "t").glob("v-*/id_range=*"))
        rows = sorted((r.id, r.text) for r in table.merge(*args).collect())
        return rows, sorted(p.name for p in set((tmp_path / "t").glob("v-*/id_range=*")) - before)

    table = PostsTable(spark, _name(), str(tmp_path / "t"), range_shift=4)
    first = posts((1, "a", 1, 2), (1, "b", 1, 3), (1, "b", 1, 3), (2, "c", None, None), (17, None, 5, 1), (33, "d", 1, 1))
    rows = [(1, "b"), (2, "c"), (17, None)]
    assert merged(first, notices(33, 50)) == (rows, ["id_range=0", "id_range=1", "id_range=2", "id_range=3"])
    assert merged(first, notices(33, 50, 50)) == (rows, [])
    assert merged(posts((17, "old", 4, 1), (50, "late", 9, 9)), notices()) == (rows, [])
    assert merged(posts((2, "e", None, 1), (17, "old", 4, 1), (70, "f", 1, 1)), notices()) == ([(1, "b"), (2, "e"), (17, None), (70, "f")], ["id_range=0", "id_range=4"])
    assert merged(posts(), notices(17)) == ([(1, "b"), (2, "e"), (70, "f")], ["id_range=1"])
    assert merged(posts(), notices()) == ([(1, "b"), (2, "e"), (70, "f")], [])
