"""Expected values written out by hand for rows that are easy to get wrong; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from postflow.operators.graph import connected_components, pagerank
from postflow.operators.records import parse_delimited
from postflow.plans import hashtags, users
from postflow.schema import POST_SCHEMA
from postflow.sources import streams, tables

FIELDS = ["Sun Mar 01 00:25:36 UTC 2026", "5", "9", "here", "3", "true", "Sun Mar 01 00:00:00 UTC 2020", "UTC", "Neutral", "0", "25", "36", "2", "120", "a|", "5", "Me", "0", "text"]


@pytest.mark.parametrize(("place", "value", "good"), [(12, "2", True), (12, "2147483647", False), (13, "2147483647", False), (0, "Xyz Mar 01 00:25:36 UTC 2026", False)])
def test_unreadable_fields_are_set_aside(spark, place, value, good):
    text = ", ".join([*FIELDS[:place], value, *FIELDS[place + 1 :]])
    row = parse_delimited(spark.createDataFrame([(text,)], "value string")).first()
    assert (row["_corrupt_record"] is None) == good
    assert row["post_id"] == 5


@pytest.fixture
def snapshots(spark, tmp_path):
    """One post whose later row has more retweets but no tags."""
    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.UTC)

    def row(post, retweets, tags, user):
        return (post, at, "t", retweets, tags, (user, "n", None, 1, False, at, None), at)

    rows = [row(1, 2, [("AI",)], 7), row(1, 9, None, 8), row(2, 1, [("ai",), ("x",)], 7)]
    spark.createDataFrame(rows, POST_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    return str(tmp_path)


def test_a_post_counts_with_all_its_rows(spark, snapshots):
    reach = {tuple(r) for r in hashtags.retweets_by_hashtag(spark, snapshots).select("hashtag", "posts", "retweets", "max_retweets").collect()}
    assert reach == {("ai", 2, 10, 9), ("x", 1, 1, 1)}
    daily = {(r.hashtag, r.users, r.posts) for r in hashtags.hashtag_daily_users(spark, snapshots).collect()}
    assert daily == {("ai", 2, 2), ("x", 1, 1)}
    activity = {(r.user_id, r.posts, r.retweets, r.hashtags) for r in users.user_daily_activity(spark, snapshots).collect()}
    assert activity == {(7, 2, 10, 2), (8, 1, 9, 1)}


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(150)], "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_no_links_no_ranks(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0


def test_many_overwrites_of_a_csv_table(spark, tmp_path):
    name = "made_up_csv_tags"
    tables.declare_table(spark, name, spark.createDataFrame([], "a int, b string").schema, str(tmp_path / "t"), fmt="csv")
    for i in range(20):
        tables.table_overwrite(spark.createDataFrame([("x,y", i)], "b string, a int"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(19, "x,y")]
    spark.sql(f"DROP TABLE {name}")


def test_fanout_ends_and_reports_a_failing_sink(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")

    def fail(batch, number):
        raise ValueError("this sink is out of order")

    def writer(path):
        return rows.writeStream.format("parquet").option("path", f"{tmp_path}/{path}").option("checkpointLocation", f"{tmp_path}/c-{path}").trigger(availableNow=True)

    streams.stream_fanout(spark, [writer("a"), writer("b")])
    assert spark.read.parquet(f"{tmp_path}/a").count() == spark.read.parquet(f"{tmp_path}/b").count() == 3
    bad = rows.writeStream.foreachBatch(fail).option("checkpointLocation", f"{tmp_path}/c-bad").trigger(availableNow=True)
    with pytest.raises(Exception, match="out of order"):
        streams.stream_fanout(spark, [writer("d"), bad])
