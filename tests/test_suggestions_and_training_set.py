"""Suggested hashtags, the labelled training set, and tables laid out by key."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postflow.functions.text import normal_form
from postflow.plans import common
from postflow.plans.labels import sentiment_training_set, training_set
from postflow.plans.suggestions import hashtag_suggestions
from postflow.session import unique_name
from postflow.sources.tables import replace_keyed_table


def test_suggestions_by_hand(spark):
    # Made-up accounts: 1 to 3 use a, b and c; 4 uses a and d; 5 uses d; 6 has no hashtags.
    tags = {1: "abc", 2: "abC", 3: "Abc", 4: "ad", 5: "d", 6: ""}
    rows = [((u,), [(t,) for t in x] + [(None,), ("",)]) for u, x in tags.items() for _ in range(2)] + [(None, [("a",), ("b",)]), ((7,), None)]
    posts = spark.createDataFrame(rows, "user struct<id:bigint>, hashtag_entities array<struct<text:string>>")
    got = [tuple(r) for r in hashtag_suggestions(posts).sort("user_id", "rank").collect()]
    assert got == [(4, 1, "b", 0.75), (4, 2, "c", 0.75)]
    assert [tuple(r) for r in hashtag_suggestions(posts, k=1).collect()] == [(4, 1, "b", 0.75)]
    assert hashtag_suggestions(posts.limit(0)).count() == 0


def test_equal_texts_share_a_split(spark):
    at = datetime(2026, 3, 1)
    texts = {5: "Same  text", 6: "same text ", 7: "other", 8: " ", 9: None, 10: "gone", 11: "unlabelled"}
    posts = spark.createDataFrame([(i, t, 0, at) for i, t in texts.items()], "id bigint, text string, retweet_count int, received_at timestamp")
    labels = spark.createDataFrame([(i, "ann", "neutral", at) for i in (5, 6, 7, 8, 9, 10, 99)], "post_id bigint, annotator string, label string, labeled_at timestamp")
    notices = spark.createDataFrame([("deletion", 10)], "notice_type string, status_id bigint")
    got = {(r.post_id, r.text, r.label, r.split) for r in training_set(posts, labels, notices).collect()}
    assert got == {(5, "Same  text", "Neutral", "test"), (6, "same text ", "Neutral", "test"), (7, "other", "Neutral", "train")}


def test_no_text_in_both_splits_with_tied_snapshots(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    rows = sentiment_training_set(spark, folder)
    assert rows.count() > 0
    assert rows.groupBy(normal_form("text").alias("form")).agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    texts = common.posts(spark, folder).select(F.col("id").alias("post_id"), "text")
    assert rows.select("post_id", "text").subtract(texts).count() == 0


def test_keyed_tables_join_without_a_shuffle_and_are_replaced(spark):
    a, b = unique_name("keyed"), unique_name("keyed")
    rows = spark.range(500).select("id", (F.col("id") * 2).alias("x"))
    left = replace_keyed_table(rows, a, "id", buckets=4)
    right = replace_keyed_table(rows.where("id % 5 = 0"), b, "id", buckets=4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left.join(right, "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert left.where("id = 42").collect()[0].x == 84
    replace_keyed_table(rows.where("id < 7"), a, "id", buckets=4)
    assert sorted(r.id for r in spark.table(a).collect()) == list(range(7))
    with pytest.raises(ValueError):
        replace_keyed_table(rows, a, "id", buckets=8)


def test_suggestions_equal_counting_by_hand(spark):
    # Made-up accounts with up to 9 of 14 hashtags, so that most neighbours of a hashtag are in use already.
    rng = random.Random(4)
    uses = {u: set(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for u in range(60)}
    posts = spark.createDataFrame([((u,), [(t,) for t in sorted(tags)]) for u, tags in uses.items()], "user struct<id:bigint>, hashtag_entities array<struct<text:string>>")

    def n(*tags):
        return sum(set(tags) <= used for used in uses.values())

    want = set()
    for u, used in uses.items():
        score = {b: max((n(a, b) / n(a) for a in used if n(a, b) >= 3), default=0) for b in set("abcdefghijklmn") - used}
        best = sorted((b for b in score if score[b]), key=lambda b: (-score[b], b))[:5]
        want |= {(u, i + 1, b, score[b]) for i, b in enumerate(best)}
    assert {tuple(r) for r in hashtag_suggestions(posts).collect()} == want
