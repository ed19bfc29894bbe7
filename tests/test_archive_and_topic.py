"""The CSV posts table, replays, search, the archive, the export and the deletion filter, on small rows and by brute force."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postflow import cli
from postflow.operators.graph import settled_communities
from postflow.operators.records import cast_fields
from postflow.plans import archive, common, pipelines, streams, text
from postflow.plans.topic import clean_messages
from postflow.schema import ENRICHED_COLUMNS, LEGACY_SCHEMA, MESSAGE_SCHEMA, POST_SCHEMA

T1, T2 = datetime(2026, 3, 1, 9), datetime(2026, 3, 2, 9)


def _message(text_value: str, offset: int = 0, post_id: int = 7, at: datetime = T1) -> tuple:
    value = f"Sun Mar 01 00:25:36 UTC 2026, {post_id}, 3000000000, Rome, 5, true, Fri Jan 02 03:04:05 UTC 2015, null, Neutral, 0, 25, 36, 0, 115, b|A|b|, {post_id}, Ann, 1, {text_value}"
    return (b"0", value.encode(), "t", 0, offset, at)


def test_csv_table_keeps_odd_texts(spark, tmp_path):
    texts = ['say "hi", ok', "a\\", 'b\\"c', "two\nlines", "carriage\r\nreturn", "  padded ", "Straße 日本", ",", '"', "#x"]
    spark.createDataFrame([_message(t, i) for i, t in enumerate(texts)], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "in"))
    for _ in range(2):  # the second run finds nothing new
        stream = pipelines.streams.source_topic(spark, path=str(tmp_path / "in"))
        pipelines.streams.run_to_end(pipelines.csv_job(stream, str(tmp_path / "out"), str(tmp_path / "check"), "csv_odd_texts"))
    rows = pipelines.read_csv_posts(spark, "csv_odd_texts")
    want = clean_messages(spark.read.parquet(str(tmp_path / "in"))).select(*ENRICHED_COLUMNS)
    assert rows.schema.simpleString() == want.schema.simpleString()
    assert Counter(map(str, rows.collect())) == Counter(map(str, want.collect()))
    assert sorted(r.text for r in rows.collect()) == sorted(texts)
    assert rows.first().hashtags == ["b", "A", "b"]


def test_csv_table_on_feed(spark, sf001):
    rows = clean_messages(common.messages(spark, sf001)).select(*ENRICHED_COLUMNS)
    want = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else c for c, t in rows.dtypes])
    assert Counter(map(str, pipelines.csv_posts_table(spark, sf001).collect())) == Counter(map(str, want.collect()))


def test_cast_fields_reads_message_times_and_tags(spark):
    df = spark.createDataFrame([("Sun Mar 01 00:25:36 UTC 2026", "a|b|", "x"), ("2026-03-01 01:02:03", "", "4")], "created_at string, hashtags string, post_id string")
    got = [tuple(r) for r in cast_fields(df).collect()]
    assert got == [(datetime(2026, 3, 1, 0, 25, 36), ["a", "b"], None), (datetime(2026, 3, 1, 1, 2, 3), [], 4)]


def test_replay_starts_at_first_offset_not_older(spark, tmp_path):
    rows = [_message("a", 0, at=T1), _message("b", 1, at=T2), _message("late", 2, at=T1)]
    other = [r[:3] + (1,) + r[4:] for r in rows[:1]]
    spark.createDataFrame(rows + other, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "in" / "topic_messages.parquet"))
    got = pipelines.replay_topic_from_time(spark, str(tmp_path), T2.replace(tzinfo=timezone.utc), path=str(tmp_path / "in" / "topic_messages.parquet"), file_glob=None)
    assert sorted((r.partition, r.offset, r.text) for r in got.collect()) == [(0, 1, "b"), (0, 2, "late")]


def test_a_stopped_replay_goes_on_where_it_ended(spark, tmp_path):
    source, out, args = str(tmp_path / "in"), str(tmp_path / "out"), ["--checkpoint", str(tmp_path / "chk"), "--option"]

    def land(*offsets):
        spark.createDataFrame([_message(f"m{i}", i, at=T1) for i in offsets], MESSAGE_SCHEMA).write.mode("append").parquet(source)

    def replay(start):
        cli.main(["replay", "--messages", source, "--out", out, *args, f"startingOffsets={start}"])
        return sorted(r.offset for r in pipelines.read_replay(spark, out).collect())

    land(0, 1, 2, 3)
    topic = spark.read.parquet(source).first().topic
    start = json.dumps({topic: {"0": 2}})
    assert replay(start) == [2, 3]
    assert replay(start) == [2, 3]
    land(4, 5)
    assert replay(start) == [2, 3, 4, 5]
    with pytest.raises(ValueError, match="no options"):
        cli.main(["replay", "--messages", source, "--out", out, *args, "minPartitions=3"])


def test_search_scores(spark):
    texts = {1: "deep learning deep", 2: "learning to cook", 3: "nothing here at all", 4: None, 5: "...", 6: "deep sea"}
    posts = spark.createDataFrame(list(texts.items()), "id long, text string")
    phrases = spark.createDataFrame([(1, "Deep Learning", True), (2, "sea", False), (3, "absent", True)], "phrase_id int, phrase string, active boolean")
    words = {k: v.split() for k, v in texts.items() if v and v != "..."}
    mean = sum(map(len, words.values())) / len(words)

    def score(w: list[str]) -> float:
        total = 0.0
        for token in ("deep", "learning"):
            n, f = sum(token in x for x in words.values()), w.count(token)
            total += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(w) / mean)
        return round(total, 6)

    best = sorted(((-score(w), k) for k, w in words.items() if score(w)))[:2]
    got = text.ranked_matches(posts, phrases, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, i + 1, k, -s) for i, (s, k) in enumerate(best)]


def _post(post_id: int, body: str | None, received: datetime = T1, retweets: int = 0) -> tuple:
    return (post_id, T1, body, retweets, [("AI",)], (9, "Ann", "Rome", 1, True, T1, None), received)


def test_archive_prefers_live_posts(spark):
    posts = spark.createDataFrame([_post(1, "old"), _post(1, "new", T2)], POST_SCHEMA)
    messages = spark.createDataFrame([_message("m", 0, 1), _message("first", 1, 2), _message("second", 2, 2, T2)], MESSAGE_SCHEMA)
    legacy = spark.createDataFrame([("", str(i)) + ("",) * 15 for i in (2, 3)] + [("", "x") + ("",) * 15], LEGACY_SCHEMA)
    scorer = text.emoji_class
    got = archive.unified_posts(posts, messages, legacy, scorer).orderBy("post_id").collect()
    assert [(r.post_id, r.source, r.text) for r in got] == [(1, "live", "new"), (2, "topic", "second"), (3, "legacy", None)]


def test_export_has_no_names(spark):
    posts = spark.createDataFrame([_post(1, "hi @Ann_1, @ you@日本!"), _post(2, None)], POST_SCHEMA)
    a, b = archive.anonymous_posts(posts, "s").orderBy(F.col("text").desc_nulls_last()).collect()
    assert (a.text, b.text) == ("hi @user, @ you@user!", None)
    assert a.author_key == b.author_key and a.post_key != b.post_key
    assert a.author_key != archive.anonymous_posts(posts, "other").first().author_key


def test_communities_settle_when_labels_swap(spark):
    edges = spark.createDataFrame([("a", "b", 5), ("c", "d", 2), ("d", "e", 3)], "src string, dst string, weight long")
    links = {}
    for r in edges.collect():
        links.setdefault(r.src, {})[r.dst] = links.setdefault(r.dst, {})[r.src] = r.weight
    rounds = [{n: n for n in links}]
    while len(rounds) < 2 or rounds[-1] not in rounds[-3:-1]:
        now = {}
        for n, near in links.items():
            votes = Counter()
            for m, w in near.items():
                votes[rounds[-1][m]] += w
            now[n] = min(votes, key=lambda x: (-votes[x], x))
        rounds.append(now)
    want = {n: min(rounds[-1][n], rounds[-2][n]) for n in links}
    assert {r.node: r.community for r in settled_communities(edges).collect()} == want


def test_deletion_filter_gives_all_other_posts(spark, sf001):
    out = streams.stream_deletion_filter(spark, sf001)
    deleted = common.feed_notices(spark, sf001).where("notice_type = 'deletion'").select(F.col("status_id").alias("id"))
    want = common.posts(spark, sf001).join(deleted, "id", "left_anti").select(*out.columns)
    assert Counter(map(str, out.collect())) == Counter(map(str, want.collect()))


def test_history_table_is_replaced(spark, sf001):
    from postflow.plans.users import user_profile_history

    first = user_profile_history(spark, sf001, "history_test").count()
    user_profile_history(spark, sf001, "history_test")
    assert spark.table("history_test").count() == first > 0
