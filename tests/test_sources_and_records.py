"""Topic transport, key modes, casts, time text and tag filters.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postflow.operators import enrich, records
from postflow.operators.filters import filter_has_hashtags
from postflow.sources import streams

UTC = dt.timezone.utc


def test_filter_has_hashtags_for_arrays_and_packed_text(spark):
    arrays = spark.createDataFrame([([],), (["a"],), (None,)], "hashtags array<string>")
    assert [r.hashtags for r in filter_has_hashtags(arrays).collect()] == [["a"]]
    packed = spark.createDataFrame([("",), ("a|",), (None,)], "hashtags string")
    assert [r.hashtags for r in filter_has_hashtags(packed).collect()] == ["a|"]


def test_cast_fields_turns_failures_into_nulls(spark):
    df = spark.createDataFrame([("12", "x", "true", "3000000000")],
                               "post_hour string, followers_count string, is_verified string, post_id string")
    r = records.cast_fields(df).first()
    assert (r.post_hour, r.followers_count, r.is_verified, r.post_id) == (12, None, True, 3000000000)


def test_timestamp_text_both_ways(spark):
    t = dt.datetime(2026, 3, 1, 0, 25, 36, tzinfo=UTC)
    df = spark.createDataFrame([(t,), (None,)], "created_at timestamp")
    text = enrich.timestamp_text(df, ["created_at"])
    assert [r.created_at for r in text.collect()] == ["Sun Mar 01 00:25:36 UTC 2026", None]
    back = enrich.timestamp_text(text, ["created_at"], direction="parse").collect()
    assert back[0].created_at.replace(tzinfo=None) == dt.datetime(2026, 3, 1, 0, 25, 36) and back[1].created_at is None


def test_message_key_modes(spark):
    df = spark.createDataFrame([(30,), (10,), (30,), (20,)], "post_id bigint")
    by_id = sorted(r.key for r in records.message_keys(df).collect())
    assert by_id == ["10", "20", "30", "30"]
    seq = sorted((r.post_id, r.key) for r in records.message_keys(df, "sequence").collect())
    assert seq == [(10, "0"), (20, "1"), (30, "2"), (30, "2")]


def test_topic_file_transport_round_trip(spark, tmp_path):
    path = str(tmp_path / "topic")
    msgs = spark.createDataFrame([("1", "a, b"), ("2", None)], "key string, value string")
    streams.sink_topic(msgs, path=path)
    streams.sink_topic(msgs, path=path)
    back = streams.source_topic(spark, path=path, streaming=False).select(
        F.col("key").cast("string"), F.col("value").cast("string")
    )
    assert sorted(back.collect(), key=str) == sorted(msgs.collect() * 2, key=str)


def test_decode_payload_keeps_broker_fields(spark):
    df = spark.createDataFrame(
        [(bytearray(b"k"), bytearray("café".encode()), "t", 0, 5, dt.datetime(2026, 3, 1, tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    r = records.decode_payload(df).first()
    assert (r.key, r.value, r.topic, r.partition, r.offset) == ("k", "café", "t", 0, 5)
