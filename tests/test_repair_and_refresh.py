"""Repair of shifted messages, and the hashtag table that is renewed by date, on made-up rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postflow.operators.records import repair_shifted
from postflow.plans import hashtags, topic
from postflow.schema import ENRICHED_SCHEMA, MESSAGE_SCHEMA, POST_SCHEMA
from postflow.session import unique_name
from postflow.sources import tables

# A made-up message; the name, the retweet count and the text follow.
START = "Sun Mar 01 00:25:36 UTC 2026, 77, 5, Paris, 10, true, Mon Jan 05 10:00:00 UTC 2015, null, Neutral, 0, 25, 36, 0, 115, ai|ML|, 77"


@pytest.mark.parametrize(
    ("end", "want"),
    [
        ("Ann, Jr, 4, hello", ("Ann, Jr", 4, "hello")),
        ("Ann,  Jr , MD ,  4 , hello, you,  all ", ("Ann,  Jr , MD", 4, "hello, you,  all ")),
        ("Ann, Jr, 4, ", ("Ann, Jr", 4, "")),
        ("Ann, Jr, 4, 5", ("Ann, Jr", 4, "5")),  # the last part is text
        ("Ann, Jr, 4, 5, end", None),  # either number can be the count
        ("Ann, Jr, 99999999999, 5, end", ("Ann, Jr, 99999999999", 5, "end")),
        ("Ann, 4, hello, 5, you", None),  # nothing is shifted
        ("Ann, Jr, +4, end", None),
        ("Ann, Jr, 4", None),
        ("Ann", None),
    ],
)
def test_a_comma_in_the_name_is_found(spark, end, want):
    rows = spark.createDataFrame([(1, f"{START}, {end}"), (2, None), (3, "junk"), (4, f"{START.replace(', 77, 5', ', 78, 5')}, {end}")], "n int, value string")
    got = repair_shifted(rows).collect()
    assert [(r.user_name, r.retweet_count, r.text) for r in got] == ([want] if want else [])
    if want:
        assert (got[0].n, got[0].post_id, got[0].location, got[0].time_zone, got[0].hashtags, got[0].user_created_year) == (1, 77, "Paris", None, ["ai", "ML"], 2015)


def test_repaired_messages_are_added_once(spark, tmp_path):
    values = [f"{START}, Ann, Jr, 4, hello", f"{START}, Ann, 4, hello", f"{START}, Ann, Jr, 4, 5, x", "junk", None]
    rows = [(None, v and v.encode(), "t", 0, i, datetime(2026, 3, 1)) for i, v in enumerate(values)]
    messages = spark.createDataFrame([*rows, rows[0]], MESSAGE_SCHEMA)
    name = unique_name("repaired")
    schema = f"topic string, partition int, offset bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENRICHED_SCHEMA)}"
    tables.declare_table(spark, name, spark.createDataFrame([], schema).schema, str(tmp_path / "posts"))
    for _ in range(2):
        left = topic.repair_job(messages, name)
        assert sorted((r.offset, r.reason) for r in left.collect()) == [(2, "bad_field"), (3, "short"), (4, "null_value")]
        assert [r.offset for r in spark.table(name).collect()] == [0]


def _post(i: int, day: int, received: int, *tags: str) -> tuple:
    at = datetime(2026, 3, day, 12, tzinfo=timezone.utc)
    return (i, at, "x", 0, [(t,) for t in tags], None, datetime(2026, 3, received, 13, tzinfo=timezone.utc))


def test_only_touched_dates_are_renewed(spark, tmp_path):
    path = str(tmp_path / "hashtags")
    rows = [_post(1, 1, 1, "a", "A"), _post(2, 2, 2, "b"), _post(3, 3, 3), _post(3, 3, 3)]

    def state() -> list[tuple]:
        return sorted((r.post_date.day, r.hashtag, r.last_run) for r in hashtags.read_hashtags(spark, path).collect())

    def run(until: datetime | None = None) -> list[int]:
        return [d.day for d in hashtags.refresh_hashtags(spark.createDataFrame(rows, POST_SCHEMA), path, until)]

    assert run(datetime(2026, 3, 3, tzinfo=timezone.utc)) == [1, 2]
    assert state() == [(1, "A", 1), (1, "a", 1), (2, "b", 1)]
    assert run() == [3]
    assert run() == []  # nothing new
    rows += [_post(4, 2, 4, "c"), _post(5, 4, 4, "d")]
    before = {str(f) for f in (tmp_path / "hashtags" / "rows").rglob("*.parquet")}
    assert run() == [2, 4]
    assert state() == [(1, "A", 1), (1, "a", 1), (2, "b", 3), (2, "c", 3), (4, "d", 3)]
    written = {str(f) for f in (tmp_path / "hashtags" / "rows").rglob("*.parquet")} - before
    assert {f.split("post_date=")[1][:10] for f in written} == {"2026-03-02", "2026-03-04"}

    # A run that was stopped before it was recorded leaves files that nobody reads, and the next one does its work.
    stray = hashtags.read_hashtags(spark, path).select("post_hour", "hashtag", F.lit("v_stray").alias("version"), "post_date")
    stray.write.mode("append").partitionBy("version", "post_date").parquet(f"{path}/rows")
    assert len(state()) == 5
