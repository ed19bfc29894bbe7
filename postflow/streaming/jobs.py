"""Streaming jobs over the posts feed, deletion notices and the message topic.

Every job takes a streaming DataFrame (or builds one from a folder), writes to
a sink with its own checkpoint, and so resumes after a stop without losing or
repeating output.  The ``*_stream`` functions are the pure transforms; the
``run_*`` functions start the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import lower_tags
from postflow.operators.records import JSON_OPTIONS
from postflow.operators.sentiment import Lexicon, with_post_sentiment
from postflow.plans.topic import clean_messages
from postflow.sources import streams
from postflow.streaming.changelog import changelog_writer


# ----------------------------------------------------------- running counts

def hashtag_counts_stream(posts: DataFrame) -> DataFrame:
    """Running tag occurrences per (UTC hour, lower-cased tag); every row counts."""
    tags = posts.select(tp.utc_hour_start("created_at").alias("hour"), F.explode(lower_tags("hashtag_entities")).alias("hashtag"))
    return tags.groupBy("hour", "hashtag").agg(F.count("*").alias("occurrences"))


def sentiment_counts_stream(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Running posts rows per (UTC hour, sentiment label); every row counts."""
    labelled = with_post_sentiment(posts.select("created_at", "text"), lexicon)
    return labelled.groupBy(tp.utc_hour_start("created_at").alias("hour"), "sentiment").agg(F.count("*").alias("rows"))


def run_update_table(counts: DataFrame, table_path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Maintain an aggregation in update mode as a changelog table (see ``streaming.changelog``)."""
    w = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path))
    w = streams.stream_recovery(w, checkpoint)
    return streams.stream_trigger(w, interval).start()


# --------------------------------------------------------------- dedupe

def _first_receipts(forget_after: int):
    """Keep each id's first receipt as state, and pass rows on that find none or one over ``forget_after`` microseconds old."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, times = (np.frombuffer(x, np.int64).tolist() for x in (state.get if state.exists else (b"", b"")))
        first, passed, forgotten = dict(zip(ids, times, strict=True)), [], state.getCurrentWatermarkMs() * 1000 - forget_after
        if not state.hasTimedOut:
            rows = pd.concat(list(batches)).sort_values("at")
            for post, at, row in zip(rows["id"].tolist(), rows["at"].tolist(), rows["row"], strict=True):
                if post not in first or at > first[post] + forget_after:
                    first[post] = at
                    passed.append(row)
        first = {post: at for post, at in first.items() if at >= forgotten}
        if first:
            state.update(tuple(np.fromiter(x, np.int64, len(first)).tobytes() for x in (first.keys(), first.values())))
            state.setTimeoutTimestamp((min(first.values()) + forget_after) // 1000 + 1)
        elif state.exists:
            state.remove()
        if passed:
            yield pd.DataFrame({"row": passed})

    return run


def dedupe_stream(posts: DataFrame, forget_after: timedelta = timedelta(hours=48), groups: int = 1024) -> DataFrame:
    """Pass each post id on once; an id is forgotten ``forget_after`` of receipt time after its first receipt.

    The rule holds within a micro-batch as between them, whatever their size.  Ids are dealt to ``groups`` by their hash;
    a group's state has two numbers for each id, and those that the watermark on ``received_at`` has passed are dropped.
    Rows received more than ``forget_after`` before the newest one are late and may be dropped too.
    """
    columns = [F.pmod(F.xxhash64("id"), F.lit(groups)).alias("nth"), "id", "received_at", F.unix_micros("received_at").alias("at")]
    rows = posts.withWatermark("received_at", f"{forget_after.total_seconds()} seconds")
    rows = rows.select(*columns, F.to_json(F.struct(*posts.columns), JSON_OPTIONS).alias("row")).groupBy("nth")
    first = rows.applyInPandasWithState(
        _first_receipts(forget_after // timedelta(microseconds=1)), "row string", "ids binary, times binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return first.select(F.from_json("row", posts.schema, JSON_OPTIONS).alias("post")).select("post.*")


def run_append(df: DataFrame, path: str, checkpoint: str, interval: str | None = None, **options) -> StreamingQuery:
    w = streams.sink_files(df, path, checkpoint, max_records_per_file=None, **options)
    return streams.stream_trigger(w, interval).start()


# ------------------------------------------------------------- sessions

# A session window also takes in a row exactly at its end, so it is one microsecond shorter than the 30 minutes of silence.
SESSION_GAP = "29 minutes 59 seconds 999999 microseconds"


def _session_end(window_end: Column) -> Column:
    return (window_end + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end")


def sessions_stream(posts: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Per-account activity sessions: a post less than 30 minutes after the previous one joins its session.

    Sessions are emitted when the watermark (``lateness`` behind the newest
    post time) passes their end; rows later than that would be dropped, so
    ``lateness`` must exceed the feed's worst delay.
    """
    rows = posts.where(F.col("user").isNotNull() & F.col("user.id").isNotNull()).withWatermark("created_at", lateness)
    s = rows.groupBy(F.col("user.id").alias("user_id"), F.session_window("created_at", SESSION_GAP).alias("w")).agg(
        F.count("*").alias("rows")
    )
    return s.select("user_id", F.col("w.start").alias("session_start"), _session_end(F.col("w.end")), "rows")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open in a session query's state (not yet emitted), read from its checkpoint."""
    st = spark.read.format("statestore").load(checkpoint)
    v = F.col("value")
    return st.select(
        v["_groupingexpression"].alias("user_id"), v["session_window"]["start"].alias("session_start"),
        _session_end(v["session_window"]["end"]), v["count"].alias("rows"),
    )


# ------------------------------------------------------ watermarked counts

def watermarked_hashtag_counts_stream(posts: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly tag occurrences, each hour final once the watermark passes it; later rows are dropped."""
    rows = posts.withWatermark("created_at", lateness)
    tags = rows.select("created_at", F.explode(lower_tags("hashtag_entities")).alias("hashtag"))
    c = tags.groupBy(F.window("created_at", "1 hour").alias("w"), "hashtag").agg(F.count("*").alias("occurrences"))
    return c.select(F.col("w.start").alias("hour"), "hashtag", "occurrences")


def closed_hashtag_hours_stream(posts: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Tag occurrences of each hour that ended ``lateness`` before the newest post, without posts received that late.

    Posts without tags move the watermark too: an inner explode would filter them out before it.
    """
    rows = posts.withWatermark("created_at", lateness).select(
        "created_at", "received_at", F.explode_outer(lower_tags("hashtag_entities")).alias("hashtag")
    )
    limit = tp.utc_hour_start("created_at") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    counts = rows.where(F.col("hashtag").isNotNull() & (F.col("received_at") < limit)).groupBy(
        F.window("created_at", "1 hour").alias("w"), "hashtag"
    )
    return counts.agg(F.count("*").alias("occurrences")).select(F.col("w.start").alias("hour"), "hashtag", "occurrences")


# ------------------------------------------------------- deletion filter

def deletion_filter_stream(posts: DataFrame, notices: DataFrame, hold: str = "72 hours", lateness: str = "1 hour") -> DataFrame:
    """Posts that no deletion notice names: a stream-stream left outer join on the post id.

    A post is held for ``hold`` after its receipt.  Any notice received until then removes it, also one received long
    before the post, so notices stay in the state for good (two numbers each).  ``lateness`` is how far either input
    may arrive out of order.  :func:`held_posts` gives the posts that are still held when a run ends.
    """
    deleted = notices.where("notice_type = 'deletion' and status_id is not null")
    deleted = deleted.select("status_id", F.col("received_at").alias("deleted_at")).withWatermark("deleted_at", lateness)
    in_time = F.col("deleted_at") <= F.col("received_at") + F.expr(f"INTERVAL {hold}")
    joined = posts.withWatermark("received_at", lateness).join(deleted, (F.col("id") == F.col("status_id")) & in_time, "left_outer")
    return joined.where("status_id is null").select(*posts.columns)


def held_posts(spark: SparkSession, checkpoint: str, hold: str = "72 hours") -> DataFrame:
    """Posts that a deletion filter still holds and that no notice has named so far, from its checkpoint."""
    posts, notices = (
        spark.read.format("statestore").option("joinSide", side).load(checkpoint).select("value.*") for side in ("left", "right")
    )
    in_time = F.col("deleted_at") <= F.col("received_at") + F.expr(f"INTERVAL {hold}")
    return posts.join(notices, (F.col("id") == F.col("status_id")) & in_time, "left_anti")


# ---------------------------------------------------- topic to hashtags

def topic_hashtags_stream(messages: DataFrame) -> DataFrame:
    """Clean topic messages straight to (post_id, post_hour, hashtag) rows, tags as written."""
    clean = clean_messages(messages)
    return clean.select("post_id", "post_hour", F.explode("hashtags").alias("hashtag"))
