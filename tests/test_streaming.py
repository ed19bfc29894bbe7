"""Streaming jobs: restarts resume from the checkpoint, file sizing, stream equals batch.

Post rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from postflow.operators.enrich import enrich_posts
from postflow.operators.sentiment import Lexicon
from postflow.plans.pipelines import land_job, read_landed
from postflow.schema import POST_SCHEMA
from postflow.sources import streams
from postflow.streaming import jobs
from postflow.streaming.changelog import read_changelog

UTC = dt.timezone.utc


def _posts(spark, start, n, tags=("AI", "ml")):
    """Made-up posts in receipt order: times advance by 7 minutes, a few posts are 3 hours late."""
    rows = []
    for i in range(start, start + n):
        t = dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=7 * i) - dt.timedelta(hours=3 * (i % 13 == 5))
        user = None if i % 11 == 0 else (100 + i % 4, f"user {i % 4}", "Town, Land", i, i % 2 == 0, t, None)
        rows.append((i, t, f"post {i}. good", i % 5, [(x,) for x in tags[: i % 3]], user, t + dt.timedelta(seconds=5)))
    return spark.createDataFrame(rows, POST_SCHEMA)


def _land(spark, df, folder):
    df.write.mode("append").parquet(folder)


def test_restart_adds_only_new_input(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    lex = Lexicon.from_pairs(spark, [("good", 1)])
    _land(spark, _posts(spark, 0, 25), src)
    streams.run_to_end(land_job(spark, src, lex, out, chk))
    assert read_landed(spark, out).count() == 25
    streams.run_to_end(land_job(spark, src, lex, out, chk))
    assert read_landed(spark, out).count() == 25
    _land(spark, _posts(spark, 25, 5), src)
    streams.run_to_end(land_job(spark, src, lex, out, chk))
    landed = read_landed(spark, out)
    assert landed.count() == 30
    assert landed.select("post_id").distinct().count() == 30


def test_stream_equals_batch(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    lex = Lexicon.from_pairs(spark, [("good", 1)])
    posts = _posts(spark, 0, 40)
    _land(spark, posts, src)
    streams.run_to_end(land_job(spark, src, lex, out, chk, max_files_per_trigger=1))
    batch = enrich_posts(spark.read.schema(POST_SCHEMA).parquet(src), lex, with_date=True)
    got = read_landed(spark, out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_file_sizing_one_writer_ten_rows_per_file(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    _land(spark, _posts(spark, 0, 25).repartition(3), src)
    df = streams.source_posts(spark, src, streaming=True)
    w = streams.sink_files(df, out, chk, max_records_per_file=10, writers=1)
    streams.run_to_end(streams.stream_trigger(w).start())
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    sizes = sorted(spark.read.parquet(f"{out}/{f}").count() for f in files)
    assert sizes == [5, 10, 10]


def test_update_mode_counts_survive_restart(spark, tmp_path):
    src, table, chk = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "chk")
    _land(spark, _posts(spark, 0, 30), src)

    def run():
        counts = jobs.hashtag_counts_stream(streams.source_posts(spark, src, streaming=True))
        streams.run_to_end(jobs.run_update_table(counts, table, chk))

    run()
    _land(spark, _posts(spark, 30, 30), src)
    run()
    got = read_changelog(spark, table, ["hour", "hashtag"])
    allp = spark.read.schema(POST_SCHEMA).parquet(src)
    want = jobs.hashtag_counts_stream(allp)
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_dedupe_passes_each_id_once(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    posts = _posts(spark, 0, 20)
    _land(spark, posts.unionByName(posts), src)
    q = jobs.run_append(jobs.dedupe_stream(streams.source_posts(spark, src, streaming=True)), out, chk)
    streams.run_to_end(q)
    got = spark.read.parquet(out)
    assert got.count() == 20 and got.select("id").distinct().count() == 20


@pytest.mark.parametrize("batches", [[[0, 60, 40, 47]], [[0, 40], [60, 47]], [[0], [48], [49, 96], [98]]])
def test_dedupe_forgets_an_id_after_48_hours(spark, tmp_path, batches):
    """Receipts of one made-up post at these hours, in one batch or with restarts between; others keep time moving."""
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    post = _posts(spark, 0, 1).drop("received_at")
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for hours in batches:
        _land(spark, post.crossJoin(spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in hours], "received_at timestamp")), src)
        streams.run_to_end(jobs.run_append(jobs.dedupe_stream(streams.source_posts(spark, src, streaming=True)), out, chk))
    got = sorted(int((r[0] - start.replace(tzinfo=None)).total_seconds() // 3600) for r in spark.read.parquet(out).select("received_at").collect())
    want, first = [], None
    for h in (h for hours in batches for h in sorted(hours)):
        if first is None or h > first + 48:
            want.append(h)
            first = h
    assert got == want and len(got) > 1


def _sessions_batch(posts):
    from pyspark.sql import functions as F

    rows = posts.where(F.col("user").isNotNull())
    s = rows.groupBy(F.col("user.id").alias("user_id"), F.session_window("created_at", "30 minutes").alias("w")).count()
    return s.select("user_id", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                    F.col("count").alias("rows"))


def test_sessions_continue_after_restart(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    first, second = _posts(spark, 0, 40), _posts(spark, 40, 40)
    _land(spark, first, src)

    def run():
        streams.run_to_end(jobs.run_append(jobs.sessions_stream(streams.source_posts(spark, src, streaming=True)), out, chk))

    run()
    _land(spark, second, src)
    run()
    closed = spark.read.schema("user_id bigint, session_start timestamp, session_end timestamp, rows bigint").parquet(out)
    got = closed.unionByName(jobs.open_sessions(spark, chk))
    want = _sessions_batch(first.unionByName(second))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedupe_restart_emits_no_id_twice(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    first = _posts(spark, 0, 20)
    _land(spark, first, src)

    def run():
        streams.run_to_end(jobs.run_append(jobs.dedupe_stream(streams.source_posts(spark, src, streaming=True)), out, chk))

    run()
    _land(spark, first.unionByName(_posts(spark, 20, 10)), src)
    run()
    got = spark.read.parquet(out)
    assert got.count() == 30 and got.select("id").distinct().count() == 30


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    import glob

    from postflow.plans.streams import compact_files

    src, landed, chk = str(tmp_path / "in"), str(tmp_path / "landed"), str(tmp_path / "chk")
    lex = Lexicon.from_pairs(spark, [("good", 1)])
    for i in range(6):
        _land(spark, _posts(spark, i * 10, 10).repartition(3), src)
    streams.run_to_end(land_job(spark, src, lex, landed, chk, max_files_per_trigger=1))
    name = f"posts_{os.getpid()}_{int(time.time())}"
    before = read_landed(spark, landed)
    after = compact_files(spark, name, landed, str(tmp_path / "compacted"))
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    n_before = len(glob.glob(f"{landed}/post_date=*/*.parquet"))
    n_after = len(glob.glob(f"{tmp_path}/compacted/post_date=*/*.parquet"))
    assert n_after < n_before
    assert n_after == len(glob.glob(f"{tmp_path}/compacted/post_date=*"))

    # The stream goes on: readers see new posts at once, and each post once after the next compaction too.
    _land(spark, _posts(spark, 60, 10), src)
    streams.run_to_end(land_job(spark, src, lex, landed, chk))
    now = read_landed(spark, landed)
    assert now.count() == 70
    for _ in range(2):
        seen = spark.table(name)
        assert seen.exceptAll(now).count() == 0 and now.exceptAll(seen).count() == 0
        compact_files(spark, name, landed, str(tmp_path / f"compacted-{_}"))


def test_ingest_sets_bad_messages_aside(spark, tmp_path, sf001):
    from postflow.plans.pipelines import ingest_job
    from postflow.plans.topic import QUARANTINE_SCHEMA, quarantine
    from postflow.plans import common

    out, chk, bad = str(tmp_path / "posts"), str(tmp_path / "chk"), str(tmp_path / "bad")
    ingest_job(spark, out, chk, messages_path=sf001, file_glob="topic_messages.parquet", quarantine_path=bad,
               console_rows=1)
    got = spark.read.schema(QUARANTINE_SCHEMA).parquet(bad)
    want = quarantine(common.messages(spark, sf001))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(out).count() == common.messages(spark, sf001).where("value IS NOT NULL").count()


def test_saved_model_labels_a_stream_like_a_batch(spark, tmp_path, sf001):
    from pyspark.ml import PipelineModel

    from postflow.plans import common, ml

    model_path = str(tmp_path / "model")
    lex = common.lexicon(spark, sf001)
    ml.train_sentiment(ml.labelled_posts(spark, sf001), lex, model_path)
    model = PipelineModel.load(model_path)
    stream = streams.source_posts(spark, sf001, streaming=True, file_glob="posts.parquet")
    out, chk = str(tmp_path / "pred"), str(tmp_path / "chk")
    streams.run_to_end(jobs.run_append(ml.predict_sentiment(stream, model, lex), out, chk))
    got = spark.read.parquet(out)
    want = ml.predict_sentiment(common.posts(spark, sf001), model, lex)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
