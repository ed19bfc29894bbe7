"""Several tables from one pass, with made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.schema import MESSAGE_SCHEMA
from postflow.sources import streams
from postflow.streaming import fanout


def _run(df, writer, checkpoint):
    streams.run_to_end(streams.stream_trigger(streams.stream_recovery(df.writeStream.foreachBatch(writer), checkpoint)).start())


def test_a_crash_between_two_tables_loses_and_repeats_nothing(spark, tmp_path):
    source, one, two = (str(tmp_path / x) for x in ("in", "one", "two"))
    passes = spark.sparkContext.accumulator(0)
    spark.range(100).repartition(2).write.parquet(source)

    def prepare(batch):
        passes.add(1)
        return batch.withColumn("half", F.col("id") % 2)

    def crash(rows):
        raise RuntimeError("stopped for the test")

    def writer(second):
        return fanout.fanout_writer(prepare, {one: lambda rows: rows.where("half = 0"), two: second})

    def stream():
        return spark.readStream.schema("id long").parquet(source)

    with pytest.raises(Exception, match="stopped for the test"):
        _run(stream(), writer(crash), str(tmp_path / "chk"))
    assert fanout.read_batches(spark, one, "id long, half long").count() == 50
    assert fanout.read_batches(spark, two, "id long, half long").count() == 0
    for _ in range(2):
        spark.range(100, 110).coalesce(1).write.mode("append").parquet(source)
        _run(stream(), writer(lambda rows: rows.where("half = 1")), str(tmp_path / "chk"))
    for path, n in ((one, 60), (two, 60)):
        assert fanout.read_batches(spark, path, "id long, half long").count() == n
    assert passes.value >= 3


def test_each_text_is_matched_once_for_all_topics(spark):
    topics = {"money": ["bitcoin", "Crypto coin"], "ai": ["robots", "AI"], "none": ["!!"]}
    texts = ["AI buys bitcoin", "coin of CRYPTO", "crypto", "robots, robots and AI", None, "", "bitcoin"]
    posts = spark.createDataFrame([*enumerate(texts), (6, "bitcoin"), (None, "ai")], "id long, text string")
    rows = fanout.with_topics(posts, topics)
    assert rows.columns == ["id", "text", "topics"]
    got = sorted(((r.id, r.topics) for r in rows.collect()), key=str)
    assert got == [(0, ["money", "ai"]), (1, ["money"]), (3, ["ai"]), (6, ["money"]), (6, ["money"]), (None, ["ai"])]
    assert fanout.with_topics(posts, {}).count() == 0
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bitcoin)") == 1


def test_figures_of_a_batch_survive_a_stop_after_its_rows(spark, tmp_path):
    rows, report = str(tmp_path / "rows"), str(tmp_path / "report")
    sound = "Sun Mar 01 00:00:00 UTC 2026, 7, 5, Paris, 10, true, Mon Jan 05 10:00:00 UTC 2015, null, Neutral, 0, 25, 36, 0, 115, ai|, 7, Ann, 4, hello"
    at = dt.datetime(2026, 3, 1, 0, 1, 0, 500_000, dt.timezone.utc)
    values = [sound.encode(), sound.encode(), b"junk", None]
    batch = spark.createDataFrame([(None, v, "t", 0, i, at) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    want = (0, dt.date(2026, 3, 1), 4, 1, 1, 60.5)
    fanout.ingest_writer(rows, report)(batch, 0)
    assert [tuple(r) for r in fanout.read_batches(spark, report, fanout.REPORT).collect()] == [want]
    fanout.ingest_writer(rows, report)(batch, 0)
    fanout.ingest_writer(rows, str(tmp_path / "late"))(batch, 0)  # the rows are there, the report is not
    assert [tuple(r) for r in fanout.read_batches(spark, str(tmp_path / "late"), fanout.REPORT).collect()] == [want]
    assert spark.read.parquet(f"{rows}/batch_id=*").count() == 3
