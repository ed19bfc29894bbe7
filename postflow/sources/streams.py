"""Readers and writers for posts and topic messages, batch or streaming.

The message topic is Kafka when bootstrap servers are given.  Without them it
is a *file transport*: a folder of Parquet files with the same ``(key, value,
topic, partition, offset, timestamp)`` columns, so every job around the topic
runs and can be tested without a broker.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.schema import MESSAGE_SCHEMA, POST_SCHEMA

log = logging.getLogger(__name__)


def _reader(spark: SparkSession, streaming: bool, schema, file_glob: str | None, max_files: int | None):
    r = spark.readStream if streaming else spark.read
    r = r.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if streaming and max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r


def _spread_files(df: DataFrame, spark: SparkSession, schema, fmt: str, path: str, file_glob: str | None) -> DataFrame:
    """Spread a file stream over the cores when its files offer fewer splits than cores.

    The split count of the same files read as a batch decides: large sources
    are left alone (no shuffle); a few small files get a round-robin shuffle
    per micro-batch so that text parsing does not run in one task.
    """
    r = spark.read.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    target = spark.sparkContext.defaultParallelism
    if r.format(fmt).load(path).rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def source_posts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Landed post files with the fixed nested post schema (never inferred).

    ``path`` is a folder; ``file_glob`` picks files inside it.  For streaming,
    ``max_files_per_trigger`` bounds each micro-batch; ``spread`` spreads a
    source of few small files over the cores.
    """
    r = _reader(spark, streaming, POST_SCHEMA, file_glob, max_files_per_trigger)
    df = r.format(fmt).load(path)
    return _spread_files(df, spark, POST_SCHEMA, fmt, path, file_glob) if spread else df


def _from_offsets(offsets: str) -> Column:
    """Whether a message is at or after its partition's start in ``offsets``; partitions not named there have no messages."""
    starts = [(topic, int(part), first) for topic, parts in json.loads(offsets).items() for part, first in parts.items()]
    if any(first < -2 or first == -1 for *_, first in starts):
        raise ValueError("a message folder can start at offsets or at -2, its start")
    here = [(F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") >= first) for topic, part, first in starts]
    return reduce(or_, here, F.lit(False))


def source_topic(
    spark: SparkSession,
    topic: str | None = None,
    servers: str | None = None,
    path: str | None = None,
    streaming: bool = True,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool = False,
    start_time: datetime | None = None,
    **options,
) -> DataFrame:
    """Messages of one topic: Kafka when ``servers`` is given, else a Parquet folder at ``path``.

    For Kafka, pass ``minPartitions`` in ``options`` to split offset ranges
    over more tasks; for a folder, ``spread`` spreads few small files over the cores.
    ``start_time`` (with a time zone) starts each partition at its first offset whose message is not older; a Kafka
    partition without one starts at its end.  ``startingOffsets`` names offsets instead: ``earliest``, or JSON such as
    ``{"posts": {"0": 23, "1": -2}}``, where -2 is a partition's start.  A folder takes no other options.
    """
    if servers:
        r = (spark.readStream if streaming else spark.read).format("kafka")
        r = r.option("kafka.bootstrap.servers", servers).option("subscribe", topic)
        if start_time:
            r = r.option("startingTimestamp", str(int(start_time.timestamp() * 1000)))
            r = r.option("startingOffsetsByTimestampStrategy", "latest")
        return r.options(**options).load()
    if path is None:
        raise ValueError("give Kafka servers or a message folder path")
    offsets = options.pop("startingOffsets", "earliest")
    if options:
        raise ValueError(f"a message folder has no options {sorted(options)}")
    r = _reader(spark, streaming, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)
    df = r.parquet(path)
    if offsets != "earliest":
        df = df.where(_from_offsets(offsets))
    if start_time:
        log_files = _reader(spark, False, MESSAGE_SCHEMA, file_glob, None).parquet(path)
        first = log_files.where(F.col("timestamp") >= F.lit(start_time)).groupBy("topic", "partition").agg(F.min("offset").alias("first"))
        df = df.join(first, ["topic", "partition"]).where(F.col("offset") >= F.col("first")).select(*MESSAGE_SCHEMA.names)
    return _spread_files(df, spark, MESSAGE_SCHEMA, "parquet", path, file_glob) if spread else df


def sink_topic(
    messages: DataFrame,
    topic: str | None = None,
    servers: str | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    **options,
):
    """Publish ``(key, value)`` strings: to Kafka when ``servers`` is given, else to a Parquet folder.

    Batch input is written at once; streaming input returns a started-query
    writer configured with ``checkpoint`` (call ``start()`` or use a trigger).
    """
    kv = messages.select("key", "value")
    if messages.isStreaming:
        w = kv.writeStream.option("checkpointLocation", checkpoint)
        if servers:
            w = w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        else:
            w = w.format("parquet").option("path", path)
        for k, v in options.items():
            w = w.option(k, v)
        return w
    if servers:
        kv.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).options(**options).save()
    else:
        kv.write.mode("append").parquet(path)
    return None


def _print_batch(rows: int):
    def show(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # counted and shown, but evaluated once
        print(f"-------- batch {batch_id}: {batch.count()} rows, {rows} shown at most --------", flush=True)
        batch.show(rows, truncate=False)
        batch.unpersist()

    return show


def sink_console(df: DataFrame, rows: int = 20, checkpoint: str | None = None) -> DataStreamWriter:
    """Print each micro-batch's number of rows and its first ``rows`` rows to standard output.

    Uses ``foreachBatch`` with ``show``, which fetches only the rows it prints;
    Spark's built-in console sink would send every row of the batch to the driver.
    """
    w = df.writeStream.foreachBatch(_print_batch(rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w


def sink_file_sizing(df: DataFrame, writers: int | None = None) -> DataFrame:
    """Optionally fix the number of writer tasks per batch (a shuffle); default keeps source parallelism."""
    return df.repartition(writers) if writers else df


def sink_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_records_per_file: int | None = 10_000,
    partition_by: tuple[str, ...] = (),
    writers: int | None = None,
    **options,
) -> DataStreamWriter:
    """Append files to ``path`` with a checkpoint, so a restart writes only new input."""
    w = sink_file_sizing(df, writers).writeStream.format(fmt).outputMode("append")
    w = w.option("path", path).option("checkpointLocation", checkpoint)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    return w


def stream_trigger(writer: DataStreamWriter, interval: str | None = None, once: bool = False) -> DataStreamWriter:
    """Processing-time micro-batches every ``interval``, or one run over the available input."""
    if once or interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def stream_recovery(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Checkpoint offsets and sink commits so a restarted query resumes where it stopped."""
    return writer.option("checkpointLocation", checkpoint)


def stream_fanout(spark: SparkSession, writers: list[DataStreamWriter], wait: bool = True) -> list[StreamingQuery]:
    """Start one query per sink on the same stream; fail when any of them fails.

    Each sink has its own checkpoint, so each recovers on its own.  With
    ``wait`` the call returns when all queries end and raises the first error,
    after stopping the other queries.
    """
    queries = [w.start() for w in writers]
    if not wait:
        return queries
    remaining = list(queries)
    try:
        while remaining:
            # Each query is asked in turn, so that none can end unseen, and other queries of the session don't matter.
            for q in list(remaining):
                if q.awaitTermination(1):  # raises the query's error, if it failed
                    remaining.remove(q)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    return queries


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
