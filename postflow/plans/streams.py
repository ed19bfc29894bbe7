"""Streaming jobs run once over the available input of a folder of tables.

Each function starts the streaming query with a fresh checkpoint, lets it
process every available file (``availableNow``), and returns the result it
maintains, read back.  The same queries run continuously with a
processing-time trigger in production.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.plans import common
from postflow.plans.pipelines import land_job, read_landed
from postflow.schema import FEED_NOTICE_SCHEMA, POST_COLUMNS, POST_SCHEMA, STORED_COLUMNS
from postflow.session import run_dir, stream_path, unique_name
from postflow.sources import streams
from postflow.streaming import fanout, jobs
from postflow.streaming.changelog import read_changelog


def _posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.source_posts(spark, stream_path(data_dir, "posts"), streaming=True, spread=True)


def stream_hashtag_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly tag occurrences, kept in update mode as a changelog table."""
    base = run_dir(spark, "stream_hashtag_counts")
    q = jobs.run_update_table(jobs.hashtag_counts_stream(_posts_stream(spark, data_dir)), f"{base}/table", f"{base}/checkpoint")
    streams.run_to_end(q)
    return read_changelog(spark, f"{base}/table", ["hour", "hashtag"]).select("hour", "hashtag", "occurrences")


def stream_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly sentiment counts, kept in update mode as a changelog table."""
    base = run_dir(spark, "stream_sentiment_counts")
    counts = jobs.sentiment_counts_stream(_posts_stream(spark, data_dir), common.lexicon(spark, data_dir))
    streams.run_to_end(jobs.run_update_table(counts, f"{base}/table", f"{base}/checkpoint"))
    return read_changelog(spark, f"{base}/table", ["hour", "sentiment"]).select("hour", "sentiment", "rows")


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post id passed on once (again only after 48 hours), appended to a folder."""
    base = run_dir(spark, "stream_dedupe")
    q = jobs.run_append(jobs.dedupe_stream(_posts_stream(spark, data_dir)), f"{base}/posts", f"{base}/checkpoint")
    streams.run_to_end(q)
    return spark.read.schema(POST_SCHEMA).parquet(f"{base}/posts").select(*POST_COLUMNS)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account sessions: those the stream has closed, plus those still open in its state."""
    base = run_dir(spark, "stream_sessions")
    q = jobs.run_append(jobs.sessions_stream(_posts_stream(spark, data_dir)), f"{base}/sessions", f"{base}/checkpoint")
    streams.run_to_end(q)
    closed = spark.read.schema("user_id bigint, session_start timestamp, session_end timestamp, rows bigint").parquet(
        f"{base}/sessions"
    )
    return closed.unionByName(jobs.open_sessions(spark, f"{base}/checkpoint"))


def stream_watermarked_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tag counts emitted once the two-hour watermark closes each hour."""
    base = run_dir(spark, "stream_watermarked_counts")
    q = jobs.run_append(jobs.watermarked_hashtag_counts_stream(_posts_stream(spark, data_dir)), f"{base}/counts",
                        f"{base}/checkpoint")
    streams.run_to_end(q)
    return spark.read.schema("hour timestamp, hashtag string, occurrences bigint").parquet(f"{base}/counts")


def stream_watermarked_hashtag_counts_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tag counts of the hours that the run has closed, without posts received over two hours after their hour."""
    base = run_dir(spark, "stream_closed_hours")
    q = jobs.run_append(jobs.closed_hashtag_hours_stream(_posts_stream(spark, data_dir)), f"{base}/counts", f"{base}/checkpoint")
    streams.run_to_end(q)
    return spark.read.schema("hour timestamp, hashtag string, occurrences bigint").parquet(f"{base}/counts")


def _undeleted_posts(spark: SparkSession, data_dir: str, hold: str) -> DataFrame:
    """Posts released by a deletion filter, and those that it still holds at the end of its input."""
    base = run_dir(spark, "stream_deletion_filter")
    notices = spark.readStream.schema(FEED_NOTICE_SCHEMA).parquet(stream_path(data_dir, "feed_notices"))
    kept = jobs.deletion_filter_stream(_posts_stream(spark, data_dir), notices, hold)
    streams.run_to_end(jobs.run_append(kept, f"{base}/posts", f"{base}/checkpoint"))
    released = spark.read.schema(POST_SCHEMA).parquet(f"{base}/posts")
    return released.select(*POST_COLUMNS).unionByName(jobs.held_posts(spark, f"{base}/checkpoint", hold).select(*POST_COLUMNS))


def stream_deletion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that no deletion notice removes within 96 hours, longer than the feed's notices take."""
    return _undeleted_posts(spark, data_dir, "96 hours")


def stream_deletion_filter_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that no deletion notice removes within 72 hours of their receipt."""
    return _undeleted_posts(spark, data_dir, "72 hours")


def stream_topic_to_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages straight to hashtag rows in one streaming job, appended to a folder."""
    base = run_dir(spark, "stream_topic_hashtags")
    messages = streams.source_topic(spark, path=stream_path(data_dir, "topic_messages"), spread=True)
    q = jobs.run_append(jobs.topic_hashtags_stream(messages), f"{base}/hashtags", f"{base}/checkpoint")
    streams.run_to_end(q)
    return spark.read.schema("post_id bigint, post_hour int, hashtag string").parquet(f"{base}/hashtags")


# ------------------------------------------------------------ compaction

def compact_files(spark: SparkSession, view: str, source_path: str, target_path: str, rows_per_file: int | None = None) -> DataFrame:
    """Rewrite a date-partitioned posts folder into few, evenly large files, while a stream may go on adding to it.

    Rows are read through the folder's commit log.  Adaptive execution splits large dates and joins small ones, so that each
    task writes about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``; ``rows_per_file`` may set a further limit.
    The result goes to a new folder, with the list of files that it replaces beside it.  Then the catalog view is
    replaced in one step: it shows the new files, and those files of the landing folder that they do not hold, now or later.
    So its readers see each row once at any time.  ``target_path`` must not exist yet; nothing is deleted.
    """
    landed = read_landed(spark, source_path)  # lists the committed files once, for both uses
    writer = landed.hint("rebalance", "post_date").write.mode("errorifexists").partitionBy("post_date")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(target_path)
    files = f"{target_path.rstrip('/')}-replaced-files"
    landed.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("at")).distinct().write.parquet(files)
    newest = spark.read.parquet(files).agg(F.unix_micros(F.max("at"))).first()[0] or 0
    columns = ", ".join(f"`{c}`" for c in STORED_COLUMNS)
    # A batch's files are written after those of the batches before it.  So files much older than the newest replaced one
    # need no look; the hour allows for clocks that differ.
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT {columns} FROM parquet.`{target_path}`
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, _metadata.file_path AS landed_file FROM parquet.`{source_path}`
            WHERE _metadata.file_modification_time >= timestamp_micros({newest - 3_600_000_000})
        ) LEFT ANTI JOIN parquet.`{files}` ON landed_file = file""")
    return spark.table(view)


def compact_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the posts by streaming (many small files), compact them, and read the posts back as readers see them."""
    base = run_dir(spark, "compact_posts")
    q = land_job(spark, stream_path(data_dir, "posts"), common.lexicon(spark, data_dir), f"{base}/landed", f"{base}/checkpoint", spread=True)
    streams.run_to_end(q)
    return compact_files(spark, unique_name("posts_enriched"), f"{base}/landed", f"{base}/compacted").select(*STORED_COLUMNS)


# -------------------------------------------------- one pass, several tables

def route_posts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the posts about each tracked topic to a table of its own in one pass, and read all these tables."""
    base, topics = run_dir(spark, "posts_by_topic"), fanout.topic_phrases(common.track_phrases(spark, data_dir))
    writer = _posts_stream(spark, data_dir).writeStream.foreachBatch(fanout.topic_writer(POST_COLUMNS, topics, f"{base}/topics"))
    streams.run_to_end(streams.stream_trigger(streams.stream_recovery(writer, f"{base}/checkpoint")).start())
    tables = [
        fanout.read_batches(spark, fanout.topic_path(f"{base}/topics", t), POST_SCHEMA).select(F.lit(t).alias("topic"), *POST_COLUMNS) for t in topics
    ]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], T.StructType([T.StructField("topic", T.StringType()), *POST_SCHEMA.fields])))
