"""Topic message jobs: parse the legacy delimited topic, quarantine, dedupe, audit keys and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions import timeparts as tp
from postflow.operators.records import decode_payload, parse_delimited, repair_shifted
from postflow.plans import common
from postflow.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA, MESSAGE_SCHEMA, PARSED_COLUMNS
from postflow.session import run_dir, stream_path, unique_name
from postflow.sources import tables


def parsed_messages(messages: DataFrame, with_reason: bool = False) -> DataFrame:
    """Decoded, parsed messages with broker metadata; NULL values are skipped."""
    decoded = decode_payload(messages).where(F.col("value").isNotNull())
    return parse_delimited(decoded, "value", with_reason=with_reason)


def clean_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages without a ``_corrupt_record``, redeliveries included."""
    return parsed_messages(messages).where(F.col("_corrupt_record").isNull())


def ingested_rows(messages: DataFrame) -> DataFrame:
    """The enriched rows that ingest writes: one per message with a non-NULL value."""
    return parsed_messages(messages).select(*PARSED_COLUMNS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that give no clean row, with a reason: null_value, short or bad_field."""
    decoded = decode_payload(messages)
    parsed = parse_delimited(decoded.where(F.col("value").isNotNull()), "value", with_reason=True)
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", F.col("_corrupt_record").alias("raw")
    )
    nulls = decoded.where(F.col("value").isNull()).select(
        "topic", "partition", "offset", F.lit("null_value").alias("reason"), F.lit(None).cast("string").alias("raw")
    )
    return bad.unionByName(nulls)


# A message's place in the topic.
PLACE = ["topic", "partition", "offset"]


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Messages set aside only because a comma in the user name shifted their last fields, with place and typed fields."""
    return repair_shifted(decode_payload(messages), "value").select(*PLACE, *ENRICHED_COLUMNS)


def repair_job(messages: DataFrame, table: str) -> DataFrame:
    """Add repaired messages to ``table`` and return those that stay in quarantine.

    A message is added once, however often the job runs.  ``table`` has the message's place before the enriched columns.
    """
    repaired = repaired_messages(messages)
    tables.table_append(repaired.dropDuplicates(PLACE).join(messages.sparkSession.table(table).select(*PLACE), PLACE, "left_anti"), table)
    return quarantine(messages).join(repaired.select(*PLACE), PLACE, "left_anti")


def repair_shifted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the topic's shifted messages and read the table that they are added to."""
    name = unique_name("repaired_posts")
    schema = T.StructType([*(MESSAGE_SCHEMA[c] for c in PLACE), *ENRICHED_SCHEMA.fields])
    tables.declare_table(spark, name, schema, run_dir(spark, "repaired_posts"))
    repair_job(common.messages(spark, data_dir), name)
    return spark.table(name)


QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, raw string"


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's unparseable messages, with reason and raw text, into a quarantine folder.

    The same sink runs beside the posts table in ``pipelines.ingest_job``
    (``quarantine_path``), so bad messages are set aside while ingest goes on.
    """
    from postflow.sources import streams

    base = run_dir(spark, "quarantine")
    messages = streams.source_topic(spark, path=stream_path(data_dir, "topic_messages"), spread=True)
    writer = streams.sink_files(quarantine(messages), f"{base}/quarantine", f"{base}/checkpoint", max_records_per_file=None)
    streams.run_to_end(streams.stream_trigger(writer).start())
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{base}/quarantine")


def dedupe_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: its first clean delivery by (timestamp, partition, offset), and how many copies came."""
    clean = clean_messages(common.messages(spark, data_dir)).where(F.col("post_id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("__f")
    out = clean.groupBy("post_id").agg(first, F.count("*").alias("copies"))
    return out.select(
        "post_id", F.col("__f.partition").alias("partition"), F.col("__f.offset").alias("offset"),
        F.col("__f.timestamp").alias("timestamp"), "copies",
    )


def reused_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message keys that clean messages reuse for more than one post id."""
    clean = clean_messages(common.messages(spark, data_dir)).where(F.col("key").isNotNull())
    out = clean.groupBy("key").agg(F.count("*").alias("messages"), F.countDistinct("post_id").alias("posts"))
    return out.where(F.col("posts") > 1)


def message_delay_by_hour(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of posting: clean messages, mean and largest delay to the topic, and late ones."""
    clean = clean_messages(common.messages(spark, data_dir)).where(F.col("created_at").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    d = clean.select(tp.utc_hour_start("created_at").alias("hour"), delay.alias("delay"))
    return d.groupBy("hour").agg(
        F.count("*").alias("messages"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
    )
