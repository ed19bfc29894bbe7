"""End-to-end jobs: enrich posts into messages, ingest the topic, land the posts table.

Posts are enriched and published to a topic, the topic is ingested into a
posts table, and the hashtag table is built from it.  Each stage is one Spark
plan with no shuffle, usable as a batch job or as a checkpointed streaming query; the ``*_job`` functions run the streaming
form and the ``(spark, data_dir)`` functions run it once over a folder of
tables and return what was written.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.hashtags import unpack_tags
from postflow.functions.timeparts import parse_stripped_time
from postflow.operators.enrich import enrich_posts, pack_hashtags, timestamp_text
from postflow.operators.filters import DEFAULT_PHRASES, filter_keywords
from postflow.operators.records import cast_fields, encode_records, parse_json, sequence_keys
from postflow.operators.sentiment import Lexicon
from postflow.plans import common
from postflow.plans.topic import clean_messages, ingested_rows, parsed_messages, quarantine
from postflow.schema import ENRICHED_COLUMNS, LEGACY_COLUMNS, MESSAGE_SCHEMA, PARSED_COLUMNS, PARSED_SCHEMA, STORED_SCHEMA
from postflow.session import run_dir, stream_path, unique_name
from postflow.sources import streams, tables


# ----------------------------------------------------------- enrich, publish

def pipeline_enrich(
    posts: DataFrame, lexicon: Lexicon, phrases: Iterable[str] = DEFAULT_PHRASES, wire: str = "json"
) -> DataFrame:
    """Tracked posts to keyed messages ``(key, value)``; key = post id, one message per row."""
    kept = filter_keywords(posts, list(phrases), "text")
    return encode_records(enrich_posts(kept, lexicon), wire)


def enrich_job(
    spark: SparkSession,
    posts_path: str,
    lexicon: Lexicon,
    out_path: str | None,
    checkpoint: str,
    wire: str = "json",
    file_glob: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool = False,
    sink_options: dict[str, str] | None = None,
):
    """Stream landed post files into the message topic (Kafka) or a message folder.

    ``sink_options`` go to the topic's writer, such as ``kafka.compression.type``.

    With ``interval`` None the query processes the available files and stops;
    its checkpoint makes a rerun pick up only files not yet published.
    """
    posts = streams.source_posts(spark, posts_path, streaming=True, file_glob=file_glob,
                                 max_files_per_trigger=max_files_per_trigger, spread=spread)
    messages = pipeline_enrich(posts, lexicon, wire=wire)
    writer = streams.sink_topic(messages, topic=topic, servers=servers, path=out_path, checkpoint=checkpoint, **(sink_options or {}))
    return streams.stream_trigger(writer, interval).start()


def _enrich_to_folder(spark: SparkSession, data_dir: str, wire: str) -> DataFrame:
    base = run_dir(spark, f"enrich_{wire}")
    q = enrich_job(spark, stream_path(data_dir, "posts"), common.lexicon(spark, data_dir), f"{base}/messages", f"{base}/checkpoint",
                   wire=wire, spread=True)
    streams.run_to_end(q)
    return spark.read.parquet(f"{base}/messages").select("key", "value")


def enrich_posts_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tracked posts as keyed JSON messages (streamed, checkpointed) and read them back."""
    return _enrich_to_folder(spark, data_dir, "json")


def enrich_posts_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same messages in the legacy comma-space layout, for consumers that still read it."""
    return _enrich_to_folder(spark, data_dir, "delimited")


def json_message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every post, encode it as a JSON message and parse it back with the fixed schema."""
    enriched = enrich_posts(common.posts(spark, data_dir, text_heavy=True), common.lexicon(spark, data_dir))
    return parse_json(encode_records(enriched, "json").select("value")).select(*PARSED_COLUMNS)


# ------------------------------------------------------------------ ingest

def ingest_job(
    spark: SparkSession,
    out_path: str,
    checkpoint_dir: str,
    table: str | None = None,
    topic: str | None = None,
    servers: str | None = None,
    messages_path: str | None = None,
    file_glob: str | None = None,
    interval: str | None = None,
    console_rows: int = 20,
    max_records_per_file: int = 10_000,
    wait: bool = True,
    spread: bool = False,
    quarantine_path: str | None = None,
    source_options: dict | None = None,
):
    """Parse the delimited topic into typed rows; print each batch and append Parquet files.

    Two queries run on the stream, each with its own checkpoint: the console
    sink and the file sink (at most ``max_records_per_file`` rows per file).
    The call fails when either fails.  ``table`` declares a catalog table over
    the output folder.  With ``quarantine_path`` a third query writes the
    messages that give no clean row, with their reason, to that folder.
    ``source_options`` go to the topic's reader, such as ``startingOffsets`` or ``minPartitions``.
    """
    messages = streams.source_topic(spark, topic=topic, servers=servers, path=messages_path, file_glob=file_glob,
                                    spread=spread, **(source_options or {}))
    rows = ingested_rows(messages)
    files = streams.sink_files(rows, out_path, f"{checkpoint_dir}/files", max_records_per_file=max_records_per_file)
    console = streams.sink_console(rows, console_rows, f"{checkpoint_dir}/console")
    sinks = [files, console]
    if quarantine_path:
        bad = quarantine(messages)
        sinks.append(streams.sink_files(bad, quarantine_path, f"{checkpoint_dir}/quarantine", max_records_per_file=None))
    writers = [streams.stream_trigger(w, interval) for w in sinks]
    if table:
        tables.declare_table(spark, table, PARSED_SCHEMA, out_path)
    return streams.stream_fanout(spark, writers, wait=wait)


def ingest_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic once over its available messages and read the posts table back."""
    base = run_dir(spark, "ingest")
    name = unique_name("ingested_posts")
    ingest_job(spark, f"{base}/posts", f"{base}/checkpoint", table=name, messages_path=stream_path(data_dir, "topic_messages"), spread=True)
    return spark.table(name).select(*PARSED_COLUMNS)


def pipeline_ingest(messages: DataFrame, wire: str = "delimited") -> DataFrame:
    """Messages to typed enriched rows with ``_corrupt_record``; NULL values are skipped.

    ``wire`` is the message format: the legacy ``delimited`` layout (the topic
    as the old producer wrote it) or ``json``.
    """
    if wire == "delimited":
        return ingested_rows(messages)
    decoded = messages.select(F.col("value").cast("string").alias("value")).where(F.col("value").isNotNull())
    return parse_json(decoded).select(*PARSED_COLUMNS)


REPLAY_START = datetime(2026, 3, 8, tzinfo=timezone.utc)


def replay_job(spark: SparkSession, out_path: str, checkpoint: str, start_time: datetime | None = None, interval: str | None = None, **source):
    """Ingest the topic again from ``start_time`` (or ``startingOffsets``) on, with each message's place in the topic.

    ``source`` goes to the topic's reader.  A replay that was stopped goes on where it ended, not at the start, when it is
    started again with the same ``checkpoint``.
    """
    rows = parsed_messages(streams.source_topic(spark, start_time=start_time, **source)).select("topic", "partition", "offset", *PARSED_COLUMNS)
    return streams.stream_trigger(streams.sink_files(rows, out_path, checkpoint), interval).start()


def read_replay(spark: SparkSession, path: str) -> DataFrame:
    place = [MESSAGE_SCHEMA[c] for c in ("topic", "partition", "offset")]
    return spark.read.schema(T.StructType([*place, *PARSED_SCHEMA.fields])).parquet(path)


def replay_topic_from_time(spark: SparkSession, data_dir: str, start_time: datetime = REPLAY_START, **options) -> DataFrame:
    """Replay the topic once from ``start_time`` on and read the rows; ``options`` go to the topic's reader."""
    base = run_dir(spark, "replay")
    source = {"path": stream_path(data_dir, "topic_messages"), "spread": True} | options
    streams.run_to_end(replay_job(spark, f"{base}/rows", f"{base}/checkpoint", start_time, **source))
    return read_replay(spark, f"{base}/rows")


# --------------------------------------------------------------- CSV table

# Quotes are doubled, not escaped by backslashes, and line breaks may stand inside quotes.
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "quoteAll": "true", "multiLine": "true", "lineSep": "\n", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_layout(df: DataFrame) -> DataFrame:
    """Enriched rows as text for a CSV file: times as in messages, hashtags packed as 'a|b|'."""
    rows = timestamp_text(df.select(*ENRICHED_COLUMNS), ["created_at", "user_created_at"])
    return pack_hashtags(rows).select(*[F.col(c).cast("string") for c in ENRICHED_COLUMNS])


def csv_job(messages: DataFrame, out_path: str, checkpoint: str, table: str, interval: str | None = None):
    """Append the topic's clean messages to a CSV posts table without header, 10,000 rows a file at most."""
    rows = csv_layout(clean_messages(messages))
    tables.declare_table(messages.sparkSession, table, rows.schema, out_path, "csv", options=CSV_OPTIONS)
    return streams.stream_trigger(streams.sink_files(rows, out_path, checkpoint, "csv", **CSV_OPTIONS), interval).start()


def read_csv_posts(spark: SparkSession, table: str) -> DataFrame:
    """A CSV posts table with proper types; an empty text reads as NULL, as CSV can't tell them apart."""
    rows = spark.table(table)
    return cast_fields(rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns]))


def csv_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's clean messages in a CSV table and read it back."""
    base, name = run_dir(spark, "csv_posts"), unique_name("csv_posts")
    messages = streams.source_topic(spark, path=stream_path(data_dir, "topic_messages"), spread=True)
    streams.run_to_end(csv_job(messages, f"{base}/posts", f"{base}/checkpoint", name))
    return read_csv_posts(spark, name)


# ------------------------------------------------------------- land posts

def land_job(
    spark: SparkSession,
    posts_path: str,
    lexicon: Lexicon,
    out_path: str,
    checkpoint: str,
    table: str | None = None,
    file_glob: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool = False,
):
    """Stream landed post files into the enriched posts folder, partitioned by post date."""
    posts = streams.source_posts(spark, posts_path, streaming=True, file_glob=file_glob,
                                 max_files_per_trigger=max_files_per_trigger, spread=spread)
    rows = enrich_posts(posts, lexicon, with_date=True)
    writer = streams.sink_files(rows, out_path, checkpoint, partition_by=("post_date",))
    if table:
        # Declared before the first write: over a folder that already has a
        # streaming commit log, Spark would declare the table unpartitioned.
        tables.table_posts(spark, table, out_path)
    return streams.stream_trigger(writer, interval).start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched posts folder through its commit log, with the fixed schema."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def land_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the posts once over the available files and read the table folder back."""
    base = run_dir(spark, "land_posts")
    name = unique_name("posts_enriched")
    q = land_job(spark, stream_path(data_dir, "posts"), common.lexicon(spark, data_dir), f"{base}/posts", f"{base}/checkpoint",
                 table=name, spread=True)
    streams.run_to_end(q)
    return read_landed(spark, f"{base}/posts")


# --------------------------------------------------------- hashtag table

def pipeline_hashtags(spark: SparkSession, source: str, target: str, target_path: str, mode: str = "overwrite") -> DataFrame:
    """Build the hashtag table ``target`` from the enriched posts table ``source`` in one scan.

    Reads only ``post_hour`` and ``hashtags`` (packed text is unpacked), writes
    one row per tag by column name; ``overwrite`` is idempotent and ``append``
    adds the rows again.
    """
    from postflow.operators.hashtags import explode_hashtags
    from postflow.plans.hashtags import write_hashtag_table

    rows = tables.table_scan(spark, source, ["post_hour", "hashtags"])
    if rows.schema["hashtags"].dataType.typeName() != "array":
        rows = rows.withColumn("hashtags", unpack_tags("hashtags"))
    return write_hashtag_table(explode_hashtags(rows), target, target_path, mode)


# ------------------------------------------------------------------- keys

def sequence_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys '0', '1', ... for distinct post ids in id order (batch only)."""
    posts = common.posts(spark, data_dir, text_heavy=True)
    return sequence_keys(posts.select(F.col("id").alias("post_id")))


# -------------------------------------------------------- legacy migration

_LEGACY_INT = r"^[+-]?[0-9]+$"


def migrate_legacy(legacy: DataFrame) -> DataFrame:
    """The old 17-string rows in the typed enriched schema, plus ``_corrupt_record``.

    '' counts as NULL.  Rows whose 17 values are all empty are dropped.  A value
    that fails its conversion becomes NULL and puts the row's 17 values, joined
    by ',', into ``_corrupt_record``.
    """
    v = {c: F.when(F.col(c) != "", F.col(c)) for c in LEGACY_COLUMNS}

    def num(c, kind="int"):
        return F.when(v[c].rlike(_LEGACY_INT), v[c].try_cast(kind))

    def null_word(c):
        return F.when(v[c] != "null", v[c])

    sentiment = (
        F.when(v["sentiment"] == "Verynegative", F.lit("Very negative"))
        .when(v["sentiment"] == "Verypositive", F.lit("Very positive"))
        .otherwise(v["sentiment"])
    )
    verified = F.when(v["isverified"] == "true", True).when(v["isverified"] == "false", False)
    converted = {
        "created_at": ("createdat", parse_stripped_time(v["createdat"])),
        "post_id": ("id", num("id", "bigint")),
        "user_id": ("userid", num("userid", "bigint")),
        "location": (None, null_word("location")),
        "followers_count": ("followerscount", num("followerscount")),
        "is_verified": ("isverified", verified),
        "user_created_at": (None, F.lit(None).cast("timestamp")),
        "time_zone": (None, null_word("timezone")),
        "sentiment": (None, sentiment),
        "post_hour": ("tweethours", num("tweethours")),
        "post_minute": ("tweetminutes", num("tweetminutes")),
        "post_second": ("tweetseconds", num("tweetseconds")),
        "user_created_month": ("usercreatedmonth", F.try_add(num("usercreatedmonth"), F.lit(1))),
        "user_created_year": ("usercreatedyear", F.try_add(num("usercreatedyear"), F.lit(1900))),
        "hashtags": (None, unpack_tags(v["hashtags"])),
        "user_name": (None, v["text"]),
        "retweet_count": (None, F.lit(None).cast("int")),
        "text": (None, F.lit(None).cast("string")),
    }
    bad = F.lit(False)
    for src, out in converted.values():
        if src is not None:
            bad = bad | (v[src].isNotNull() & out.isNull())
    raw = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in LEGACY_COLUMNS])
    any_value = F.lit(False)
    for c in LEGACY_COLUMNS:
        any_value = any_value | v[c].isNotNull()
    return legacy.where(any_value).select(
        *[out.alias(name) for name, (_, out) in converted.items()],
        F.when(bad, raw).alias("_corrupt_record"),
    )


def migrate_job(legacy: DataFrame, table: str, base_path: str) -> tuple[str, str]:
    """Convert the legacy table in one pass, writing converted and quarantined rows side by side.

    Rows land under ``<base>/quarantined=false`` and ``<base>/quarantined=true``
    (``base_path`` must not exist yet);
    the posts table is declared over the first folder, and the second is the
    quarantine folder.  Returns both paths.
    """
    spark = legacy.sparkSession
    rows = migrate_legacy(legacy).withColumn("quarantined", F.col("_corrupt_record").isNotNull())
    rows.write.mode("errorifexists").partitionBy("quarantined").parquet(base_path)
    good, bad = f"{base_path}/quarantined=false", f"{base_path}/quarantined=true"
    for path in (good, bad):
        spark.createDataFrame([], PARSED_SCHEMA).write.mode("append").parquet(path)
    tables.declare_table(spark, table, PARSED_SCHEMA, good)
    return good, bad


def migrate_legacy_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the old posts table; return the converted rows and the quarantined ones."""
    base = run_dir(spark, "migrate_legacy")
    name = unique_name("migrated_posts")
    _, bad = migrate_job(common.legacy_posts(spark, data_dir), name, f"{base}/rows")
    quarantined = spark.read.schema(PARSED_SCHEMA).parquet(bad)
    return spark.table(name).select(*PARSED_COLUMNS).unionByName(quarantined.select(*PARSED_COLUMNS))
