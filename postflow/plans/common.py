"""Loaders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.sentiment import Lexicon
from postflow.schema import FEED_NOTICE_SCHEMA, LEGACY_SCHEMA, MESSAGE_SCHEMA, POST_SCHEMA
from postflow.session import spread, table_path


def _read(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _read_spread(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """A growing table, spread over the cores when its files offer too few splits."""
    return spread(_read(spark, data_dir, name, schema))


def posts(spark: SparkSession, data_dir: str, text_heavy: bool = False) -> DataFrame:
    """The posts table; ``text_heavy`` jobs (regex, sentences, JSON) spread a few-split input over the cores."""
    if text_heavy:
        return _read_spread(spark, data_dir, "posts", POST_SCHEMA)
    return _read(spark, data_dir, "posts", POST_SCHEMA)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_spread(spark, data_dir, "topic_messages", MESSAGE_SCHEMA)


def legacy_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_spread(spark, data_dir, "legacy_posts", LEGACY_SCHEMA)


def feed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "feed_notices", FEED_NOTICE_SCHEMA)


def post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "post_labels")


def track_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "track_phrases")


def lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "lexicon").select(F.lower("word").alias("word"), F.col("weight").cast("int").alias("weight"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(lexicon_words(spark, data_dir))
