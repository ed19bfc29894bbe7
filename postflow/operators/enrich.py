"""Flatten and enrich nested posts into the 18-column enriched schema.

Every operator here is a single projection, so a whole enrichment runs as one
pipelined stage with no shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import entity_tags, pack_tags, unpack_tags
from postflow.operators.sentiment import Lexicon, with_post_sentiment
from postflow.schema import ENRICHED_COLUMNS, STORED_COLUMNS


def _in_zone(c: Column, tz: str) -> Column:
    """Shift an instant so that its UTC parts read as wall time in ``tz``."""
    return c if tz.upper() == "UTC" else F.from_utc_timestamp(c, tz)


def location_head(df: DataFrame, col: str = "location", out: str | None = None) -> DataFrame:
    """Keep the text before the first comma: 'Paris, France' -> 'Paris', ',' -> ''; NULL stays NULL."""
    return df.withColumn(out or col, F.substring_index(F.col(col), ",", 1))


def strip_spaces(df: DataFrame, cols: Iterable[str], mode: str = "trim") -> DataFrame:
    """Remove padding spaces (``trim``) or every space character (``all``, the legacy behaviour)."""
    if mode not in ("trim", "all"):
        raise ValueError("mode must be 'trim' or 'all'")
    fn = (lambda c: F.trim(F.col(c))) if mode == "trim" else (lambda c: F.replace(F.col(c), F.lit(" "), F.lit("")))
    return df.withColumns({c: fn(c) for c in cols})


def time_of_day(df: DataFrame, col: str = "created_at", tz: str = "UTC", prefix: str = "post") -> DataFrame:
    """Add ``<prefix>_hour``, ``_minute`` and ``_second`` of ``col`` in zone ``tz`` (default UTC)."""
    c = _in_zone(F.col(col), tz)
    return df.withColumns(
        {f"{prefix}_hour": tp.utc_hour(c), f"{prefix}_minute": tp.utc_minute(c), f"{prefix}_second": tp.utc_second(c)}
    )


def account_month_year(df: DataFrame, col: str = "user_created_at", tz: str = "UTC") -> DataFrame:
    """Add calendar ``user_created_month`` (1-12) and ``user_created_year``."""
    c = _in_zone(F.col(col), tz)
    return df.withColumns({"user_created_month": tp.utc_month(c), "user_created_year": tp.utc_year(c)})


def timestamp_text(df: DataFrame, cols: Iterable[str], direction: str = "format") -> DataFrame:
    """Render timestamps like 'Sun Mar 01 00:25:36 UTC 2026', or parse that text back."""
    fn = tp.legacy_time_text if direction == "format" else tp.parse_legacy_time
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def extract_hashtags(posts: DataFrame, out: str = "hashtags") -> DataFrame:
    """Add the entity tags in list order (case and repeats kept, NULL/'' dropped, [] for NULL)."""
    return posts.withColumn(out, entity_tags("hashtag_entities"))


def pack_hashtags(df: DataFrame, col: str = "hashtags", out: str | None = None) -> DataFrame:
    """Packed text form: every tag followed by '|'; no tags give ''."""
    return df.withColumn(out or col, pack_tags(col))


def unpack_hashtags(df: DataFrame, col: str = "hashtags", out: str | None = None) -> DataFrame:
    """Array form of a packed tag text, empty items dropped."""
    return df.withColumn(out or col, unpack_tags(col))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Post and author fields as flat columns (author fields NULL for a NULL user)."""
    u = F.col("user")
    return posts.select(
        F.col("created_at"),
        F.col("id").alias("post_id"),
        u["id"].alias("user_id"),
        u["location"].alias("location"),
        u["followers_count"].alias("followers_count"),
        u["verified"].alias("is_verified"),
        u["created_at"].alias("user_created_at"),
        u["time_zone"].alias("time_zone"),
        entity_tags("hashtag_entities").alias("hashtags"),
        u["name"].alias("user_name"),
        F.col("retweet_count"),
        F.col("text"),
    )


def enrich_posts(posts: DataFrame, lexicon: Lexicon, tz: str = "UTC", with_date: bool = False) -> DataFrame:
    """Nested posts to enriched rows, one per input row, in the 18-column order.

    ``with_date`` adds ``post_date`` (UTC date of ``created_at``) for partitioned tables.
    """
    flat = flatten_posts(posts)
    flat = location_head(flat, "location")
    flat = time_of_day(flat, "created_at", tz)
    flat = account_month_year(flat, "user_created_at", tz)
    flat = with_post_sentiment(flat, lexicon, "text", "sentiment")
    if with_date:
        flat = flat.withColumn("post_date", tp.utc_date(_in_zone(F.col("created_at"), tz)))
        return flat.select(*STORED_COLUMNS)
    return flat.select(*ENRICHED_COLUMNS)
