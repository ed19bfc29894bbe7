"""Hashtag operators: one row per tag occurrence, distinct tags per post, tag pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import entity_tags, lower_tags


def explode_hashtags(df: DataFrame, hour_col: str = "post_hour", tags_col: str = "hashtags") -> DataFrame:
    """One ``(post_hour, hashtag)`` row per tag occurrence; nothing counted or deduplicated."""
    return df.select(F.col(hour_col).cast("int").alias("post_hour"), F.explode(F.col(tags_col)).alias("hashtag"))


def hashtag_rows(posts: DataFrame) -> DataFrame:
    """Nested posts straight to ``(post_hour, hashtag)``: UTC hour, entity texts unchanged."""
    return posts.select(
        tp.utc_hour("created_at").alias("post_hour"), F.explode(entity_tags("hashtag_entities")).alias("hashtag")
    )


def post_tags(posts: DataFrame, *extra: Column) -> DataFrame:
    """``(post_id, *extra, hashtag)`` with lower-cased tags, each tag once per row.

    Callers deduplicate across rows (repeats and snapshots of one id) with the
    grouping that their report needs.
    """
    return posts.select(
        F.col("id").alias("post_id"), *extra, F.explode(F.array_distinct(lower_tags("hashtag_entities"))).alias("hashtag")
    )


def carried_tags(posts: DataFrame, **at: Column) -> DataFrame:
    """Every hashtag of each post id with every value of ``at``: ``(post_id, hashtag, *at)``, each combination once.

    A post carries the lower-cased tags of any of its rows, at the times (or users) of any of its rows.  Both are
    gathered with one shuffle on the post id.
    """
    values = F.struct(*(c.alias(name) for name, c in at.items()))
    per_post = posts.groupBy(F.col("id").alias("post_id")).agg(
        F.array_distinct(F.flatten(F.collect_set(lower_tags("hashtag_entities")))).alias("tags"), F.collect_set(values).alias("at")
    )
    return per_post.select("post_id", F.explode("tags").alias("hashtag"), "at").select("post_id", "hashtag", F.inline("at"))


def tag_pairs(tags: Column) -> Column:
    """All unordered pairs ``(tag_a < tag_b)`` of one post's distinct tags, as an array of structs.

    A post with k distinct tags gives k(k-1)/2 pairs; the work is per row and
    bounded by that row's own tag list.
    """
    t = F.array_sort(F.array_distinct(tags))
    return F.flatten(
        F.transform(
            t,
            lambda a, i: F.transform(
                F.filter(t, lambda b, j: j > i), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
