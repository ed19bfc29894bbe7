"""The hashtag co-occurrence graph: connected clusters, centrality and communities.

Nodes are lower-cased hashtags; two are linked when at least ``min_posts``
distinct posts carry both, weighted by that number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.graph import connected_components, label_propagation, pagerank, settled_communities
from postflow.functions.hashtags import lower_tags
from postflow.plans import common
from postflow.plans.hashtags import cooccurrence

MIN_LINK_POSTS = 3


def hashtag_edges(posts: DataFrame, min_posts: int = MIN_LINK_POSTS) -> DataFrame:
    """Weighted links ``(src, dst, weight)`` with src < dst."""
    pairs = cooccurrence(posts, min_posts=min_posts)
    return pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("posts").alias("weight"))


def _with_size(df: DataFrame, group: str) -> DataFrame:
    sizes = df.groupBy(group).agg(F.count("*").alias("size"))
    return df.join(sizes, group)


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked hashtag with its component (smallest hashtag reachable) and the component's size."""
    comps = connected_components(hashtag_edges(common.posts(spark, data_dir)))
    out = comps.select(F.col("node").alias("hashtag"), "component")
    return _with_size(out, "component").select("hashtag", "component", "size")


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of each linked hashtag (damping 0.85; ranks sum to 1)."""
    ranks = pagerank(hashtag_edges(common.posts(spark, data_dir)))
    return ranks.select(F.col("node").alias("hashtag"), F.col("rank").cast("double"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topical communities of linked hashtags by weighted label propagation, with their sizes."""
    comms = label_propagation(hashtag_edges(common.posts(spark, data_dir)))
    out = comms.select(F.col("node").alias("hashtag"), "community")
    return _with_size(out, "community").select("hashtag", "community", "size")


def hashtag_affinity(posts: DataFrame) -> DataFrame:
    """Links weighted by how much more often two hashtags meet than by chance, in thousandths (rounded down)."""
    ids = posts.select("id").distinct().count()
    tags = posts.select("id", F.explode(lower_tags()).alias("tag")).distinct().groupBy("tag").agg(F.count("*").alias("n"))
    links = hashtag_edges(posts)
    for end in ("src", "dst"):
        links = links.join(tags.select(F.col("tag").alias(end), F.col("n").alias(f"{end}_posts")), end)
    return links.select("src", "dst", F.expr(f"1000 * weight * {ids} div (src_posts * dst_posts)").alias("weight"))


def hashtag_communities_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of linked hashtags by affinity, with rounds until labels settle; equal on every run."""
    out = settled_communities(hashtag_affinity(common.posts(spark, data_dir)))
    return _with_size(out.select(F.col("node").alias("hashtag"), "community"), "community").select("hashtag", "community", "size")
