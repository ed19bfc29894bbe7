"""Hashtags suggested to accounts from what similar accounts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.hashtags import lower_tags
from postflow.plans import common
from postflow.session import reliable_checkpoint


def hashtag_suggestions(posts: DataFrame, k: int = 5, least: int = 3) -> DataFrame:
    """Up to ``k`` hashtags that an account does not use but users of its hashtags do: ``(user_id, rank, hashtag, score)``.

    The score of b is the greatest share of a hashtag a's accounts that use b too, over all a that the account uses.
    Pairs with fewer than ``least`` common accounts are not counted.  Work grows with the square of an account's own
    hashtags, not with the number of accounts of a hashtag: an account with t hashtags needs only the first t + k
    neighbours of each of them, since at most t are in use already.
    """
    used = posts.select(F.col("user.id").alias("user_id"), F.explode(F.array_distinct(lower_tags())).alias("tag")).where("user_id IS NOT NULL").distinct()
    # A hashtag of fewer accounts is in no pair that counts.
    popular = used.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    accounts = used.join(popular.select("tag"), "tag", "left_semi").groupBy("user_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    accounts = reliable_checkpoint(accounts.withColumn("t", F.size("tags")))

    first = accounts.select("tags", "t", F.posexplode("tags").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(tags, at + 2, t)")).alias("b")).groupBy("a", "b").agg(F.count("*").alias("both"))
    pairs = pairs.where(F.col("both") >= least).select(F.inline(F.array(F.struct("a", "b", "both"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "both"))))
    users = accounts.select("t", F.explode("tags").alias("a")).groupBy("a").agg(F.count("*").alias("n"), F.max("t").alias("most"))
    nearest = Window.partitionBy("a").orderBy(F.desc("both"), "b")
    near = pairs.withColumn("place", F.row_number().over(nearest)).join(users, "a").where(F.col("place") <= F.col("most") + k)
    near = near.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("place", F.col("b").alias("hashtag"), (F.col("both") / F.col("n")).alias("score")))).alias("near"))

    # Of a hashtag's neighbours, only the first k that the account does not use can be among its best k.
    found = accounts.select("user_id", "tags", "t", F.explode("tags").alias("a")).join(near, "a")
    unused = F.filter(F.slice("near", F.lit(1), F.col("t") + k), lambda x: ~F.array_contains("tags", x["hashtag"]))
    found = found.select("user_id", F.explode(F.slice(unused, 1, k)).alias("x")).select("user_id", "x.hashtag", "x.score")
    new = found.groupBy("user_id", "hashtag").agg(F.max("score").alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "hashtag")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "hashtag", "score")


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hashtags for each account that it does not use yet, from accounts with similar hashtags."""
    return hashtag_suggestions(common.posts(spark, data_dir))
