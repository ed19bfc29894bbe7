"""Text reports: tokens, sentences, lexicon sentiment, tracked phrases and repeated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.sentiment import emoji_class
from postflow.functions.text import normal_form, tokens
from postflow.operators import sentiment as sent
from postflow.operators.filters import phrase_table_matches
from postflow.operators.snapshots import latest_rows
from postflow.plans import common
from postflow.session import reliable_checkpoint


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every posts row, in text order (NULL text gives NULL)."""
    posts = common.posts(spark, data_dir, text_heavy=True)
    return posts.select(F.col("id").alias("post_id"), tokens("text").alias("tokens"))


def split_post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence of every posts row, numbered from 1."""
    return sent.sentence_rows(common.posts(spark, data_dir, text_heavy=True))


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence of every posts row with its lexicon score and class."""
    return sent.sentence_sentiment(common.posts(spark, data_dir, text_heavy=True), common.lexicon(spark, data_dir))


def label_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per posts row: its last sentence's class, '' without text."""
    posts = common.posts(spark, data_dir, text_heavy=True).select("id", "text")
    labelled = sent.with_post_sentiment(posts, common.lexicon(spark, data_dir))
    return labelled.select(F.col("id").alias("post_id"), "sentiment")


def label_posts_with_scorer(spark: SparkSession, data_dir: str, scorer: sent.Scorer = emoji_class) -> DataFrame:
    """One label per posts row by the caller's scorer; the default one reads emoji."""
    posts = common.posts(spark, data_dir, text_heavy=True).select(F.col("id").alias("post_id"), "text")
    return sent.with_post_sentiment(posts, scorer).select("post_id", "sentiment")


def latest_sentiment(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per post id from its latest snapshot, with ``columns`` and its ``sentiment``."""
    posts = common.posts(spark, data_dir, text_heavy=True)
    latest = latest_rows(posts, sorted(set(columns) | {"text"}))
    return sent.with_post_sentiment(latest, common.lexicon(spark, data_dir))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (UTC hour, sentiment), from each post's latest snapshot."""
    latest = latest_sentiment(spark, data_dir, ["created_at"])
    return latest.groupBy(tp.utc_hour_start("created_at").alias("hour"), "sentiment").agg(F.count("*").alias("posts"))


def sentiment_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix of verified and unverified authors, with shares within each group."""
    latest = latest_sentiment(spark, data_dir, ["user"]).withColumn("verified", F.col("user.verified"))
    counts = latest.groupBy("verified", "sentiment").agg(F.count("*").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("verified"))
    return counts.select("verified", "sentiment", "posts", (F.col("posts") / total).cast("double").alias("share"))


def tracked_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (post id, active phrase) pair where one of the post's texts has all the phrase's words."""
    posts = common.posts(spark, data_dir, text_heavy=True).select("id", "text")
    return phrase_table_matches(posts, common.track_phrases(spark, data_dir))


def phrase_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (UTC day, topic, sentiment), a post counted once per matching topic."""
    posts = common.posts(spark, data_dir, text_heavy=True).select("id", "text")
    topics = phrase_table_matches(posts, common.track_phrases(spark, data_dir)).select("post_id", "topic").distinct()
    latest = latest_sentiment(spark, data_dir, ["created_at"]).select(
        F.col("id").alias("post_id"), tp.utc_date("created_at").alias("day"), "sentiment"
    )
    return topics.join(latest, "post_id").groupBy("day", "topic", "sentiment").agg(F.count("*").alias("posts"))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: distinct posts using it, and occurrences over distinct (post id, text) pairs."""
    texts = common.posts(spark, data_dir, text_heavy=True).select("id", "text").where(F.col("text").isNotNull()).distinct()
    occ = texts.select("id", F.explode(tokens("text")).alias("token"))
    per_post = occ.groupBy("token", "id").agg(F.count("*").alias("__n"))
    return per_post.groupBy("token").agg(F.countDistinct("id").alias("posts"), F.sum("__n").cast("long").alias("occurrences"))


def lexicon_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lexicon word: its weight and the distinct posts whose text has it as a whole token."""
    lex = common.lexicon_words(spark, data_dir)
    raw_lex = common._read(spark, data_dir, "lexicon")
    posts = common.posts(spark, data_dir, text_heavy=True)
    used = (
        posts.select("id", F.explode(F.array_distinct(tokens("text"))).alias("word"))
        .join(lex.select("word"), "word", "left_semi")
        .groupBy("word")
        .agg(F.countDistinct("id").alias("posts"))
    )
    return raw_lex.select("word", "weight").join(used, "word", "left").select(
        "word", "weight", F.coalesce(F.col("posts"), F.lit(0)).alias("posts")
    )


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal forms of text posted under two or more distinct post ids."""
    posts = common.posts(spark, data_dir, text_heavy=True)
    forms = posts.select(normal_form("text").alias("text_norm"), "id", F.col("user.id").alias("user_id")).where(
        F.col("text_norm").isNotNull()
    )
    out = forms.groupBy("text_norm").agg(
        F.countDistinct("id").alias("posts"), F.countDistinct("user_id").alias("users"), F.min("id").alias("first_post_id")
    )
    return out.filter(F.col("posts") >= 2)


def repeated_text_accounts(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """(user, normal form) carried by at least ``min_posts`` distinct post ids of that user."""
    posts = common.posts(spark, data_dir, text_heavy=True).where(F.col("user").isNotNull())
    forms = posts.select(
        F.col("user.id").alias("user_id"), normal_form("text").alias("text_norm"), "id", "created_at"
    ).where(F.col("text_norm").isNotNull() & F.col("user_id").isNotNull())
    out = forms.groupBy("user_id", "text_norm").agg(
        F.countDistinct("id").alias("posts"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    return out.filter(F.col("posts") >= min_posts).select("user_id", "text_norm", "posts", "first_at", "last_at")


def ranked_matches(posts: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant posts (BM25 with k1 = 1.2 and b = 0.75) for each active phrase.

    ``posts`` has one row per ``id``.  Only the phrases' own tokens are counted per post and shuffled.
    """
    wanted = phrases.where("active").select("phrase_id", F.explode(F.array_distinct(tokens("phrase"))).alias("token"))
    docs = posts.select("id", tokens("text").alias("tokens")).where(F.size("tokens") > 0)
    docs = docs.select("id", F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
    counts = docs.groupBy("id", "length", "token").agg(F.count("*").alias("f"))
    counts = reliable_checkpoint(counts.join(wanted.select("token").distinct(), "token", "left_semi"))
    total = posts.select(F.size(tokens("text")).alias("length")).where("length > 0").agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    rarity = counts.groupBy("token").agg(F.log1p((total["n"] - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("rarity"))
    weight = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(total["mean"]))
    scores = counts.join(rarity, "token").join(wanted, "token").groupBy("phrase_id", F.col("id").alias("post_id"))
    scores = scores.agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase_id").orderBy(F.desc("score"), "post_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("phrase_id", "rank", "post_id", "score")


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most relevant posts for every tracked phrase, by each post's latest text."""
    latest = latest_rows(common.posts(spark, data_dir, text_heavy=True), ["text"])
    return ranked_matches(latest, common.track_phrases(spark, data_dir))
