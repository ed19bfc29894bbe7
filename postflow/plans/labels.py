"""Human sentiment labels: majority votes, annotator agreement and lexicon accuracy."""

from __future__ import annotations

import json
import math
from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import normal_form
from postflow.operators.sentiment import Scorer, with_post_sentiment
from postflow.operators.snapshots import apply_deletions, latest_rows
from postflow.plans import common
from postflow.schema import SENTIMENT_LABELS
from postflow.session import reliable_checkpoint, unique_name
from postflow.sources.tables import replace_keyed_table


def canonical_label(c) -> F.Column:
    """A label trimmed, inner space runs made single and case ignored, as one of the five classes."""
    key = F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))
    out = F.lit(None).cast("string")
    for label in reversed(SENTIMENT_LABELS):
        out = F.when(key == label.lower(), F.lit(label)).otherwise(out)
    return out


def votes(labels: DataFrame) -> DataFrame:
    """One valid vote per (post, annotator): the latest valid label."""
    valid = labels.select("post_id", "annotator", "labeled_at", canonical_label(F.col("label")).alias("label")).where(
        F.col("label").isNotNull()
    )
    return valid.groupBy("post_id", "annotator").agg(F.max_by("label", "labeled_at").alias("label"))


def majority(v: DataFrame) -> DataFrame:
    """Per post: the class with most votes (NULL on a tie), its votes, and the annotators."""
    per_label = v.groupBy("post_id", "label").agg(F.count("*").alias("n"))
    out = per_label.groupBy("post_id").agg(
        F.max("n").alias("votes"),
        F.sum("n").alias("annotators"),
        F.collect_list(F.struct("n", "label")).alias("__all"),
    )
    top = F.filter("__all", lambda s: s["n"] == F.col("votes"))
    return out.select(
        "post_id",
        F.when(F.size(top) == 1, top[0]["label"]).alias("label"),
        F.col("votes").cast("int"),
        F.col("annotators").cast("int"),
    )


def label_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One majority label per labelled post."""
    return majority(votes(common.post_labels(spark, data_dir)))


class Consensus(NamedTuple):
    labels: DataFrame  # post_id, label, probability
    rates: DataFrame  # annotator, true_label, given_label, rate


def consensus(v: DataFrame, rounds: int = 20) -> Consensus:
    """Each post's most likely class, and how often each annotator gives each class to posts of each true one.

    ``v`` is what :func:`votes` returns.  Expectation-maximisation: the classes follow from the annotators' rates, and
    these from the classes, ``rounds`` times, starting from each class's share of a post's votes.  Posts with the same
    votes of the same annotators are one row in this work.  The rates (25 numbers for each annotator) pass through the
    driver.
    """
    spark, classes = v.sparkSession, range(len(SENTIMENT_LABELS))
    number = F.array_position(F.array(*map(F.lit, SENTIMENT_LABELS)), F.col("label")).cast("int") - 1
    posts = v.groupBy("post_id").agg(F.sort_array(F.collect_list(F.struct("annotator", number.alias("given")))).alias("votes"))
    patterns = reliable_checkpoint(posts.groupBy("votes").agg(F.count("*").alias("n")))

    def shares(rows: DataFrame) -> DataFrame:
        return rows.withColumn("q", F.transform(F.array(*map(F.lit, classes)), lambda c: F.size(F.filter("votes", lambda x: x["given"] == c)) / F.size("votes")))

    def likely(rows: DataFrame, means: list[float], rates: dict[str, list[list[float]]]) -> DataFrame:
        """``rows`` with ``q``, the probability of each class from its mean and the rates of those who voted."""
        table = F.from_json(F.lit(json.dumps(rates)), "map<string,array<array<double>>>")
        given = F.transform("votes", lambda x: F.transform(F.try_element_at(table, x["annotator"]), lambda row: F.ln(F.get(row, x["given"]))))
        start = F.array(*(F.lit(math.log(max(m, 1e-300))) for m in means))
        rows = rows.withColumn("given", given).withColumn("odds", F.aggregate("given", start, lambda s, x: F.zip_with(s, x, add)))
        rows = rows.withColumn("weights", F.transform("odds", lambda x: F.exp(x - F.array_max("odds"))))
        total = F.aggregate("weights", F.lit(0.0), add)
        return rows.withColumn("q", F.transform("weights", lambda x: x / total)).drop("given", "odds", "weights")

    current = shares
    rates: dict[str, list[list[float]]] = {}
    for _ in range(rounds):
        # A vote of nobody stands for the sum over all posts.
        nobody = F.array(F.struct(F.lit(None).cast("string").alias("annotator"), F.lit(-1).alias("given")))
        rows = current(patterns).select("n", "q", F.inline(F.concat("votes", nobody)))
        sums = {(r[0], r[1]): r[2:] for r in rows.groupBy("annotator", "given").agg(*(F.sum(F.col("n") * F.col("q")[c]) for c in classes)).collect()}
        if not sums:
            break
        total = sums.pop((None, -1))
        given = {a: [sums.get((a, k), [0.0] * len(total)) for k in classes] for a, _ in sums}
        rates = {a: [[(0.1 + x[k][c]) / (0.5 + sum(y[c] for y in x)) for k in classes] for c in classes] for a, x in given.items()}
        current = partial(likely, means=total, rates=rates)
    q = current(posts).select("post_id", "q", F.array_max("q").alias("probability"))
    labels = q.select("post_id", F.element_at(F.array(*map(F.lit, SENTIMENT_LABELS)), F.array_position("q", F.col("probability")).cast("int")).alias("label"), "probability")
    found = [(a, SENTIMENT_LABELS[c], SENTIMENT_LABELS[k], x[c][k]) for a, x in rates.items() for c in classes for k in classes]
    return Consensus(labels, spark.createDataFrame(found, "annotator string, true_label string, given_label string, rate double"))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely class of each labelled post, weighing annotators by how reliable they prove to be."""
    return consensus(votes(common.post_labels(spark, data_dir))).labels


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator's vote equals the majority, on posts with two or more annotators."""
    v = votes(common.post_labels(spark, data_dir))
    m = majority(v).where(F.col("label").isNotNull() & (F.col("annotators") >= 2)).select(
        "post_id", F.col("label").alias("__major")
    )
    j = v.join(m, "post_id")
    out = j.groupBy("annotator").agg(
        F.count("*").alias("posts"), F.count_if(F.col("label") == F.col("__major")).alias("agreed")
    )
    return out.select("annotator", "posts", "agreed", (F.col("agreed") / F.col("posts")).cast("double").alias("rate"))


def scorer_confusion(posts: DataFrame, labels: DataFrame, scorer: Scorer) -> DataFrame:
    """How often a scorer gives each class to posts of each majority label: ``(true_label, predicted, posts)``."""
    m = majority(votes(labels)).where(F.col("label").isNotNull()).select("post_id", F.col("label").alias("true_label"))
    latest = latest_rows(posts.join(m.select(F.col("post_id").alias("id")), "id", "left_semi"), ["text"])
    predicted = with_post_sentiment(latest, scorer).select(F.col("id").alias("post_id"), F.col("sentiment").alias("predicted"))
    return m.join(predicted, "post_id").groupBy("true_label", "predicted").agg(F.count("*").alias("posts"))


def scorer_accuracy(posts: DataFrame, labels: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    """The share of labelled posts that each scorer gets right: ``(scorer, posts, right, rate)``."""
    right = F.sum(F.when(F.col("true_label") == F.col("predicted"), F.col("posts")).otherwise(0))
    parts = [scorer_confusion(posts, labels, x).agg(F.sum("posts").alias("posts"), right.alias("right")).withColumn("scorer", F.lit(name)) for name, x in scorers.items()]
    return reduce(DataFrame.unionByName, parts).select("scorer", "posts", "right", (F.col("right") / F.col("posts")).alias("rate"))


def lexicon_scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of lexicon labels (latest snapshot) against human majority labels."""
    return scorer_confusion(common.posts(spark, data_dir, text_heavy=True), common.post_labels(spark, data_dir), common.lexicon(spark, data_dir))


def training_set(posts: DataFrame, labels: DataFrame, notices: DataFrame) -> DataFrame:
    """Posts with a majority label, split so that no text is in both training and test: ``(post_id, text, label, annotators, split)``.

    Deleted posts and those without text are left out.  Texts that differ only in case or spacing count as equal; they all
    go to the test split if the smallest id among them is divisible by 5.
    """
    m = majority(votes(labels)).where(F.col("label").isNotNull()).select(F.col("post_id").alias("id"), "label", "annotators")
    texts = latest_rows(apply_deletions(posts, notices).join(m.select("id"), "id", "left_semi"), ["text"])
    rows = texts.withColumn("form", F.sha2(normal_form("text"), 256)).where(F.col("form").isNotNull()).join(m, "id")
    # Saved, because either of two tied snapshots may be the latest one: both uses must see the same text.
    rows = reliable_checkpoint(rows)
    first = rows.groupBy("form").agg(F.min("id").alias("first"))
    split = F.when(F.col("first") % 5 == 0, "test").otherwise("train")
    return rows.join(first, "form").select(F.col("id").alias("post_id"), "text", "label", "annotators", split.alias("split"))


def sentiment_training_set(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the labelled data set for sentiment models as a table for joins and lookups by post id, and read it back."""
    rows = training_set(common.posts(spark, data_dir, text_heavy=True), common.post_labels(spark, data_dir), common.feed_notices(spark, data_dir))
    return replace_keyed_table(rows, table or unique_name("sentiment_training"), "post_id")
