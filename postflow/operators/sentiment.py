"""Sentence and post sentiment by a scorer: a word lexicon, or any rule of the caller's.

A scorer is a function from a column of sentences to a column of classes, 0
('Very negative') to 4 ('Very positive').  It can use built-in functions or be
a pandas UDF.  A post's label is the label of its last sentence, so earlier
sentences do not matter; empty, blank or NULL text gives ''.  Scoring needs no
shuffle, so it works the same on tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions import sentiment as S
from postflow.functions.text import sentences, tokens

Scorer = Callable[[Column], Column]
MAX_WORDS = 1_000_000


class Lexicon:
    """A scorer that adds up word weights; the words are sent to the tasks inside the plan.

    ``table`` has columns ``word`` and ``weight``; words that differ only in case count as one, with the sum of their
    weights.  More than ``MAX_WORDS`` words are refused.
    """

    def __init__(self, table: DataFrame):
        words = table.where("word is not null and weight is not null").groupBy(F.lower("word").alias("word"))
        rows = words.agg(F.sum("weight").cast("int")).select("*", F.hash("word")).limit(MAX_WORDS + 1).collect()
        if len(rows) > MAX_WORDS:
            raise ValueError(f"a lexicon can have {MAX_WORDS} words at most")
        self.weights = S.weight_table(rows)

    @classmethod
    def from_pairs(cls, spark, pairs) -> "Lexicon":
        return cls(spark.createDataFrame(list(pairs), "word string, weight int"))

    def __call__(self, text: Column) -> Column:
        return S.token_score(tokens(text), self.weights) + 2


class NegationLexicon(Lexicon):
    """A lexicon scorer for which 'not good' is negative and 'very bad' very negative."""

    def __call__(self, text: Column) -> Column:
        return S.negated_score(tokens(text), self.weights) + 2


def with_post_sentiment(df: DataFrame, scorer: Scorer, text_col: str = "text", out: str = "sentiment") -> DataFrame:
    """Add the post label: the last sentence's class, or '' when there is no sentence."""
    last = F.try_element_at(sentences(text_col), F.lit(-1))
    label = F.when(F.col("__last").isNotNull(), S.label_of(scorer(F.col("__last")) - 2)).otherwise(F.lit(""))
    return df.withColumn("__last", last).withColumn(out, label).drop("__last")


def sentence_rows(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """One row per sentence: post_id, sentence_no (from 1), sentence."""
    return df.select(
        F.col(id_col).alias("post_id"), F.posexplode(sentences(text_col)).alias("pos", "sentence")
    ).select("post_id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


def sentence_sentiment(df: DataFrame, scorer: Scorer, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Every sentence with its score (-2 to 2) and class."""
    rows = sentence_rows(df, id_col, text_col).withColumn("score", (scorer(F.col("sentence")) - 2).cast("int"))
    return rows.withColumn("label", S.label_of(F.col("score")))
