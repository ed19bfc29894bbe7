"""Text operators: tokens, sentences and lexicon sentiment as DataFrame columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.sentiment import label_of
from postflow.functions.text import sentences, tokens
from postflow.operators.sentiment import Lexicon, Scorer, with_post_sentiment


def tokenize(df: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Add lower-cased word tokens (runs of Unicode letters, digits and '_') in text order."""
    return df.withColumn(out, tokens(col))


def split_sentences(df: DataFrame, col: str = "text", out: str = "sentences") -> DataFrame:
    """Add the ordered, trimmed, non-empty sentences of ``col``."""
    return df.withColumn(out, sentences(col))


def sentence_labels(df: DataFrame, lexicon: Lexicon, col: str = "text", out: str = "sentence_labels") -> DataFrame:
    """Add every sentence's class, in order, as an array (one score per sentence)."""
    return df.withColumn(out, F.transform(sentences(col), lambda s: label_of(lexicon(s) - 2)))


def post_sentiment(df: DataFrame, scorer: Scorer, col: str = "text", out: str = "sentiment") -> DataFrame:
    """Add the post's class: its last sentence's label, '' without text."""
    return with_post_sentiment(df, scorer, col, out)
