"""Row filters: tracked-phrase matching and posts that carry hashtags."""

from __future__ import annotations

from collections.abc import Iterable

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import TOKEN_PATTERN, tokens

# The tracked phrases of the feed subscription: the default keyword filter.
DEFAULT_PHRASES = ["ai", "AI", "crypto", "Crypto", "ML", "ml", "Machine Learning", "Artificial Intelligence"]

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def phrase_tokens(phrase: str) -> list[str]:
    """Tokens of a phrase, by the same rule as post texts (lower case, word runs)."""
    return _TOKEN_RE.findall(phrase.lower()) if phrase is not None else []


def matches_phrases(token_col: Column, phrases: Iterable[str]) -> Column:
    """True when every token of at least one phrase is among ``token_col``.

    Token order does not matter and case is ignored; a phrase without tokens
    matches nothing, and NULL tokens (NULL text) match nothing.
    """
    terms = sorted({tuple(sorted(set(phrase_tokens(p)))) for p in phrases} - {()})
    if not terms:
        return F.lit(False)
    cond = None
    for term in terms:
        each = None
        for t in term:
            c = F.array_contains(token_col, F.lit(t))
            each = c if each is None else (each & c)
        cond = each if cond is None else (cond | each)
    return F.coalesce(cond, F.lit(False))


def keyword_match(text: Column, phrases: Iterable[str] = DEFAULT_PHRASES) -> Column:
    """True when the text's tokens contain every word of at least one phrase.

    The tokens are bound once through a one-element ``exists``: a filter on a
    tokens column would be pushed below its projection with the tokenizer
    copied into each of the phrase tests.
    """
    phrases = list(phrases)
    return F.coalesce(F.exists(F.array(tokens(text)), lambda tk: matches_phrases(tk, phrases)), F.lit(False))


def filter_keywords(df: DataFrame, phrases: Iterable[str] = DEFAULT_PHRASES, col: str = "text") -> DataFrame:
    """Keep rows whose text matches any tracked phrase (whole tokens, any order, any case)."""
    return df.filter(keyword_match(F.col(col), phrases))


def filter_has_hashtags(df: DataFrame, col: str = "hashtags") -> DataFrame:
    """Keep rows with at least one tag: a non-empty array, or a packed text other than ''."""
    field = df.schema[col].dataType.typeName()
    if field == "array":
        return df.filter(F.size(F.col(col)) > 0)
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def phrase_table_matches(posts: DataFrame, phrases: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Distinct (post_id, phrase_id, topic) for every active phrase a post's text matches.

    Posts meet a phrase only at its longest token, by a join; the phrase's other tokens are then looked up in the post.
    """
    terms = phrases.where("active").select("phrase_id", "topic", F.array_distinct(tokens("phrase")).alias("terms"))
    longest = F.array_max(F.transform("terms", lambda t: F.struct(F.length(t), t.alias("token"))))["token"]
    words = posts.select(F.col(id_col).alias("post_id"), tokens(text_col).alias("tokens"))
    met = words.select("*", F.explode(F.array_distinct("tokens")).alias("token")).join(terms.withColumn("token", longest), "token")
    return met.where(F.forall("terms", lambda t: F.array_contains("tokens", t))).select("post_id", "phrase_id", "topic").distinct()
