"""Text expressions: word tokens, sentences and the normal form of a post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A sentence ends at white space that directly follows '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?])\s+"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Lower-cased word tokens in text order; NULL text gives NULL, blank text []."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def trim_white(c) -> Column:
    """Trim spaces, tabs and line breaks at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def sentences(c) -> Column:
    """Ordered, trimmed, non-empty sentences of a text; NULL or blank text gives []."""
    parts = F.transform(F.split(_col(c), SENTENCE_BREAK), trim_white)
    return F.coalesce(F.filter(parts, lambda s: s != F.lit("")), F.array().cast("array<string>"))


def normal_form(c) -> Column:
    """Lower case, every white-space run made one space, trimmed; NULL when blank."""
    norm = F.regexp_replace(F.regexp_replace(F.lower(_col(c)), r"\s+", " "), "^ | $", "")
    return F.nullif(norm, F.lit(""))


def shingles(token_array: Column, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive tokens, joined by a space.

    Pass a column reference, not an expression: the array is read inside a
    lambda, where Spark would re-evaluate an expression for every element.
    """
    n = F.size(token_array)
    starts = F.sequence(F.lit(1), F.greatest(n - (width - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice(token_array, i, width), " "))
    return F.when(n >= width, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))
