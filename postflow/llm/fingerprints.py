"""Fingerprints of documents that show how much of one text is in another.

A fingerprint keeps every hash of a run of five words that lies below a fixed
part of the range of hashes.  So two fingerprints always keep the same part of
what their texts share, however unequal these are in length, and the fingerprint
of several texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
KEPT = 0.25  # part of all hashes


def with_fingerprint(rows: DataFrame, text: str, name: str, kept: float = KEPT) -> DataFrame:
    """``rows`` with the sorted hashes of the fingerprint of column ``text`` in the new column ``name``.

    Words are runs of characters other than white space.  A text with fewer than five has one hash for all of them.
    A text none of whose hashes is low enough has no hashes, like one without words and a null one.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    word = F.col(name)
    runs = F.transform(F.slice(word, 1, F.size(word) - (WORDS - 1)), lambda _, i: F.xxhash64(*(F.get(word, i + k) for k in range(WORDS))))
    short = F.when(F.size(word) > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn(name, F.when(F.size(word) >= WORDS, runs).otherwise(short))
    limit = -(2**63) - 1 + int(2**64 * kept)
    return rows.withColumn(name, F.array_sort(F.array_distinct(F.filter(name, lambda h: h <= limit))))


def likeness(one: str, two: str) -> Column:
    """Estimated part of the smaller text's runs of words that the other text has too.

    It is null if one of the two has no hashes, as is common for texts of a few words: then nothing can be said.
    """
    least = F.least(F.size(one), F.size(two))
    return F.when(least > 0, F.size(F.array_intersect(one, two)) / least)


def printed(hashes: str) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "")
