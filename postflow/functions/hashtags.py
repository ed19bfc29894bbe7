"""Hashtag expressions over the feed's entity list and the packed text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_tags(entities="hashtag_entities") -> Column:
    """Entity texts in list order, case and repeats kept, NULL or '' dropped; [] for NULL."""
    texts = F.transform(_col(entities), lambda e: e["text"])
    kept = F.filter(texts, lambda t: t.isNotNull() & (t != F.lit("")))
    return F.coalesce(kept, _empty())


def lower_tags(entities="hashtag_entities") -> Column:
    """Lower-cased entity texts, NULL or '' dropped, repeats kept."""
    return F.transform(entity_tags(entities), lambda t: F.lower(t))


def pack_tags(tags) -> Column:
    """Each tag followed by '|'; no tags give ''."""
    return F.coalesce(
        F.array_join(F.transform(_col(tags), lambda t: F.concat(t, F.lit("|"))), ""), F.lit("")
    )


def unpack_tags(packed) -> Column:
    """Split at '|' and drop empty items: 'a|b|' and '|a||b' both give [a, b]."""
    return F.coalesce(F.array_remove(F.split(_col(packed), r"\|"), ""), _empty())
