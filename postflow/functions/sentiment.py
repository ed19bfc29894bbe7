"""Lexicon sentiment expressions.

A sentence's score is the sum of the lexicon weights of its tokens (every
occurrence counts, unknown tokens add 0), clamped to -2..2 and named by the
five classes of :data:`postflow.schema.SENTIMENT_LABELS`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schema import SENTIMENT_LABELS


def _labels() -> Column:
    return F.array(*[F.lit(x) for x in SENTIMENT_LABELS])


def weight_table(rows) -> Column:
    """A literal from ``(word, weight, hash)`` rows: maps of a few words each, a word in the one that its hash names."""
    size = 1 << max(0, len(rows) - 1).bit_length()
    maps: list[dict[str, int]] = [{} for _ in range(size)]
    for word, weight, code in rows:
        maps[code % size][word] = weight
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def clamp_score(raw: Column) -> Column:
    return F.greatest(F.least(raw, F.lit(2)), F.lit(-2)).cast("int")


def token_weight(token: Column, weights: Column) -> Column:
    """The weight of a token under a :func:`weight_table`, 0 for unknown ones."""
    return F.coalesce(F.try_element_at(F.get(weights, F.pmod(F.hash(token), F.size(weights))), token), F.lit(0))


def token_score(token_array: Column, weights: Column) -> Column:
    """Clamped sum of the weights of ``token_array`` under a :func:`weight_table`."""
    return clamp_score(F.aggregate(token_array, F.lit(0), lambda total, token: total + token_weight(token, weights)))


NEGATORS = ["not", "no", "never", "cannot"]
INTENSIFIERS = ["very", "really", "extremely"]
NEGATED = 3  # tokens after a negator that it turns round


def negated_score(token_array: Column, weights: Column) -> Column:
    """Like :func:`token_score`, but with negation and intensifiers.

    A weight adds 1 against its sign within three tokens after a negator (``not``, ``no``, ``never``, ``cannot``, or the ``t``
    that ``don't`` leaves after its ``n``).  Otherwise it counts twice directly after ``very``, ``really`` or ``extremely``.
    """
    weighed = F.transform(token_array, lambda t: F.struct(t.alias("token"), token_weight(t, weights).alias("weight")))
    # The state while reading: the sum, tokens since the last negator, and what the token before was.
    start = F.struct(F.lit(0).alias("total"), F.lit(NEGATED + 1).alias("since"), F.lit(False).alias("strong"), F.lit(False).alias("n"))

    def read(state: Column, word: Column) -> Column:
        value = F.when(state["since"] <= NEGATED, -F.signum(word["weight"]).cast("int"))
        value = value.when(state["strong"], word["weight"] * 2).otherwise(word["weight"])
        negates = word["token"].isin(NEGATORS) | ((word["token"] == "t") & state["n"])
        return F.struct(
            (state["total"] + value).alias("total"), F.when(negates, 1).otherwise(F.least(state["since"] + 1, F.lit(NEGATED + 1))).alias("since"),
            word["token"].isin(INTENSIFIERS).alias("strong"), F.endswith(word["token"], F.lit("n")).alias("n"),
        )

    return clamp_score(F.aggregate(weighed, start, read, lambda state: state["total"]))


def label_of(score: Column) -> Column:
    """Class name of a clamped score -2..2."""
    return F.element_at(_labels(), (score + 3).cast("int"))


def emoji_class(sentence: Column) -> Column:
    """Class 0 to 4 of a sentence by its emoji alone: up for each cheerful one, down for each angry or costly one."""
    ups, downs = (F.regexp_count(sentence, F.lit(p)) for p in ("🚀|🙂|✨|🔥", "😡|💸"))
    return F.greatest(F.lit(0), F.least(F.lit(4), ups - downs + 2))
