"""Misspelt phrases and negated sentiment, against plain Python and hand-written cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postflow.functions.sentiment import label_of
from postflow.operators.fuzzy import fuzzy_matches, word_fits
from postflow.operators.sentiment import Lexicon, NegationLexicon
from postflow.plans import common, labels


def _near(a: str, b: str) -> bool:
    """Whether one edit makes ``a`` into ``b``, by trying all of them."""
    letters = sorted(set(b))
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    made = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters} | {x + c + y[1:] for x, y in cuts if y for c in letters}
    return b in made | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_words_within_one_edit_are_all_found(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abé😀") for _ in range(rng.randint(3, 7))) for _ in range(250)})
    terms = words[::5]
    got = word_fits(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(t,) for t in terms], "term string"))
    want = {(w, t, int(w != t)) for w in words for t in terms if w == t or len(t) >= 5 and _near(w, t)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_posts_meet_misspelt_phrases(spark):
    phrases = [(1, "Machine learning", "t", True), (2, "ai", "t", True), (3, "crypto", "t", False), (4, "!!", "t", True), (5, "crypto crypto", "t", True)]
    posts = [
        (1, "mahcine LEARNIN now"), (1, "machine learnin"), (2, "machine"), (2, "learning"), (3, "au"), (3, None), (4, "Ai crpyto"), (5, "crypt0s"), (5, ""),
        (6, "machine learnin"), (6, "machine learnin"), (7, "crypto crypt"),
    ]
    got = fuzzy_matches(spark.createDataFrame(posts, "id long, text string"), spark.createDataFrame(phrases, "phrase_id int, phrase string, topic string, active boolean"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (4, 2, 0), (4, 5, 1), (6, 1, 1), (7, 5, 0)]


def test_repeated_phrases_and_missing_ids(spark):
    phrases = [
        (1, "alpha beta"), (1, "gamma delta"), (1, "gamma delta"), (1, "solo"), (2, "alpha of beta"), (2, "alpha of beta"), (3, None), (None, "omega"), (None, "sigma"),
    ]
    posts = [
        (1, "alpha beta"), (2, "alhpa gamma"), (3, "alpha beta gamma"), (4, "alpha bet gamm delta solo"), (5, "of beta alphas"), (None, "omega"), (None, "omegas"),
        (None, "sigma omega"), (6, "alph alpha bet"), (6, None), (7, "of"), (8, "gamma gamma delt delta"),
    ]
    table = spark.createDataFrame(phrases, "phrase_id int, phrase string").withColumn("active", F.lit(True))
    got = fuzzy_matches(spark.createDataFrame(posts, "id long, text string"), table)
    want = {(1, 1, 0), (2, 1, 1), (4, 1, 0), (5, 1, 1), (5, 2, 1), (8, 1, 0), (None, None, 0)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_words_of_texts_are_not_shuffled(spark):
    posts = spark.range(100).select("id", F.concat(F.lit("machine learnin "), "id").alias("text"))
    phrases = spark.createDataFrame([(1, "machine learning", True)], "phrase_id int, phrase string, active boolean")
    plan = fuzzy_matches(posts, phrases)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "post_id" in line]
    assert len(shuffles) == 1 and "SortMergeJoin" not in plan


WORDS = {"good": 1, "great": 2, "bad": -1, "awful": -2, "dull": 0}


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("not good", "Negative"), ("not very good", "Negative"), ("very bad", "Very negative"), ("bad", "Negative"), ("I don't think good", "Negative"),
        ("can t good", "Negative"), ("never awful", "Positive"), ("not one two three great", "Very positive"), ("not one two great", "Negative"),
        ("really, good", "Very positive"), ("very very good", "Very positive"), ("very much good", "Positive"), ("no", "Neutral"), ("not dull", "Neutral"),
        ("not good not bad", "Neutral"), ("cannot bad", "Positive"), ("good not", "Positive"), ("", "Neutral"),
    ],
)
def test_negation_and_intensifiers(spark, text, label):
    scorer = NegationLexicon.from_pairs(spark, WORDS.items())
    row = spark.createDataFrame([(text,)], "text string").select(label_of(scorer(F.col("text")) - 2)).first()
    assert row[0] == label


def test_accuracy_of_two_scorers(spark, sf001):
    posts, words = common.posts(spark, sf001, text_heavy=True), common.lexicon_words(spark, sf001)
    rows = labels.scorer_accuracy(posts, common.post_labels(spark, sf001), {"plain": Lexicon(words), "negation": NegationLexicon(words)}).collect()
    assert {r.scorer for r in rows} == {"plain", "negation"}
    assert all(r.posts > 100 and r.right / r.posts == r.rate for r in rows)
