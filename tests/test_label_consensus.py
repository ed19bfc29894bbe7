"""Consensus labels against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from postflow.plans import common, labels
from postflow.schema import SENTIMENT_LABELS


def plain_consensus(votes: list[tuple[int, str, str]], rounds: int = 20) -> dict[int, tuple[str, float]]:
    posts = defaultdict(list)
    for post, annotator, label in votes:
        posts[post].append((annotator, SENTIMENT_LABELS.index(label)))
    q = {p: [sum(v == c for _, v in x) / len(x) for c in range(5)] for p, x in posts.items()}
    for _ in range(rounds):
        mean = [sum(x[c] for x in q.values()) / len(q) for c in range(5)]
        given, voted = defaultdict(float), defaultdict(float)
        for p, x in posts.items():
            for a, v in x:
                for c in range(5):
                    given[a, c, v] += q[p][c]
                    voted[a, c] += q[p][c]
        new = {}
        for p, x in posts.items():
            w = [mean[c] * math.prod((0.1 + given[a, c, v]) / (0.5 + voted[a, c]) for a, v in x) for c in range(5)]
            new[p] = [y / sum(w) for y in w]
        q = new
    return {p: (SENTIMENT_LABELS[x.index(max(x))], max(x)) for p, x in q.items()}


def test_consensus_equals_plain_python(spark, sf001):
    rng = random.Random(6)
    made = [(p, f"a{a}", rng.choice(SENTIMENT_LABELS[:4])) for p in range(80) for a in rng.sample(range(7), rng.randint(1, 5))]
    for votes in (spark.createDataFrame(made, "post_id long, annotator string, label string"), labels.votes(common.post_labels(spark, sf001))):
        got = labels.consensus(votes)
        want = plain_consensus([tuple(r) for r in votes.select("post_id", "annotator", "label").collect()])
        rows = {r.post_id: r for r in got.labels.collect()}
        assert rows.keys() == want.keys()
        assert all(rows[p].probability == pytest.approx(x[1], rel=1e-6) for p, x in want.items())
        assert sum(rows[p].label != x[0] for p, x in want.items()) == 0
        assert {round(r[0], 9) for r in got.rates.groupBy("annotator", "true_label").sum("rate").select("sum(rate)").collect()} == {1.0}


def test_no_votes(spark):
    got = labels.consensus(spark.createDataFrame([], "post_id long, annotator string, label string"))
    assert got.labels.count() == got.rates.count() == 0
