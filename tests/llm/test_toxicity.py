"""Toxic passages and scores, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postflow.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, fold int, word long"


def best_passages(scores: list[float], start: int = 0) -> list[tuple[int, int, float]]:
    """The highest-scoring passage, and then those on its left and right."""
    ways = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(ways, default=(0, 0, 0))
    if best <= 0:
        return []
    return [*best_passages(scores[:a], start), (start + a, start + b, best), *best_passages(scores[b:], start + b)]


def test_scan_finds_all_maximal_passages():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.gauss(rng.choice([-0.5, 0.0]), 1) for _ in range(rng.randint(0, 25))]
        got = toxicity.maximal_passages(np.array(scores))
        want = best_passages(scores)
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in got], [x[2] for x in want])


def test_extreme_values_of_random_texts():
    rng = np.random.default_rng(1)
    words = rng.integers(20, 2000, 5000)
    best = (np.log(0.01 * words) - np.log(-np.log(rng.random(5000)))) / 1.7
    scale, log_rate = toxicity.extreme_values(np.maximum(best, 0), words)
    assert scale == pytest.approx(1.7, rel=0.05)
    assert log_rate == pytest.approx(np.log(0.01), abs=0.2)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose; toxic texts hold made-up insults, some of them seen only once but with a telling beginning."""
    rng = random.Random(2)

    def word(n: int) -> str:
        return "".join(rng.choice(["ta", "ri", "so", "mé", "lu", "ken"]) for _ in range(n))

    common = [word(rng.randint(1, 3)) for _ in range(150)]
    out = {}
    for i in range(600):
        said = [rng.choice(common) if rng.random() < 0.8 else word(4) for _ in range(rng.randint(5, 200))]
        bad = i % 6 == 0
        for _ in range(rng.randint(1, 4) if bad else 0):
            said.insert(rng.randrange(len(said) + 1), rng.choice(["Blorg!", "snikkle", "vrumpf" + word(2)]))
        out[i] = (" ".join(said), int(bad))
    return out


def test_held_out_texts_are_told_apart(spark, texts):
    rows = [(i, text, "x", 1, 2) for i, (text, _) in texts.items()]
    rows += [(None, "no id", "x", 1, 2), (1000, None, "x", 1, 2), (1001, "", "x", 1, 2), (1002, " !! ", "x", 1, 2), (1003, "ta " * 9000 + "blorg snikkle", "x", 1, 2), rows[6]]
    labels = [(i, bad) for i, (_, bad) in texts.items() if i % 4] + [(1001, 0), (1002, None), (None, 1), (5, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = toxicity.scored_texts(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows)
    scores = {r.doc_id: r.score for r in got}
    assert all(0 <= s <= 1 for s in scores.values())
    held = [i for i in texts if i % 4 == 0]
    assert np.mean([scores[i] >= 0.5 for i in held if texts[i][1]]) >= 0.95
    assert np.mean([scores[i] >= 0.5 for i in held if not texts[i][1]]) <= 0.02
    assert scores[1000] == scores[1001] == scores[1002] < 0.5
    passages = {r.doc_id: [p.text for p in r.passages] for r in got}
    assert passages[1003] == ["blorg snikkle"]
    assert not passages[1000]
    assert all(any(bad in " ".join(passages[i]).lower() for bad in ("blorg", "snikkle", "vrumpf")) for i in held if texts[i][1] and scores[i] >= 0.9)


def test_tables_without_texts_or_labels(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", 1, 2) for i, (text, _) in list(texts.items())[:20]], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.scored_texts(docs, none).collect()} == {0.0}
    assert toxicity.scored_texts(docs.where("false"), none).count() == 0
