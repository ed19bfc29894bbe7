"""Graph, similarity, sketch and model jobs checked against brute force on small inputs.

Edges and posts here are made up for the tests, except where a test reads sf0.01.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os

import regex
from pyspark.sql import functions as F

from postflow.operators.graph import connected_components, label_propagation, pagerank
from postflow.plans import approx, common, graph, ml
from postflow.plans.hashtags import hashtag_daily_users

UTC = dt.timezone.utc


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "src string, dst string, weight bigint")


def test_components_match_union_find(spark):
    pairs = [("b", "a", 3), ("c", "b", 4), ("x", "y", 5), ("y", "z", 3), ("q", "r", 9), ("d", "c", 3)]
    got = {r.node: r.component for r in connected_components(_edges(spark, pairs)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def _pagerank_residual(ranks, pairs, damping=0.85):
    nb, total = collections.defaultdict(list), collections.Counter()
    for a, b, w in pairs:
        nb[a].append((b, w))
        nb[b].append((a, w))
        total[a] += w
        total[b] += w
    n = len(ranks)
    worst = 0.0
    for v, r in ranks.items():
        fixed = (1 - damping) / n + damping * sum(ranks[u] * w / total[u] for u, w in nb[v])
        worst = max(worst, abs(fixed - r) / r)
    return worst


def test_pagerank_is_the_fixed_point(spark):
    pairs = [("a", "b", 3), ("b", "c", 10), ("c", "a", 4), ("c", "d", 3), ("x", "y", 7)]
    ranks = {r.node: r.rank for r in pagerank(_edges(spark, pairs)).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    assert _pagerank_residual(ranks, pairs) < 1e-6


def test_pagerank_on_feed_graph(spark, sf001):
    edges = graph.hashtag_edges(common.posts(spark, sf001))
    pairs = [(r.src, r.dst, r.weight) for r in edges.collect()]
    ranks = {r.hashtag: r.rank for r in graph.hashtag_pagerank(spark, sf001).collect()}
    assert set(ranks) == {a for a, _, _ in pairs} | {b for _, b, _ in pairs}
    assert _pagerank_residual(ranks, pairs) < 1e-4


def test_label_propagation_splits_weakly_linked_cliques(spark):
    left = [(a, b, 10) for a, b in itertools.combinations("abcd", 2)]
    right = [(a, b, 10) for a, b in itertools.combinations("wxyz", 2)]
    got = {r.node: r.community for r in label_propagation(_edges(spark, left + right + [("d", "w", 1)])).collect()}
    assert len({got[c] for c in "abcd"}) == 1 and len({got[c] for c in "wxyz"}) == 1
    assert got["a"] != got["w"]


def _brute_near_duplicates(rows, threshold):
    tok = regex.compile(r"[\p{L}\p{N}_]+")
    docs = {}
    for i, t in rows:
        ts = tok.findall(t.lower()) if t is not None else []
        if len(ts) >= 3:
            docs[i] = ({" ".join(ts[k:k + 3]) for k in range(len(ts) - 2)}, regex.sub(r"\s+", " ", t.lower()).strip())
    out = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        (sa, na), (sb, nb) = docs[a], docs[b]
        j = len(sa & sb) / len(sa | sb)
        if na != nb and j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    base = "the quick brown fox jumps over the lazy dog while the cat sleeps on the warm mat all day long"
    texts = [
        base,
        base,                                   # exact copy: same normal form, never paired
        base.upper() + "  ",                    # same normal form after lower case and trimming
        base.replace(" dog ", ", dog! "),       # punctuation only: similarity 1
        base + " today",                        # light edit
        base.replace("lazy", "sleepy"),         # one changed word
        "completely different words that share nothing with the others at all here",
        "short text",
        None,
    ]
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    latest = spark.createDataFrame(rows, "id bigint, text string")
    got = {(r.post_a, r.post_b): r.similarity for r in ml.near_duplicates(latest, 0.8).collect()}
    want = _brute_near_duplicates(rows, 0.8)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_approx_hashtag_users_within_bounds(spark, sf001):
    exact = {(r.day, r.hashtag): r.users for r in hashtag_daily_users(spark, sf001).collect()}
    est = {(r.day, r.hashtag): r.approx_users for r in approx.approx_hashtag_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] >= 0 and abs(est[k] - v) <= max(1, 0.05 * v)


def test_approx_follower_quantiles_rank_bounds(spark, sf001):
    posts = common.posts(spark, sf001).where(F.col("user.followers_count").isNotNull())
    from postflow.functions.timeparts import utc_date

    by_day = collections.defaultdict(list)
    for r in posts.select(utc_date("created_at").alias("d"), F.col("user.followers_count").alias("f")).collect():
        by_day[r.d].append(r.f)
    for r in approx.approx_follower_quantiles(spark, sf001).collect():
        vals = sorted(by_day[r.day])
        n = len(vals)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = vals.index(est) + 1, n - vals[::-1].index(est)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_sentiment_model_beats_lexicon_floor(spark, sf001):
    from postflow.operators.sentiment import with_post_sentiment

    preds = ml.train_sentiment_model(spark, sf001)
    labelled = ml.labelled_posts(spark, sf001)
    test = labelled.where(F.pmod("id", 5) == 0)
    lex = with_post_sentiment(test, common.lexicon(spark, sf001))
    lex_acc = lex.agg(F.avg((F.col("sentiment") == F.col("label")).cast("double"))).first()[0]
    j = preds.join(test.select(F.col("id").alias("post_id"), "label"), "post_id")
    acc = j.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert preds.count() == test.count()
    assert acc >= lex_acc - 0.02
    assert os.environ["TEST_DATA_DIR"]


def test_many_posts_are_clustered_in_many_tasks(spark):
    from postflow.plans.ml import topic_clusters

    posts = spark.createDataFrame([(i, f"{'sun sea' if i % 2 else 'snow ice'} {i % 5}") for i in range(40)], "id bigint, text string")
    clusters = topic_clusters(posts, k=2, posts_per_task=5)
    assert clusters.rdd.getNumPartitions() == 8
    assert clusters.select("post_id").distinct().count() == 40
