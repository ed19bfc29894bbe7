"""Jobs whose output no single SQL query states, checked by brute force, round trips and invariants."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from postflow.operators.enrich import enrich_posts
from postflow.operators.filters import filter_keywords
from postflow.operators.records import parse_json
from postflow.plans import approx, common, graph, ml, pipelines, streams
from postflow.plans.hashtags import retweets_by_hashtag
from postflow.schema import ENRICHED_COLUMNS


def test_components_on_feed_graph_match_union_find(spark, sf001):
    edges = [(r.src, r.dst) for r in graph.hashtag_edges(common.posts(spark, sf001)).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    sizes = collections.Counter(find(n) for n in parent)
    got = {r.hashtag: (r.component, r.size) for r in graph.hashtag_components(spark, sf001).collect()}
    assert got == {n: (find(n), sizes[find(n)]) for n in parent}


def test_approx_top_hashtags_bounds(spark, sf001):
    exact = {r.hashtag: r.posts for r in retweets_by_hashtag(spark, sf001).collect()}
    top = approx.approx_top_hashtags(spark, sf001).collect()
    t = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    names = {r.hashtag for r in top}
    assert len(top) <= 100 and [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.approx_posts - exact[r.hashtag]) <= 0.01 * exact[r.hashtag]
    assert all(h in names for h, c in exact.items() if c >= 1.02 * t)
    assert not any(h in names for h, c in exact.items() if c < 0.98 * t)


def test_json_messages_parse_back_to_enriched_kept_rows(spark, sf001):
    messages = pipelines.enrich_posts_to_messages(spark, sf001)
    posts = common.posts(spark, sf001)
    want = enrich_posts(filter_keywords(posts), common.lexicon(spark, sf001))
    parsed = parse_json(messages).select("key", *ENRICHED_COLUMNS, "_corrupt_record")
    assert parsed.where(F.col("_corrupt_record").isNotNull()).count() == 0
    assert parsed.where(F.col("key") != F.col("post_id").cast("string")).count() == 0
    got = parsed.select(*ENRICHED_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermarked_counts_never_exceed_batch_counts(spark, sf001):
    out = streams.stream_watermarked_hashtag_counts(spark, sf001)
    batch = {(r.hour, r.hashtag): r.occurrences for r in streams.stream_hashtag_counts_hourly(spark, sf001).collect()}
    rows = out.collect()
    assert rows and len({(r.hour, r.hashtag) for r in rows}) == len(rows)
    assert all(r.occurrences <= batch[(r.hour, r.hashtag)] for r in rows)


def test_stream_dedupe_one_row_per_id_on_feed(spark, sf001):
    out = streams.stream_dedupe_posts(spark, sf001)
    ids = common.posts(spark, sf001).select("id").distinct()
    assert out.count() == ids.count() == out.select("id").distinct().count()
    assert out.exceptAll(common.posts(spark, sf001)).count() == 0


def test_predictions_and_clusters_cover_every_post(spark, sf001):
    from postflow.schema import SENTIMENT_LABELS

    pred = ml.predict_post_sentiment(spark, sf001)
    assert pred.count() == common.posts(spark, sf001).count()
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= set(SENTIMENT_LABELS)
    topics = ml.post_topic_clusters(spark, sf001)
    assert topics.count() == topics.select("post_id").distinct().count() > 0
    assert {r.topic for r in topics.select("topic").distinct().collect()} <= set(range(12))
