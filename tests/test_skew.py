"""Skewed input: one made-up account writes a third of all rows; results must still be exact."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from postflow.operators.snapshots import latest_rows
from postflow.plans.users import profile_versions
from postflow.schema import POST_SCHEMA

UTC = dt.timezone.utc


def _feed(spark, n_hot=600, n_other=1200, seed=3):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows, pid = [], 10_000
    names = ["Bot", "Bot", "Bot v2", None]
    for i in range(n_hot):
        t = start + dt.timedelta(seconds=20 * i + rnd.randint(0, 5))
        name = names[(i // 37) % len(names)]
        user = (1, name, "Town", 5, i % 90 < 45, start, None)
        rows.append((pid, t, "x", 0, [], user, t + dt.timedelta(seconds=1)))
        if i % 50 == 0:
            rows.append((pid, t, "x", 3, [], user, t + dt.timedelta(seconds=9)))
        pid += 1
    for i in range(n_other):
        t = start + dt.timedelta(seconds=7 * i)
        user = (100 + i % 40, f"u{i % 40}", "City" if i % 3 else "Village", 1, False, start, "UTC")
        rows.append((pid, t, "y", 0, [], user, t + dt.timedelta(seconds=2)))
        pid += 1
    return spark.createDataFrame(rows, POST_SCHEMA)


def _brute_versions(rows):
    by_user = {}
    for r in rows:
        u = r["user"]
        by_user.setdefault(u["id"], []).append(((r["created_at"], r["id"], r["received_at"]),
                                                (u["name"], u["location"], u["verified"], u["time_zone"])))
    out = set()
    for uid, items in by_user.items():
        items.sort()
        versions, prev = [], object()
        for key, prof in items:
            if prof != prev:
                versions.append((key[0], prof))
                prev = prof
        for k, (start, prof) in enumerate(versions):
            end = versions[k + 1][0] if k + 1 < len(versions) else None
            out.add((uid, k + 1, *prof, start, end))
    return out


def test_profile_history_exact_under_a_hot_account(spark):
    feed = _feed(spark)
    got = {tuple(r) for r in profile_versions(feed, bucket_seconds=60).collect()}
    assert got == _brute_versions(feed.collect())


def test_latest_rows_exact_under_a_hot_account(spark):
    feed = _feed(spark)
    got = {r.id: r.retweet_count for r in latest_rows(feed, ["retweet_count", "received_at"]).collect()}
    want = {}
    for r in feed.collect():
        k = (r.received_at, r.retweet_count)
        if r.id not in want or k > want[r.id][0]:
            want[r.id] = (k, r.retweet_count)
    assert got == {i: v for i, (_, v) in want.items()}
    assert feed.groupBy(F.col("user.id")).count().agg(F.max("count")).first()[0] >= feed.count() / 3
