"""Every job that has an SQL statement of its result beside it returns the same rows as DuckDB over the same tables.

Runs on sf0.01 and on the small ``odd`` copy (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import postflow.plans
from oracle import SQL_DIR, diff, duck, duck_rows, spark_rows

SQL_NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Jobs that take each post's latest snapshot, where rows tied on (received_at,
# retweet_count) may differ and any of them is a right answer.  Their exact
# comparison runs only where ties agree; ``test_latest_rows_on_ties`` covers the rest.
TIES_ANY = {
    "latest_post_snapshots", "merge_posts_table", "phrase_daily_sentiment", "post_volume_by_time_zone",
    "sentiment_by_hashtag", "sentiment_by_hour", "sentiment_by_verified", "sentiment_training_set", "top_retweeted_posts_daily",
}


def _job(name: str):
    for m in pkgutil.iter_modules(postflow.plans.__path__, "postflow.plans."):
        mod = importlib.import_module(m.name)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(f)]


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_sql(spark, name, folder):
    if name in TIES_ANY and os.path.basename(folder) == "odd":
        pytest.skip("tied snapshots differ in this folder; checked by test_latest_rows_on_ties")
    got = spark_rows(_job(name)(spark, folder))
    want = duck_rows(duck(folder), (SQL_DIR / f"{name}.sql").read_text())
    assert got == want, diff(got, want)


def test_latest_rows_on_ties(spark):
    """Each id's returned row is one of its rows with the greatest (received_at, retweet_count)."""
    from pyspark.sql import functions as F

    from postflow.operators.snapshots import latest_rows
    from postflow.plans import common

    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    posts = common.posts(spark, folder)
    best = posts.groupBy("id").agg(F.max(F.struct("received_at", "retweet_count")).alias("m"))
    tied = posts.join(best, "id").where(F.struct("received_at", "retweet_count") == F.col("m")).drop("m")
    got = latest_rows(posts)
    assert got.count() == posts.select("id").distinct().count()
    assert got.subtract(tied).count() == 0


ZONE_SENSITIVE = [
    "hashtag_counts_by_hour", "top_hashtags_daily", "build_hashtag_table", "enrich_posts_delimited",
    "ingest_topic_stream", "land_posts_table", "json_message_round_trip", "account_cohort_activity",
    "message_delay_by_hour", "migrate_legacy_posts", "stream_user_sessions", "feed_health_by_hour",
]
