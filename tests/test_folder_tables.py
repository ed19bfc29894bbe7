"""Streams read a table in the same way whether it is one file or a folder of files.

Posts, notices and words are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from postflow.plans import pipelines, streams
from postflow.schema import FEED_NOTICE_SCHEMA, POST_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same small tables twice: each as one file, and each as a folder of three files."""
    posts = []
    for i in range(30):
        at = START + dt.timedelta(minutes=20 * i)
        user = (i % 3, f"user {i % 3}", "Town", i, True, START, None)
        posts.append((i, at, f"AI post {i}. It is good", 0, [("AI",), ("ml",)][: i % 3], user, at + dt.timedelta(seconds=5)))
    notice = {"notice_type": "deletion", "status_id": 7, "received_at": START + dt.timedelta(hours=5)}
    tables = {
        "posts": spark.createDataFrame(posts, POST_SCHEMA),
        "feed_notices": spark.createDataFrame([tuple(notice.get(c) for c in FEED_NOTICE_SCHEMA.names)], FEED_NOTICE_SCHEMA),
        "lexicon": spark.createDataFrame([("good", 1)], "word string, weight int"),
    }
    root = tmp_path_factory.mktemp("tables")
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(str(root / "folder" / f"{name}.parquet"))
        rows.coalesce(1).write.parquet(str(root / "one" / name))
        (root / "file").mkdir(exist_ok=True)
        shutil.copy(next((root / "one" / name).glob("part-*.parquet")), root / "file" / f"{name}.parquet")
    return str(root / "file"), str(root / "folder")


JOBS = [
    streams.compact_post_files,
    pipelines.enrich_posts_delimited,
    pipelines.enrich_posts_to_messages,
    streams.stream_deletion_filter,
    streams.stream_deletion_filter_fixed,
    streams.stream_hashtag_counts_hourly,
    streams.stream_sentiment_counts,
    streams.stream_user_sessions,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_folder_gives_the_rows_of_a_file(spark, folders, job):
    file, folder = (job(spark, path) for path in folders)
    assert file.count() > 0
    assert file.exceptAll(folder).isEmpty() and folder.exceptAll(file).isEmpty()
