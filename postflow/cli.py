"""Command-line entry points: ``python -m postflow <job> [options]``.

Each command builds (or reuses) a Spark session from the usual ``spark-submit``
settings and runs one job.  Streaming commands run until stopped with
``--interval``, or once over the available input without it.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession, functions as F

from postflow.operators.filters import filter_keywords
from postflow.operators.sentiment import Lexicon
from postflow.plans import hashtags, pipelines
from postflow.sources import streams


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"postflow-{name}").getOrCreate()


def _time(text: str) -> datetime:
    at = datetime.fromisoformat(text)
    if at.tzinfo is None:
        raise argparse.ArgumentTypeError("give the time with its zone")
    return at


def _lexicon(spark: SparkSession, path: str) -> Lexicon:
    return Lexicon(spark.read.parquet(path))


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        streams.run_to_end(q)


def cmd_enrich(a) -> None:
    spark = _session("enrich")
    lex = _lexicon(spark, a.lexicon)
    if a.batch:
        posts = streams.source_posts(spark, a.posts, file_glob=a.glob)
        out = pipelines.pipeline_enrich(posts, lex, wire=a.wire)
        streams.sink_topic(out, topic=a.topic, servers=a.servers, path=a.out, **dict(a.option))
        return
    _wait(pipelines.enrich_job(spark, a.posts, lex, a.out, a.checkpoint, wire=a.wire, file_glob=a.glob,
                               servers=a.servers, topic=a.topic, interval=a.interval, sink_options=dict(a.option)))


def cmd_ingest(a) -> None:
    spark = _session("ingest")
    pipelines.ingest_job(spark, a.out, a.checkpoint, table=a.table, topic=a.topic, servers=a.servers,
                         messages_path=a.messages, file_glob=a.glob, interval=a.interval, source_options=dict(a.option))


def cmd_replay(a) -> None:
    _wait(pipelines.replay_job(_session("replay"), a.out, a.checkpoint, a.start_time, a.interval, topic=a.topic, servers=a.servers,
                               path=a.messages, file_glob=a.glob, **dict(a.option)))


def cmd_land(a) -> None:
    spark = _session("land")
    _wait(pipelines.land_job(spark, a.posts, _lexicon(spark, a.lexicon), a.out, a.checkpoint, table=a.table,
                             file_glob=a.glob, interval=a.interval))


def cmd_hashtags(a) -> None:
    spark = _session("hashtags")
    pipelines.pipeline_hashtags(spark, a.source, a.target, a.target_path, a.mode)


def cmd_tracked_hours(a) -> None:
    spark = _session("tracked-hours")
    posts = streams.source_posts(spark, a.posts, file_glob=a.glob)
    rows = hashtags.hashtag_rows(filter_keywords(posts))
    if a.out:
        rows.write.mode("errorifexists").parquet(a.out)
    else:
        rows.groupBy("post_hour", "hashtag").agg(F.count("*").alias("rows")).orderBy(F.desc("rows")).show(a.show)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="postflow", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="cmd", required=True)

    def stream_opts(s):
        s.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        s.add_argument("--interval", help="processing-time trigger, e.g. '10 seconds'; omit to run once")

    def topic_opts(s):
        s.add_argument("--servers", help="Kafka bootstrap servers")
        s.add_argument("--topic", help="Kafka topic")
        s.add_argument("--option", action="append", default=[], type=lambda x: x.split("=", 1), metavar="NAME=VALUE",
                       help="further option of the topic's reader or writer, such as startingOffsets=earliest")

    s = sub.add_parser("enrich", help="posts -> tracked, enriched, keyed messages")
    s.add_argument("--posts", required=True, help="folder of landed post files")
    s.add_argument("--glob", help="file name filter inside the folder")
    s.add_argument("--lexicon", required=True, help="Parquet lexicon (word, weight)")
    s.add_argument("--wire", choices=["json", "delimited"], default="json")
    s.add_argument("--out", help="message folder (file transport)")
    topic_opts(s)
    s.add_argument("--batch", action="store_true", help="one batch run instead of a stream")
    s.add_argument("--checkpoint", help="checkpoint folder (streaming)")
    s.add_argument("--interval", help="processing-time trigger; omit to run once")
    s.set_defaults(fn=cmd_enrich)

    s = sub.add_parser("ingest", help="topic -> typed rows, to the console and a Parquet table")
    s.add_argument("--out", required=True)
    s.add_argument("--table")
    s.add_argument("--messages", help="message folder (file transport)")
    s.add_argument("--glob")
    topic_opts(s)
    stream_opts(s)
    s.set_defaults(fn=cmd_ingest)

    s = sub.add_parser("replay", help="topic from a given time or offset on -> typed rows with their place in the topic")
    s.add_argument("--out", required=True)
    s.add_argument("--start-time", type=_time, help="such as 2026-03-08T00:00:00+00:00; or give --option startingOffsets=...")
    s.add_argument("--messages", help="message folder (file transport)")
    s.add_argument("--glob")
    topic_opts(s)
    stream_opts(s)
    s.set_defaults(fn=cmd_replay)

    s = sub.add_parser("land", help="posts -> enriched posts table partitioned by post date")
    s.add_argument("--posts", required=True)
    s.add_argument("--glob")
    s.add_argument("--lexicon", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--table")
    stream_opts(s)
    s.set_defaults(fn=cmd_land)

    s = sub.add_parser("hashtags", help="enriched posts table -> hashtag table")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--target-path", required=True)
    s.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    s.set_defaults(fn=cmd_hashtags)

    s = sub.add_parser("tracked-hours", help="(hour, hashtag) rows of posts about the tracked topics")
    s.add_argument("--posts", required=True)
    s.add_argument("--glob")
    s.add_argument("--out", help="write the rows to this new folder instead of showing a summary")
    s.add_argument("--show", type=int, default=20)
    s.set_defaults(fn=cmd_tracked_hours)

    a = p.parse_args(argv)
    a.fn(a)


if __name__ == "__main__":
    main(sys.argv[1:])
