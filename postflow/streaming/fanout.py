"""Several tables from one pass over a stream, and figures of each micro-batch.

One query reads and transforms each micro-batch once and writes all its tables.
A table keeps each batch in a folder of its own and skips batches that it already has, so a restart after a
crash between two tables neither loses nor repeats rows in either.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.text import tokens
from postflow.operators.filters import matches_phrases
from postflow.operators.records import decode_payload, parse_delimited
from postflow.schema import PARSED_COLUMNS
from postflow.session import folder_exists

Part = Callable[[DataFrame], DataFrame]


def add_batch(rows: DataFrame, path: str, batch_id: int) -> bool:
    """Write a micro-batch's rows to the table at ``path``, unless they are there already; whether they were written."""
    folder = f"{path}/batch_id={batch_id}"
    if folder_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        return False
    rows.write.mode("append").parquet(folder)
    return True


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a table that :func:`add_batch` keeps; none if it has no batch yet."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id=*")


def fanout_writer(prepare: Part, tables: Mapping[str, Part]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that prepares each batch once and writes a part of it to each table, named by its path."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        try:
            for path, part in tables.items():
                add_batch(part(rows), path, batch_id)
        finally:
            rows.unpersist()

    return write


# ------------------------------------------------------------ posts by topic

def topic_phrases(phrases: DataFrame) -> dict[str, list[str]]:
    """The active phrases of each topic, from the table of tracked phrases (a small table that people maintain)."""
    rows = phrases.where("active").groupBy("topic").agg(F.sort_array(F.collect_list("phrase")).alias("phrases"))
    return {r.topic: r.phrases for r in rows.orderBy("topic").collect()}


def with_topics(posts: DataFrame, topics: Mapping[str, list[str]]) -> DataFrame:
    """Posts about any topic, with the new column ``topics``: those of which the text has all tokens of a phrase."""

    none = F.lit(None).cast("string")

    def found(words):  # drops nulls by array_except: with array_compact, Spark would not compile the tests of the phrases
        return F.array_except(F.array(none, *(F.when(matches_phrases(words, phrases), F.lit(topic)) for topic, phrases in topics.items())), F.array(none))

    # The generators bind the tokens once for all phrases, and the topics once for the filter and the result.
    rows = posts.select("*", F.explode(F.array(F.coalesce(tokens("text"), F.array().cast("array<string>")))).alias("__words"))
    return rows.select("*", F.explode(F.array(found(F.col("__words")))).alias("topics")).drop("__words").where(F.size("topics") > 0)


def topic_path(path: str, topic: str) -> str:
    return f"{path}/{quote(topic, safe='')}"


def topic_writer(columns: list[str], topics: Mapping[str, list[str]], path: str) -> Callable[[DataFrame, int], None]:
    """Route posts to a table for each topic below ``path``."""

    def part(topic: str) -> Part:
        return lambda rows: rows.where(F.array_contains("topics", topic)).select(*columns)

    return fanout_writer(lambda batch: with_topics(batch, topics), {topic_path(path, t): part(t) for t in topics})


# ------------------------------------------------------ figures of a batch

REPORT = "batch long, day date, messages long, null_values long, corrupt long, max_delay_seconds double"


def ingest_writer(rows_path: str, report_path: str) -> Callable[[DataFrame, int], None]:
    """Parse delimited topic messages into the table at ``rows_path``, and add a row on each batch to ``report_path``.

    The figures (see ``REPORT``) are taken while the rows are written.  ``day`` is the UTC date of the batch's first
    message, and the delay is the longest from a post to its clean message.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    figures = [
        F.min(tp.utc_date("timestamp")).alias("day"), F.count("*").alias("messages"), F.count(F.when(F.col("__missing"), 1)).alias("null_values"),
        F.count("_corrupt_record").alias("corrupt"), F.max(F.when(~F.col("__missing") & F.col("_corrupt_record").isNull(), delay)).alias("max_delay_seconds"),
    ]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if folder_exists(spark, f"{report_path}/batch_id={batch_id}/_SUCCESS"):
            return
        parsed = parse_delimited(decode_payload(batch).withColumn("__missing", F.col("value").isNull()))
        seen = Observation()
        if add_batch(parsed.observe(seen, *figures).where(~F.col("__missing")).select(*PARSED_COLUMNS), rows_path, batch_id):
            found = seen.get
        else:  # stopped after the rows and before the report
            found = parsed.agg(*figures).first().asDict()
        add_batch(spark.createDataFrame([(batch_id, *found.values())], REPORT).coalesce(1), report_path, batch_id)

    return write
