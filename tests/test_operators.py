"""Operator edge cases on small rows built here.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions.hashtags import pack_tags, unpack_tags
from postflow.functions.text import sentences, tokens
from postflow.operators import enrich, records
from postflow.operators.filters import filter_keywords, phrase_table_matches
from postflow.operators.hashtags import explode_hashtags
from postflow.functions.sentiment import emoji_class
from postflow.operators.sentiment import Lexicon, sentence_sentiment, with_post_sentiment
from postflow.schema import ENRICHED_COLUMNS, POST_SCHEMA

UTC = dt.timezone.utc
TEST_LEXICON = [("terrible", -2), ("bad", -1), ("good", 1), ("love", 2), ("excellent", 2)]


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, text string")


def test_keyword_filter_whole_tokens_any_order(spark):
    keep = ["New #AI tool", "Learning about a machine.", "crypto!", "ML", "artificial... INTELLIGENCE"]
    drop = ["They said html.", "Artificial flowers.", None, "A.I. is here", "cryptography", "mlops", ""]
    out = filter_keywords(_texts(spark, keep + drop)).collect()
    assert sorted(r.text for r in out) == sorted(keep)


def test_tokens(spark):
    df = _texts(spark, ["Café A.I. #AI データ分析 x_1", None, "", "   "])
    got = [r.t for r in df.orderBy("id").select(tokens("text").alias("t")).collect()]
    assert got == [["café", "a", "i", "ai", "データ分析", "x_1"], None, [], []]


def test_sentences(spark):
    df = _texts(spark, ["See https://example.com/a.b now. it is 3.5!", "one\ntwo", "a!  b?\tc.", None, " "])
    got = [r.s for r in df.orderBy("id").select(sentences("text").alias("s")).collect()]
    assert got == [["See https://example.com/a.b now.", "it is 3.5!"], ["one\ntwo"], ["a!", "b?", "c."], [], []]


def test_post_sentiment_last_sentence_wins(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    texts = ["I love AI. It is bad.", "love love love", "It is here.", None, "", "   ", "TERRIBLE!! #bad", "badge"]
    got = [r.sentiment for r in with_post_sentiment(_texts(spark, texts), lex).orderBy("id").collect()]
    # The trailing "#bad" is a sentence of its own, and the last sentence wins.
    assert got == ["Negative", "Very positive", "Neutral", "", "", "", "Negative", "Neutral"]


def test_sentence_rows_and_scores(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    rows = sentence_sentiment(_texts(spark, ["Good good. Bad terrible!"]), lex).orderBy("sentence_no").collect()
    assert [(r.sentence_no, r.sentence, r.score, r.label) for r in rows] == [
        (1, "Good good.", 2, "Very positive"), (2, "Bad terrible!", -2, "Very negative")
    ]


def test_large_lexicon_scores_like_a_small_one(spark):
    more = [(f"word{i}", 1 + i % 2) for i in range(30_000)]
    small, large = (Lexicon.from_pairs(spark, TEST_LEXICON + x) for x in ([], more))
    df = _texts(spark, ["I love AI. It is bad.", "love love love", None, "excellent, good"])
    a, b = ({r.id: r.sentiment for r in with_post_sentiment(df, lex).collect()} for lex in (small, large))
    assert a == b
    got = with_post_sentiment(_texts(spark, ["Word17", "word16", "word30000"]), large).orderBy("id").collect()
    assert [r.sentiment for r in got] == ["Very positive", "Positive", "Neutral"]


def test_scorer_of_the_caller(spark):
    df = _texts(spark, ["Bad. 🚀 up 🔥🔥", "😡💸😡", "good", None])
    got = [r.sentiment for r in with_post_sentiment(df, emoji_class).orderBy("id").collect()]
    assert got == ["Very positive", "Very negative", "Neutral", ""]


def test_location_head(spark):
    df = spark.createDataFrame([("Paris, France",), ("Paris",), (",",), ("",), (None,)], "location string")
    got = [r.location for r in enrich.location_head(df).collect()]
    assert got == ["Paris", "Paris", "", "", None]


def test_strip_spaces(spark):
    df = spark.createDataFrame([(" New York ",)], "c string")
    assert enrich.strip_spaces(df, ["c"], "trim").first().c == "New York"
    assert enrich.strip_spaces(df, ["c"], "all").first().c == "NewYork"


def test_time_of_day_in_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 9, 7, 3, tzinfo=UTC),)], "created_at timestamp")
    r = enrich.time_of_day(df, "created_at", "Asia/Kolkata").first()
    assert (r.post_hour, r.post_minute, r.post_second) == (14, 37, 3)
    r = enrich.time_of_day(df, "created_at").first()
    assert (r.post_hour, r.post_minute, r.post_second) == (9, 7, 3)


def test_utc_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 23, 30, 0, tzinfo=UTC),)], "created_at timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = enrich.time_of_day(df, "created_at").select("post_hour").first()
        assert r.post_hour == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pack_and_unpack_tags(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "a"],)], "tags array<string>")
    assert [r.p for r in df.select(pack_tags("tags").alias("p")).collect()] == ["", "a|", "a|b|a|"]
    df = spark.createDataFrame([("a|b|",), ("|a||b",), ("|",), (None,)], "p string")
    assert [r.t for r in df.select(unpack_tags("p").alias("t")).collect()] == [["a", "b"], ["a", "b"], [], []]


def test_explode_keeps_case_and_repeats(spark):
    df = spark.createDataFrame([(9, ["AI", "ai", "AI"])], "post_hour int, hashtags array<string>")
    assert [(r.post_hour, r.hashtag) for r in explode_hashtags(df).collect()] == [(9, "AI"), (9, "ai"), (9, "AI")]


def _post(spark, text="I love AI, truly.", name="Sam Doe", location="New York, USA", tz=None):
    row = (
        1300000000000000001, dt.datetime(2024, 1, 5, 9, 7, 3, tzinfo=UTC), text, 5, [("AI",), ("data",)],
        (3000000000, name, location, 42, False, dt.datetime(2019, 1, 15, 12, 0, 0, tzinfo=UTC), tz),
        dt.datetime(2024, 1, 5, 9, 7, 4, tzinfo=UTC),
    )
    return spark.createDataFrame([row], POST_SCHEMA)


def test_delimited_message_layout(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    msg = records.encode_records(enrich.enrich_posts(_post(spark), lex), "delimited").first()
    assert msg.key == "1300000000000000001"
    assert msg.value == (
        "Fri Jan 05 09:07:03 UTC 2024, 1300000000000000001, 3000000000, New York, 42, false, "
        "Tue Jan 15 12:00:00 UTC 2019, null, Very positive, 9, 7, 3, 0, 119, AI|data|, "
        "1300000000000000001, Sam Doe, 5, I love AI, truly."
    )


def test_delimited_parse_round_trip(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    enriched = enrich.enrich_posts(_post(spark), lex)
    parsed = records.parse_delimited(records.encode_records(enriched, "delimited").select("value"))
    got = parsed.first().asDict()
    want = enriched.first().asDict()
    assert got.pop("_corrupt_record") is None
    assert got == want


def test_delimited_parse_flags_corrupt_rows(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    shifted = records.encode_records(enrich.enrich_posts(_post(spark, name="Doe, Jr"), lex), "delimited")
    short = spark.createDataFrame([("k", "a, b")], "key string, value string")
    rows = records.parse_delimited(shifted.unionByName(short), with_reason=True).collect()
    assert [r.reason for r in rows] == ["bad_field", "short"]
    assert rows[0].retweet_count is None and rows[0]._corrupt_record is not None
    assert rows[1].created_at is None and rows[1]._corrupt_record == "a, b"


def test_json_round_trip_keeps_everything(spark):
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    odd_texts = ['He said "hi",\nthen left', "", None, "emoji 👀 and 東京, commas, commas"]
    df = _post(spark)
    rows = [df.withColumn("text", F.lit(t).cast("string")) for t in odd_texts]
    posts = rows[0]
    for r in rows[1:]:
        posts = posts.unionByName(r)
    enriched = enrich.enrich_posts(posts, lex)
    back = records.parse_json(records.encode_records(enriched, "json").select("value")).select(*ENRICHED_COLUMNS, "_corrupt_record")
    assert back.where(F.col("_corrupt_record").isNotNull()).count() == 0
    assert back.drop("_corrupt_record").exceptAll(enriched).count() == 0
    assert enriched.exceptAll(back.drop("_corrupt_record")).count() == 0


def test_sequence_keys_dense_and_stable(spark):
    ids = [50, 7, 7, 1000, 3, 50, 12]
    df = spark.createDataFrame([(i,) for i in ids], "post_id bigint")
    for parts in (1, 3, 8):
        got = {r.post_id: r.key for r in records.sequence_keys(df.repartition(parts), partitions=parts).collect()}
        assert got == {3: "0", 7: "1", 12: "2", 50: "3", 1000: "4"}


def test_phrase_table_matches(spark):
    phrases = spark.createDataFrame(
        [(1, "ai", "ai", True), (2, "AI", "ai", True), (3, " deep learning", "ml", True), (4, "A.I.", "ai", False),
         (5, "...", "none", True)],
        "phrase_id int, phrase string, topic string, active boolean",
    )
    posts = spark.createDataFrame(
        [(1, "Learning DEEP today"), (2, "#ai rocks"), (2, "nothing"), (3, None), (4, "a.i.")], "id bigint, text string"
    )
    got = sorted(tuple(r) for r in phrase_table_matches(posts, phrases).collect())
    assert got == [(1, 3, "ml"), (2, 1, "ai"), (2, 2, "ai")]


def test_sentence_labels(spark):
    from postflow.operators.text import sentence_labels

    df = _texts(spark, ["I love AI. It is bad.", None, "plain"])
    got = {r.id: r.sentence_labels for r in sentence_labels(df, Lexicon.from_pairs(spark, TEST_LEXICON)).collect()}
    assert got == {0: ["Very positive", "Negative"], 1: [], 2: ["Neutral"]}


def test_pipeline_hashtags_from_enriched_table(spark, tmp_path):
    import uuid

    from postflow.plans.pipelines import pipeline_hashtags
    from postflow.sources import tables

    source, target = f"s_{uuid.uuid4().hex[:8]}", f"h_{uuid.uuid4().hex[:8]}"
    lex = Lexicon.from_pairs(spark, TEST_LEXICON)
    tables.table_posts(spark, source, str(tmp_path / "posts"))
    tables.table_append(enrich.enrich_posts(_post(spark), lex, with_date=True), source)
    spark.catalog.refreshTable(source)
    for _ in range(2):
        out = pipeline_hashtags(spark, source, target, str(tmp_path / "tags"))
    assert sorted((r.post_hour, r.hashtag) for r in out.collect()) == [(9, "AI"), (9, "data")]
