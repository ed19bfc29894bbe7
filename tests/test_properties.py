"""Property tests: arbitrary made-up text and tags survive the codecs; explode keeps every tag."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.hashtags import pack_tags, unpack_tags
from postflow.functions.text import tokens
from postflow.operators.hashtags import explode_hashtags
from postflow.operators.records import JSON_OPTIONS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.one_of(st.none(), st.text(max_size=200))
tags = st.text(alphabet=st.characters(blacklist_characters="|", blacklist_categories=("Cs",)), min_size=1, max_size=12)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_json_round_trip_of_any_text(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, text string")
    enc = df.select("id", F.to_json(F.struct("text"), JSON_OPTIONS).alias("v"))
    back = enc.select("id", F.from_json("v", "text string", JSON_OPTIONS)["text"].alias("text"))
    assert sorted(back.collect()) == sorted(df.collect())


@SETTINGS
@given(st.lists(st.lists(tags, max_size=6), min_size=1, max_size=30))
def test_tags_survive_pack_and_unpack(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "id bigint, tags array<string>")
    back = df.select("id", unpack_tags(pack_tags("tags")).alias("tags"))
    assert {r.id: r.tags for r in back.collect()} == dict(enumerate(lists))


@SETTINGS
@given(st.lists(st.lists(tags, max_size=6), min_size=1, max_size=30))
def test_explode_row_count_equals_tag_count(spark, lists):
    df = spark.createDataFrame([(i % 24, v) for i, v in enumerate(lists)], "post_hour int, hashtags array<string>")
    assert explode_hashtags(df).count() == sum(len(v) for v in lists)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_tokens_ignore_case(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, text string")
    a = df.select("id", tokens("text").alias("t")).collect()
    b = df.select("id", tokens(F.lower("text")).alias("t")).collect()
    assert sorted(a) == sorted(b)
