"""Fixed schemas of the post feed, the enriched post table and the message topic.

Schemas are declared, never inferred: a streaming source needs them up front and
positional formats (the delimited message, the legacy CSV table) depend on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

# Nested post record as the feed delivers it.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField(
            "hashtag_entities",
            T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
        ),
        T.StructField("user", USER_SCHEMA),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# The 18 enriched fields, in message order.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("is_verified", T.BooleanType()),
        T.StructField("user_created_at", T.TimestampType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("post_hour", T.IntegerType()),
        T.StructField("post_minute", T.IntegerType()),
        T.StructField("post_second", T.IntegerType()),
        T.StructField("user_created_month", T.IntegerType()),
        T.StructField("user_created_year", T.IntegerType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("user_name", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Parsed rows carry the raw input of a row that did not convert.
PARSED_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())]
)
PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]

# Enriched rows as stored in the posts table, partitioned by post date.
STORED_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields + [T.StructField("post_date", T.DateType())]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

# Topic message as a broker delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The old posts table: 17 strings, bound by position.
LEGACY_COLUMNS = [
    "createdat", "id", "userid", "location", "followerscount", "isverified",
    "usercreatedat", "timezone", "sentiment", "tweethours", "tweetminutes",
    "tweetseconds", "usercreatedmonth", "usercreatedyear", "hashtags",
    "username", "text",
]
LEGACY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LEGACY_COLUMNS])

HASHTAG_TABLE_SCHEMA = T.StructType(
    [T.StructField("post_hour", T.IntegerType()), T.StructField("hashtag", T.StringType())]
)

FEED_NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("notice_type", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("up_to_status_id", T.LongType()),
        T.StructField("limited_count", T.LongType()),
        T.StructField("stall_code", T.StringType()),
        T.StructField("stall_message", T.StringType()),
        T.StructField("percent_full", T.IntegerType()),
    ]
)

# The five sentiment classes, from most negative (score -2) to most positive (+2).
SENTIMENT_LABELS = ["Very negative", "Negative", "Neutral", "Positive", "Very positive"]
