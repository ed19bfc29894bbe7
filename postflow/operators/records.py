"""Topic messages: encode enriched rows, decode payloads, parse them back, key them.

Two wire formats are supported.  ``json`` (the default) is a JSON object of the
18 enriched fields and round-trips every value exactly.  ``delimited`` is the
legacy comma-space layout of 19 unquoted fields; it cannot protect a comma in a
user name, so parsing flags rows that do not convert in ``_corrupt_record``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions import timeparts as tp
from postflow.functions.hashtags import pack_tags, unpack_tags
from postflow.session import checkpoint_root, reliable_checkpoint
from postflow.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA, PARSED_COLUMNS, PARSED_SCHEMA

JSON_OPTIONS = {
    "timestampFormat": tp.ISO_MICROS,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
DELIMITER = ", "
FIELD_COUNT = 19
_INTEGER = r"^[+-]?[0-9]+$"


# ----------------------------------------------------------------- encoding

def encode_json(df: DataFrame) -> Column:
    """JSON object of the 18 enriched fields; timestamps as ISO-8601 UTC with microseconds."""
    return F.to_json(F.struct(*[F.col(c) for c in ENRICHED_COLUMNS]), JSON_OPTIONS)


def encode_delimited(df: DataFrame) -> Column:
    """The legacy 19-field comma-space layout; any NULL field is written as 'null'."""

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    c = F.col
    fields = [
        tp.legacy_time_text(c("created_at")),
        c("post_id"),
        c("user_id"),
        c("location"),
        c("followers_count"),
        c("is_verified"),
        tp.legacy_time_text(c("user_created_at")),
        c("time_zone"),
        c("sentiment"),
        c("post_hour"),
        c("post_minute"),
        c("post_second"),
        c("user_created_month") - 1,
        c("user_created_year") - 1900,
        pack_tags("hashtags"),
        c("post_id"),
        c("user_name"),
        c("retweet_count"),
        c("text"),
    ]
    return F.concat_ws(DELIMITER, *[text(f) for f in fields])


def encode_records(df: DataFrame, wire: str = "json", key: Column | None = None) -> DataFrame:
    """Enriched rows to messages ``(key, value)``; the key defaults to the post id."""
    if wire not in ("json", "delimited"):
        raise ValueError("wire must be 'json' or 'delimited'")
    value = encode_json(df) if wire == "json" else encode_delimited(df)
    key = key if key is not None else F.col("post_id").cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def decode_payload(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Binary message value (and key) as UTF-8 text; broker metadata kept when present."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    cols += [F.col(c) for c in keep if c in messages.columns]
    return messages.select(*cols)


# ------------------------------------------------------------------ parsing

def parse_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """JSON values to the 18 enriched columns plus ``_corrupt_record`` (NULL when parsed)."""
    opts = dict(JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
    parsed = F.from_json(F.col(value_col), PARSED_SCHEMA, opts)
    others = [c for c in df.columns if c != value_col]
    return df.select(*others, parsed.alias("__r")).select(*others, *[F.col("__r")[c].alias(c) for c in PARSED_COLUMNS])


def _int(field: Column, kind: str = "int") -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(kind))


def _null_word(c: Column) -> Column:
    return F.when(c != F.lit("null"), c)


def _typed_fields(f: dict[int, Column]) -> dict[str, tuple[Column | None, Column]]:
    """The enriched columns up to the hashtags from the raw fields 1 to 15; with a field, if its conversion can fail."""
    return {
        "created_at": (f[1], tp.parse_legacy_time(f[1])),
        "post_id": (f[2], _int(f[2], "bigint")),
        "user_id": (f[3], _int(f[3], "bigint")),
        "location": (None, _null_word(f[4])),
        "followers_count": (f[5], _int(f[5])),
        "is_verified": (f[6], F.when(F.lower(f[6]) == "true", True).when(F.lower(f[6]) == "false", False)),
        "user_created_at": (f[7], tp.parse_legacy_time(f[7])),
        "time_zone": (None, _null_word(f[8])),
        "sentiment": (None, f[9]),
        "post_hour": (f[10], _int(f[10])),
        "post_minute": (f[11], _int(f[11])),
        "post_second": (f[12], _int(f[12])),
        "user_created_month": (f[13], F.try_add(_int(f[13]), F.lit(1))),
        "user_created_year": (f[14], F.try_add(_int(f[14]), F.lit(1900))),
        "hashtags": (None, F.when(f[15].isNotNull(), unpack_tags(f[15]))),
    }


def _bound(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with new columns that are computed once, however often later columns and filters use them.

    Filters are not pushed below a generator, so they can't take copies of these expressions with them.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _converted(df: DataFrame, fields: dict[str, tuple[Column | None, Column]], **more: Column) -> DataFrame:
    """``df`` with the typed columns of ``fields``, ``more``, and ``bad``: whether a non-empty field failed its conversion."""
    given = F.array(*(F.coalesce(src != "", F.lit(False)) for src, _ in fields.values() if src is not None))
    out = _bound(df, {name: c for name, (_, c) in fields.items()} | more | {"__given": given})
    failed = [F.get("__given", i) & F.col(name).isNull() for i, name in enumerate(n for n, (src, _) in fields.items() if src is not None)]
    return out.withColumn("bad", reduce(or_, failed)).drop("__given")


def parse_delimited(df: DataFrame, value_col: str = "value", with_reason: bool = False) -> DataFrame:
    """Delimited values to typed enriched columns plus ``_corrupt_record``.

    The value is split at ', ' into at most 19 fields, the last keeping the
    rest, so commas inside the text survive.  A value with fewer than 19 fields,
    or a non-empty field that fails its conversion, is kept whole in
    ``_corrupt_record`` and its failed fields are NULL.  ``with_reason`` adds
    ``reason``: 'short' or 'bad_field' for corrupt rows, NULL otherwise.
    """
    others = [c for c in df.columns if c != value_col]
    rows = df.select(*others, F.col(value_col).alias("__value"), F.split(value_col, DELIMITER, FIELD_COUNT).alias("__parts"))
    f = {i: F.trim(F.get("__parts", i - 1)) for i in range(1, FIELD_COUNT)}
    fields = _typed_fields(f) | {"user_name": (None, f[17]), "retweet_count": (f[18], _int(f[18])), "text": (None, F.get("__parts", FIELD_COUNT - 1))}
    rows = _converted(rows, fields, __size=F.size("__parts"))
    reason = F.when(F.col("__size") < FIELD_COUNT, F.lit("short")).when(F.col("bad"), F.lit("bad_field"))
    rows = rows.withColumn("reason", reason).withColumn("_corrupt_record", F.when(F.col("reason").isNotNull(), F.col("__value")))
    return rows.select(*others, *fields, "_corrupt_record", *["reason"] * with_reason)


def repair_shifted(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Delimited values whose last fields a comma in the user name has shifted, as typed enriched rows.

    The value is split at every ', '.  It is repaired if its first 15 parts convert, part 16 repeats the post id, and
    exactly one part after the 18th, the last one excepted, can be the retweet count.  The name then reaches from part 17
    to that count, and the text is all that follows it.  Other values give no row: those that are sound and those
    that could be read in several ways.
    """
    others = [c for c in df.columns if c != value_col]
    rows = df.select(*others, F.split(value_col, DELIMITER, -1).alias("__parts"))
    rows = rows.where(F.size("__parts") > FIELD_COUNT)
    f = {i: F.trim(F.get("__parts", i - 1)) for i in range(1, FIELD_COUNT)}
    fields = _typed_fields(f)
    places = F.sequence(F.lit(FIELD_COUNT - 1), F.size("__parts") - 2)  # from 0, without the last part
    counts = F.filter(places, lambda i: F.trim(F.get("__parts", i)).rlike("^[0-9]+$") & F.trim(F.get("__parts", i)).try_cast("int").isNotNull())
    rows = _converted(rows, fields, __again=_int(f[16], "bigint"), __shifted=_int(f[18]).isNull(), __counts=counts)
    rows = rows.where(~F.col("bad") & (F.col("__again") == F.col("post_id")) & F.col("__shifted") & (F.size("__counts") == 1))
    at = F.get("__counts", 0)
    name = F.trim(F.array_join(F.slice("__parts", 17, at - 16), DELIMITER))
    text = F.array_join(F.slice("__parts", at + 2, F.size("__parts")), DELIMITER)
    count = F.trim(F.get("__parts", at)).cast("int")
    return rows.select(*others, *fields, name.alias("user_name"), count.alias("retweet_count"), text.alias("text"))


def parse_records(df: DataFrame, wire: str = "json", value_col: str = "value") -> DataFrame:
    """Parse message values with the fixed enriched schema; other columns are kept in front."""
    if wire == "json":
        return parse_json(df, value_col)
    if wire == "delimited":
        return parse_delimited(df, value_col)
    raise ValueError("wire must be 'json' or 'delimited'")


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast columns to the enriched schema types; what fails becomes NULL.

    Text columns may hold times as messages write them (``Sun Mar 01 00:25:36 UTC 2026``) and packed hashtags.
    """
    types, found = {f.name: f.dataType.typeName() for f in ENRICHED_SCHEMA.fields}, dict(df.dtypes)

    def cast(c: str) -> Column:
        if found[c] == "string" and types[c] == "array":
            return unpack_tags(c)
        plain = F.col(c).try_cast(ENRICHED_SCHEMA[c].dataType)
        return F.coalesce(tp.parse_legacy_time(c), plain) if found[c] == "string" and types[c] == "timestamp" else plain

    return df.withColumns({c: cast(c) for c in df.columns if c in types})


# --------------------------------------------------------------------- keys

def message_keys(df: DataFrame, mode: str = "post_id", id_col: str = "post_id") -> DataFrame:
    """Add ``key``: the post id in decimal (stable, replay-safe), or dense sequence keys.

    ``sequence`` keys are batch-only: '0' for the smallest distinct id, then
    '1', '2', ... without gaps, shared by every row of one id.
    """
    if mode == "post_id":
        return df.withColumn("key", F.col(id_col).cast("string"))
    if mode == "sequence":
        keys = sequence_keys(df.select(F.col(id_col).alias("post_id")))
        return df.join(keys.withColumnRenamed("post_id", id_col), id_col, "left")
    raise ValueError("mode must be 'post_id' or 'sequence'")


def sequence_keys(ids: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense rank of distinct ``post_id`` values as decimal text, without a global sort task.

    Distinct ids are range-partitioned and sorted within partitions, then saved
    with a reliable checkpoint so that both passes see the same partitions.  A
    row's key is its position within its partition plus the number of ids in all
    earlier partitions; only the per-partition counts (one row per partition)
    are broadcast.
    """
    spark = ids.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = reliable_checkpoint(
        ids.select("post_id").where(F.col("post_id").isNotNull()).distinct()
        .repartitionByRange(n, "post_id").sortWithinPartitions("post_id")
        .select("post_id", F.monotonically_increasing_id().alias("__mid"))
    )
    local = ordered.select(
        "post_id",
        F.shiftright(F.col("__mid"), 33).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("__pos"),
    )
    counts = local.groupBy("__part").agg(F.count("*").alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return local.join(F.broadcast(offsets), "__part").select(
        "post_id", (F.col("__off") + F.col("__pos")).cast("string").alias("key")
    )
