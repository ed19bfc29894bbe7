-- The delimited topic parsed as the ingest job does: 19 fields split at ', ', the last keeping the rest.
-- First clean delivery of each post id by (timestamp, partition, offset), and its copies.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v
  FROM topic_messages WHERE value IS NOT NULL),
s AS (SELECT *, string_split(v, ', ') AS p FROM m),
f AS (
  SELECT *, len(p) AS n,
         trim(p[1]) AS f1,
         trim(p[2]) AS f2,
         trim(p[3]) AS f3,
         trim(p[4]) AS f4,
         trim(p[5]) AS f5,
         trim(p[6]) AS f6,
         trim(p[7]) AS f7,
         trim(p[8]) AS f8,
         trim(p[9]) AS f9,
         trim(p[10]) AS f10,
         trim(p[11]) AS f11,
         trim(p[12]) AS f12,
         trim(p[13]) AS f13,
         trim(p[14]) AS f14,
         trim(p[15]) AS f15,
         trim(p[16]) AS f16,
         trim(p[17]) AS f17,
         trim(p[18]) AS f18,
         CASE WHEN len(p) >= 19 THEN array_to_string(p[19:], ', ') END AS f19
  FROM s),
t AS (
  SELECT topic, "partition", "offset", "timestamp", key, v, n, f1, f2, f3, f5, f6, f7, f10, f11, f12, f13, f14, f18,
         try_strptime(substr(f1, 5), '%b %d %H:%M:%S UTC %Y') AT TIME ZONE 'UTC' AS created_at,
         CASE WHEN regexp_matches(f2, '^[+-]?[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS post_id,
         CASE WHEN regexp_matches(f3, '^[+-]?[0-9]+$') THEN TRY_CAST(f3 AS BIGINT) END AS user_id,
         CASE WHEN f4 <> 'null' THEN f4 END AS location,
         CASE WHEN regexp_matches(f5, '^[+-]?[0-9]+$') THEN TRY_CAST(f5 AS INTEGER) END AS followers_count,
         CASE lower(f6) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_verified,
         try_strptime(substr(f7, 5), '%b %d %H:%M:%S UTC %Y') AT TIME ZONE 'UTC' AS user_created_at,
         CASE WHEN f8 <> 'null' THEN f8 END AS time_zone,
         f9 AS sentiment,
         CASE WHEN regexp_matches(f10, '^[+-]?[0-9]+$') THEN TRY_CAST(f10 AS INTEGER) END AS post_hour,
         CASE WHEN regexp_matches(f11, '^[+-]?[0-9]+$') THEN TRY_CAST(f11 AS INTEGER) END AS post_minute,
         CASE WHEN regexp_matches(f12, '^[+-]?[0-9]+$') THEN TRY_CAST(f12 AS INTEGER) END AS post_second,
         CAST(CASE WHEN regexp_matches(f13, '^[+-]?[0-9]+$') THEN TRY_CAST(f13 AS INTEGER) END + 1 AS INTEGER) AS user_created_month,
         CAST(CASE WHEN regexp_matches(f14, '^[+-]?[0-9]+$') THEN TRY_CAST(f14 AS INTEGER) END + 1900 AS INTEGER) AS user_created_year,
         CASE WHEN f15 IS NOT NULL THEN list_filter(string_split(f15, '|'), lambda x: x <> '') END AS hashtags,
         f17 AS user_name,
         CASE WHEN regexp_matches(f18, '^[+-]?[0-9]+$') THEN TRY_CAST(f18 AS INTEGER) END AS retweet_count,
         f19 AS text
  FROM f),
parsed AS (
  SELECT *, CASE WHEN n < 19 THEN 'short' WHEN (f1 IS NOT NULL AND f1 <> '' AND created_at IS NULL) OR (f2 IS NOT NULL AND f2 <> '' AND post_id IS NULL) OR (f3 IS NOT NULL AND f3 <> '' AND user_id IS NULL) OR (f5 IS NOT NULL AND f5 <> '' AND followers_count IS NULL) OR (f6 IS NOT NULL AND f6 <> '' AND is_verified IS NULL) OR (f7 IS NOT NULL AND f7 <> '' AND user_created_at IS NULL) OR (f10 IS NOT NULL AND f10 <> '' AND post_hour IS NULL) OR (f11 IS NOT NULL AND f11 <> '' AND post_minute IS NULL) OR (f12 IS NOT NULL AND f12 <> '' AND post_second IS NULL) OR (f13 IS NOT NULL AND f13 <> '' AND user_created_month IS NULL) OR (f14 IS NOT NULL AND f14 <> '' AND user_created_year IS NULL) OR (f18 IS NOT NULL AND f18 <> '' AND retweet_count IS NULL) THEN 'bad_field' END AS reason FROM t),
clean AS (SELECT * FROM parsed WHERE reason IS NULL)
SELECT post_id, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", min("timestamp") AS "timestamp", count(*) AS copies
FROM clean WHERE post_id IS NOT NULL GROUP BY post_id
