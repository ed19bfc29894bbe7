-- The landed enriched rows, unchanged by compaction.
WITH s AS (SELECT *, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM posts),
e AS (
  SELECT created_at, id AS post_id, "user".id AS user_id, split_part("user".location, ',', 1) AS location,
         "user".followers_count AS followers_count, "user".verified AS is_verified, "user".created_at AS user_created_at,
         "user".time_zone AS time_zone, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment,
         CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour,
         CAST(extract(minute FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_minute,
         CAST(second(created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_second,
         CAST(month("user".created_at AT TIME ZONE 'UTC') AS INTEGER) AS user_created_month,
         CAST(year("user".created_at AT TIME ZONE 'UTC') AS INTEGER) AS user_created_year,
         coalesce(list_filter(list_transform(hashtag_entities, lambda x: x.text), lambda t: t IS NOT NULL AND t <> ''), []) AS hashtags,
         "user".name AS user_name, retweet_count, text,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS post_date
  FROM s)
SELECT created_at, post_id, user_id, location, followers_count, is_verified, user_created_at, time_zone, sentiment, post_hour, post_minute, post_second, user_created_month, user_created_year, hashtags, user_name, retweet_count, text, post_date FROM e
