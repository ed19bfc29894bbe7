-- Tracked posts as legacy messages: key = post id, value = 19 fields joined by ', ', NULL written as 'null'.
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
  FROM s),
toks AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tk FROM e WHERE text IS NOT NULL),
kept AS (SELECT * FROM toks WHERE list_contains(tk, 'ai') OR list_contains(tk, 'crypto') OR list_contains(tk, 'ml')
     OR (list_contains(tk, 'machine') AND list_contains(tk, 'learning'))
     OR (list_contains(tk, 'artificial') AND list_contains(tk, 'intelligence')))
SELECT CAST(post_id AS VARCHAR) AS key, concat_ws(', ', coalesce(CAST(strftime(created_at AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS VARCHAR), 'null'), coalesce(CAST(post_id AS VARCHAR), 'null'), coalesce(CAST(user_id AS VARCHAR), 'null'), coalesce(CAST(location AS VARCHAR), 'null'), coalesce(CAST(followers_count AS VARCHAR), 'null'), coalesce(CAST(is_verified AS VARCHAR), 'null'), coalesce(CAST(strftime(user_created_at AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS VARCHAR), 'null'), coalesce(CAST(time_zone AS VARCHAR), 'null'), coalesce(CAST(sentiment AS VARCHAR), 'null'), coalesce(CAST(post_hour AS VARCHAR), 'null'), coalesce(CAST(post_minute AS VARCHAR), 'null'), coalesce(CAST(post_second AS VARCHAR), 'null'), coalesce(CAST(user_created_month - 1 AS VARCHAR), 'null'), coalesce(CAST(user_created_year - 1900 AS VARCHAR), 'null'), coalesce(CAST(array_to_string(list_transform(hashtags, lambda t: t || '|'), '') AS VARCHAR), 'null'), coalesce(CAST(post_id AS VARCHAR), 'null'), coalesce(CAST(user_name AS VARCHAR), 'null'), coalesce(CAST(retweet_count AS VARCHAR), 'null'), coalesce(CAST(text AS VARCHAR), 'null')) AS value FROM kept
