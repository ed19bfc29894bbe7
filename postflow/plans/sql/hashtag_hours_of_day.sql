-- Tag occurrences (every posts row) and distinct posts per (UTC hour of day, lower-cased hashtag).
SELECT CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour, lower(e.text) AS hashtag,
       count(*) AS occurrences, count(DISTINCT id) AS posts
FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> '' GROUP BY ALL
