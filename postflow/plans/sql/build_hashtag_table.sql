-- One (UTC hour, tag as written) row per entity tag occurrence on every posts row.
SELECT CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour, e.text AS hashtag
FROM posts, unnest(hashtag_entities) AS u(e)
WHERE e.text IS NOT NULL AND e.text <> ''
