-- Every hashtag table row twice, as two appends would leave it.
SELECT e.text AS hashtag, CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour
FROM posts, unnest(hashtag_entities) AS u(e), range(2) AS r(copy)
WHERE e.text IS NOT NULL AND e.text <> ''
