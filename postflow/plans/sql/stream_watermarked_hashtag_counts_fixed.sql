WITH p AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at AT TIME ZONE 'UTC') AS hour, received_at AT TIME ZONE 'UTC' AS received_at, hashtag_entities
  FROM posts),
t AS (SELECT hour, received_at, unnest(hashtag_entities).text AS tag FROM p)
SELECT hour, lower(tag) AS hashtag, count(*) AS occurrences
FROM t
WHERE tag <> '' AND received_at < hour + INTERVAL 3 HOUR
  AND hour + INTERVAL 3 HOUR <= (SELECT max(created_at AT TIME ZONE 'UTC') FROM posts)
GROUP BY ALL
