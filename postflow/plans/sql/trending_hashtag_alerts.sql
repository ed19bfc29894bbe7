-- Hours where a hashtag's distinct posts reach 20 and three times the previous hour's.
WITH tags AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> ''),
times AS (SELECT DISTINCT id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour FROM posts),
c AS (SELECT hour, hashtag, count(*) AS posts FROM tags JOIN times USING (id) GROUP BY hour, hashtag)
SELECT c.hour, c.hashtag, c.posts, CAST(coalesce(p.posts, 0) AS BIGINT) AS prev_posts
FROM c LEFT JOIN c p ON p.hashtag = c.hashtag AND p.hour = c.hour - INTERVAL 1 HOUR
WHERE c.posts >= 20 AND c.posts >= 3 * coalesce(p.posts, 0)
