-- Distinct posts per (UTC hour, lower-cased hashtag); a post carries the tags of any of its rows.
WITH tags AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> ''),
times AS (SELECT DISTINCT id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour FROM posts)
SELECT hour, hashtag, count(*) AS posts FROM tags JOIN times USING (id) GROUP BY hour, hashtag
