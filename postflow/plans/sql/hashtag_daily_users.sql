-- Distinct authors and distinct posts per (UTC day, lower-cased hashtag); a post carries the tags of any of its rows.
WITH t AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e)
  WHERE e.text IS NOT NULL AND e.text <> ''),
r AS (SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, "user".id AS uid FROM posts)
SELECT day, hashtag, count(DISTINCT uid) AS users, count(DISTINCT id) AS posts FROM t JOIN r USING (id) GROUP BY day, hashtag
