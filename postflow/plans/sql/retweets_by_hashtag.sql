-- Per lower-cased hashtag: distinct posts, sum and maximum of each post's largest retweet count on any of its rows.
WITH t AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e)
  WHERE e.text IS NOT NULL AND e.text <> ''),
r AS (SELECT id, max(retweet_count) AS rt FROM posts GROUP BY id)
SELECT hashtag, count(*) AS posts, CAST(sum(rt) AS BIGINT) AS retweets, max(rt) AS max_retweets
FROM t JOIN r USING (id) GROUP BY hashtag
