-- Ten hashtags on the most distinct posts per UTC day, ties to the smaller hashtag.
WITH tags AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> ''),
times AS (SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM posts),
c AS (SELECT day, hashtag, count(*) AS posts FROM tags JOIN times USING (id) GROUP BY day, hashtag),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, hashtag, posts FROM r WHERE rk <= 10
