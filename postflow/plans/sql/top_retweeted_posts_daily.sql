-- Ten most retweeted post ids per UTC day (largest snapshot count, ties to the smaller id).
WITH p AS (
  SELECT id AS post_id, max(retweet_count) AS retweets,
         arg_max(created_at, (received_at, retweet_count)) AS created_at,
         arg_max("user".id, (received_at, retweet_count)) AS user_id
  FROM posts GROUP BY id),
r AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             row_number() OVER (PARTITION BY CAST(created_at AT TIME ZONE 'UTC' AS DATE) ORDER BY retweets DESC, post_id) AS rk FROM p)
SELECT day, CAST(rk AS INTEGER) AS rank, post_id, retweets, user_id FROM r WHERE rk <= 10
