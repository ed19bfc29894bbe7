-- The hundred accounts with the largest follower count seen, ties to the smaller id.
WITH u AS (
  SELECT "user".id AS user_id, max("user".followers_count) AS followers,
         arg_max("user".name, (created_at, id, received_at)) AS name
  FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL AND "user".followers_count IS NOT NULL
  GROUP BY "user".id)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, user_id) AS INTEGER) AS rank, user_id, followers, name
FROM u ORDER BY followers DESC, user_id LIMIT 100
