-- One row per post id: the row with the latest received_at, then the larger retweet_count.
SELECT id, created_at, text, retweet_count, hashtag_entities, "user", received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, retweet_count DESC) AS rn FROM posts)
WHERE rn = 1
