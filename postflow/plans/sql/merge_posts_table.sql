-- Latest snapshot of every post id that no deletion notice names.
SELECT id, created_at, text, retweet_count, hashtag_entities, "user", received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, retweet_count DESC) AS rn FROM posts)
WHERE rn = 1 AND id NOT IN (SELECT status_id FROM feed_notices WHERE notice_type = 'deletion' AND status_id IS NOT NULL)
