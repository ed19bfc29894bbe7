SELECT id, created_at, text, retweet_count, hashtag_entities, "user", received_at
FROM posts p
WHERE NOT EXISTS (
  SELECT 1 FROM feed_notices n
  WHERE n.notice_type = 'deletion' AND n.status_id = p.id AND n.received_at <= p.received_at + INTERVAL 72 HOUR)
