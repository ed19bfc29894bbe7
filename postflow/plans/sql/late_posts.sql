-- Post ids first received more than an hour after their earliest created_at.
WITH p AS (SELECT id AS post_id, min(created_at) AS created_at, min(received_at) AS first_received_at FROM posts GROUP BY id)
SELECT post_id, created_at, first_received_at,
       CAST(floor((epoch_us(first_received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM p WHERE epoch_us(first_received_at) - epoch_us(created_at) > 3600000000
