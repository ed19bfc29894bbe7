-- Distinct notices per (UTC hour of receipt, type); largest withheld count for 'limit'.
WITH d AS (SELECT DISTINCT * FROM feed_notices)
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, notice_type, count(*) AS notices,
       max(CASE WHEN notice_type = 'limit' THEN limited_count END) AS max_limited
FROM d GROUP BY ALL
