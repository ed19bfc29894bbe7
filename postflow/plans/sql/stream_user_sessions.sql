-- Per account, rows in created_at order form sessions broken by 30 minutes of silence.
WITH r AS (SELECT "user".id AS user_id, created_at FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at >= lag(created_at) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS rows
FROM g GROUP BY user_id, sid
