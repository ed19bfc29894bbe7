-- (user, text normal form) posted under five or more distinct post ids of that user.
WITH f AS (SELECT "user".id AS user_id, nullif(regexp_replace(regexp_replace(lower(text), '\s+', ' ', 'g'), '^ | $', '', 'g'), '') AS text_norm, id, created_at FROM posts WHERE "user" IS NOT NULL)
SELECT user_id, text_norm, count(DISTINCT id) AS posts, min(created_at) AS first_at, max(created_at) AS last_at
FROM f WHERE text_norm IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, text_norm HAVING count(DISTINCT id) >= 5
