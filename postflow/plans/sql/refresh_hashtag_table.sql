-- Every tag occurrence with its date and the later of two runs, split at 2026-03-08 by receipt, that took posts of that date.
WITH p AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS post_date FROM posts),
d AS (SELECT post_date, CASE WHEN max(received_at) >= TIMESTAMPTZ '2026-03-08 00:00:00+00' THEN 2 ELSE 1 END AS last_run FROM p GROUP BY post_date)
SELECT post_date, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour, e.text AS hashtag, CAST(last_run AS INTEGER) AS last_run
FROM p JOIN d USING (post_date), unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> ''
