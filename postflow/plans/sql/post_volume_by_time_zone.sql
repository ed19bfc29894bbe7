-- Distinct posts per (author time zone, UTC hour of day) from each post's latest snapshot.
WITH l AS (SELECT id, arg_max(created_at, (received_at, retweet_count)) AS created_at,
                  arg_max("user".time_zone, (received_at, retweet_count)) AS time_zone
           FROM posts GROUP BY id)
SELECT time_zone, CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour, count(*) AS posts
FROM l GROUP BY ALL
