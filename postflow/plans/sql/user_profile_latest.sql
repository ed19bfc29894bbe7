-- Per account: profile from its newest (created_at, id, received_at) row, distinct posts and span.
SELECT "user".id AS user_id,
       arg_max("user".name, (created_at, id, received_at)) AS name,
       arg_max("user".location, (created_at, id, received_at)) AS location,
       arg_max("user".followers_count, (created_at, id, received_at)) AS followers_count,
       arg_max("user".verified, (created_at, id, received_at)) AS verified,
       arg_max("user".created_at, (created_at, id, received_at)) AS account_created_at,
       arg_max("user".time_zone, (created_at, id, received_at)) AS time_zone,
       count(DISTINCT id) AS posts, min(created_at) AS first_post_at, max(created_at) AS last_post_at
FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL GROUP BY "user".id
