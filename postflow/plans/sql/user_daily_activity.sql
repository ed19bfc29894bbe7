-- Per (account, UTC day): distinct posts, each post's largest retweet count on any of its rows, distinct lower-cased hashtags.
WITH r AS (SELECT "user".id AS user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, id, retweet_count, hashtag_entities
           FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL),
m AS (SELECT id, max(retweet_count) AS rt FROM r GROUP BY id),
d AS (SELECT DISTINCT user_id, day, id FROM r),
c AS (SELECT user_id, day, count(*) AS posts, CAST(sum(rt) AS BIGINT) AS retweets FROM d JOIN m USING (id) GROUP BY ALL),
e AS (SELECT DISTINCT id, lower(x.text) AS tag FROM r, unnest(hashtag_entities) AS u(x) WHERE x.text IS NOT NULL AND x.text <> ''),
t AS (SELECT user_id, day, count(DISTINCT tag) AS hashtags FROM d JOIN e USING (id) GROUP BY ALL)
SELECT c.user_id, c.day, c.posts, c.retweets, coalesce(t.hashtags, 0) AS hashtags
FROM c LEFT JOIN t USING (user_id, day)
