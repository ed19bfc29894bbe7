-- First appearance of each lower-cased hashtag: earliest post time, smallest id at that time, distinct posts.
WITH tags AS (
  SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> ''),
pp AS (SELECT hashtag, id, min(created_at) AS c FROM tags JOIN posts USING (id) GROUP BY hashtag, id)
SELECT hashtag, min(c) AS first_seen, first(id ORDER BY c, id) AS first_post_id, count(*) AS posts
FROM pp GROUP BY hashtag
