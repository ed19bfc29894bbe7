-- Distinct posts carrying each unordered pair of different lower-cased hashtags.
WITH t AS (SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> '')
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(DISTINCT a.id) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag
