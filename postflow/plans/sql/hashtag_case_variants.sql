-- Spellings of hashtags that occur in two or more case variants, with distinct posts per spelling.
WITH s AS (
  SELECT DISTINCT id, e.text AS spelling FROM posts, unnest(hashtag_entities) AS u(e)
  WHERE e.text IS NOT NULL AND e.text <> ''),
c AS (SELECT lower(spelling) AS hashtag, spelling, count(DISTINCT id) AS posts FROM s GROUP BY spelling)
SELECT hashtag, spelling, posts FROM c
WHERE hashtag IN (SELECT hashtag FROM c GROUP BY hashtag HAVING count(*) >= 2)
