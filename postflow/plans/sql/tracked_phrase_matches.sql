-- (post id, active phrase) pairs where one of the post's texts holds every word of the phrase.
WITH p AS (
  SELECT phrase_id, topic, list_distinct(regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+')) AS terms
  FROM track_phrases WHERE active),
t AS (SELECT DISTINCT id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks FROM posts WHERE text IS NOT NULL)
SELECT DISTINCT t.id AS post_id, p.phrase_id, p.topic
FROM t JOIN p ON len(p.terms) > 0 AND list_has_all(t.toks, p.terms)
