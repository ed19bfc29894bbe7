-- (post_hour, hashtag) for every entity tag on posts whose text matches a tracked phrase
-- (whole lower-cased word tokens; every word of a phrase, any order).
WITH p AS (
  SELECT created_at, hashtag_entities,
         regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks
  FROM posts
  WHERE text IS NOT NULL
), kept AS (
  SELECT * FROM p
  WHERE list_contains(toks, 'ai') OR list_contains(toks, 'crypto') OR list_contains(toks, 'ml')
     OR (list_contains(toks, 'machine') AND list_contains(toks, 'learning'))
     OR (list_contains(toks, 'artificial') AND list_contains(toks, 'intelligence'))
)
SELECT CAST(extract(hour FROM created_at AT TIME ZONE 'UTC') AS INTEGER) AS post_hour,
       e.text AS hashtag
FROM kept, unnest(hashtag_entities) AS u(e)
WHERE e.text IS NOT NULL AND e.text <> ''
