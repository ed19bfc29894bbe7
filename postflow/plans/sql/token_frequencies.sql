-- Per token: distinct posts using it, and occurrences over distinct (post id, text) pairs.
WITH d AS (SELECT DISTINCT id, text FROM posts WHERE text IS NOT NULL),
o AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS token FROM d)
SELECT token, count(DISTINCT id) AS posts, count(*) AS occurrences FROM o GROUP BY token
