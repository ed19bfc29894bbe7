-- Per lexicon word: weight and distinct posts whose text holds it as a whole token.
WITH o AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS token FROM posts)
SELECT l.word, l.weight, count(DISTINCT o.id) AS posts FROM lexicon l LEFT JOIN o ON o.token = l.word GROUP BY l.word, l.weight
