-- Distinct posts per (UTC day, topic, sentiment of the latest snapshot) for posts matching an active phrase.
WITH p AS (
  SELECT phrase_id, topic, list_distinct(regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+')) AS terms
  FROM track_phrases WHERE active),
t AS (SELECT DISTINCT id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks FROM posts WHERE text IS NOT NULL),
mt AS (SELECT DISTINCT t.id, p.topic FROM t JOIN p ON len(p.terms) > 0 AND list_has_all(t.toks, p.terms)),
lat AS (SELECT id, arg_max(text, (received_at, retweet_count)) AS text, arg_max(created_at, (received_at, retweet_count)) AS created_at FROM posts GROUP BY id),
s AS (SELECT id, created_at, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM lat),
l AS (SELECT id, created_at, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment FROM s)
SELECT CAST(l.created_at AT TIME ZONE 'UTC' AS DATE) AS day, mt.topic, l.sentiment, count(*) AS posts
FROM mt JOIN l USING (id) GROUP BY ALL
