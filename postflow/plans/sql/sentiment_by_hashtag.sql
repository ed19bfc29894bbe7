-- Distinct posts per (lower-cased hashtag, label of the post's latest snapshot).
WITH lat AS (SELECT id, arg_max(text, (received_at, retweet_count)) AS text FROM posts GROUP BY id),
s AS (SELECT id, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM lat),
l AS (SELECT id, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment FROM s),
t AS (SELECT DISTINCT id, lower(e.text) AS hashtag FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> '')
SELECT t.hashtag, l.sentiment, count(*) AS posts FROM t JOIN l USING (id) GROUP BY ALL
