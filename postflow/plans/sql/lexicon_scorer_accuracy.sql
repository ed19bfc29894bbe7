-- Confusion counts: human majority label against the lexicon label of the post's latest snapshot.
WITH c AS (
  SELECT post_id, annotator, labeled_at,
         CASE lower(regexp_replace(regexp_replace(label, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
           WHEN 'very negative' THEN 'Very negative' WHEN 'negative' THEN 'Negative' WHEN 'neutral' THEN 'Neutral'
           WHEN 'positive' THEN 'Positive' WHEN 'very positive' THEN 'Very positive' END AS label
  FROM post_labels),
v AS (SELECT post_id, annotator, arg_max(label, labeled_at) AS label FROM c WHERE label IS NOT NULL GROUP BY ALL),
pl AS (SELECT post_id, label, count(*) AS n FROM v GROUP BY ALL),
m AS (
  SELECT post_id, max(n) AS votes, sum(n) AS annotators,
         CASE WHEN count(*) FILTER (WHERE n = (SELECT max(n) FROM pl p2 WHERE p2.post_id = pl.post_id)) = 1
              THEN arg_max(label, n) END AS label
  FROM pl GROUP BY post_id),
lat AS (SELECT id, arg_max(text, (received_at, retweet_count)) AS text FROM posts GROUP BY id),
s AS (SELECT id, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM lat),
pred AS (SELECT id, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS predicted FROM s)
SELECT m.label AS true_label, pred.predicted, count(*) AS posts
FROM m JOIN pred ON pred.id = m.post_id WHERE m.label IS NOT NULL GROUP BY ALL
