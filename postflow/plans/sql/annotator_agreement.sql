-- Per annotator: posts with a majority and two or more annotators, and votes equal to the majority.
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
  FROM pl GROUP BY post_id)
SELECT v.annotator, count(*) AS posts, count(*) FILTER (WHERE v.label = m.label) AS agreed,
       count(*) FILTER (WHERE v.label = m.label) / count(*) AS rate
FROM v JOIN m USING (post_id) WHERE m.label IS NOT NULL AND m.annotators >= 2 GROUP BY v.annotator
