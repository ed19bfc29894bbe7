-- Posts that have a majority label, a text and no deletion notice; equal texts share a split.
WITH c AS (
  SELECT post_id, annotator, labeled_at,
         CASE lower(regexp_replace(regexp_replace(label, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
           WHEN 'very negative' THEN 'Very negative' WHEN 'negative' THEN 'Negative' WHEN 'neutral' THEN 'Neutral'
           WHEN 'positive' THEN 'Positive' WHEN 'very positive' THEN 'Very positive' END AS label
  FROM post_labels),
v AS (SELECT post_id, annotator, arg_max(label, labeled_at) AS label FROM c WHERE label IS NOT NULL GROUP BY ALL),
n AS (SELECT post_id, label, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY n DESC) AS place, sum(n) OVER (PARTITION BY post_id) AS annotators FROM n),
m AS (SELECT post_id, min(label) AS label, min(annotators) AS annotators FROM r WHERE place = 1 GROUP BY post_id HAVING count(*) = 1),
l AS (
  SELECT id, text, nullif(regexp_replace(regexp_replace(lower(text), '\s+', ' ', 'g'), '^ | $', '', 'g'), '') AS form
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, retweet_count DESC) AS rn FROM posts)
  WHERE rn = 1 AND id NOT IN (SELECT status_id FROM feed_notices WHERE notice_type = 'deletion' AND status_id IS NOT NULL))
SELECT post_id, text, label, CAST(annotators AS INTEGER) AS annotators,
       CASE WHEN min(post_id) OVER (PARTITION BY form) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM m JOIN l ON l.id = m.post_id WHERE form IS NOT NULL
