-- Distinct posts per (UTC hour, label of the latest snapshot's last sentence).
WITH lat AS (SELECT id, arg_max(text, (received_at, retweet_count)) AS text, arg_max(created_at, (received_at, retweet_count)) AS created_at FROM posts GROUP BY id),
s AS (SELECT id, created_at, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM lat),
l AS (SELECT id, created_at, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment FROM s)
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, sentiment, count(*) AS posts FROM l GROUP BY ALL
