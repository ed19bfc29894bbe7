-- Distinct posts per (author verified flag, sentiment of the latest snapshot), with shares per flag.
WITH lat AS (SELECT id, arg_max(text, (received_at, retweet_count)) AS text, arg_max("user".verified, (received_at, retweet_count)) AS verified FROM posts GROUP BY id),
s AS (SELECT id, verified, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM lat),
l AS (SELECT id, verified, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment FROM s),
c AS (SELECT verified, sentiment, count(*) AS posts FROM l GROUP BY ALL)
SELECT verified, sentiment, posts, posts / sum(posts) OVER (PARTITION BY verified) AS share FROM c
