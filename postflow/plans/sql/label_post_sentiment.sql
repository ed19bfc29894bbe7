-- One label per posts row: the class of its last sentence, '' without text.
WITH s AS (SELECT id, coalesce(list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS parts FROM posts)
SELECT id AS post_id, CASE WHEN len(parts) = 0 THEN '' ELSE ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(parts[-1]), '[\p{L}\p{N}_]+')) AS t(tok) JOIN lexicon l ON l.word = t.tok), 0), 2), -2) + 3] END AS sentiment FROM s
