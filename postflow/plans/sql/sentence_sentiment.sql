-- Every sentence with its clamped lexicon score and class.
WITH s AS (SELECT id, list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS parts FROM posts WHERE text IS NOT NULL),
x AS (SELECT id AS post_id, generate_subscripts(parts, 1) AS sentence_no, unnest(parts) AS sentence FROM s),
sc AS (
  SELECT post_id, sentence_no, sentence,
         greatest(least(coalesce((SELECT CAST(sum(l.weight) AS INTEGER) FROM unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]+')) AS t(tok)
                                  JOIN lexicon l ON l.word = t.tok), 0), 2), -2) AS score
  FROM x)
SELECT post_id, CAST(sentence_no AS INTEGER) AS sentence_no, sentence, CAST(score AS INTEGER) AS score,
       ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][score + 3] AS label
FROM sc
