-- Sentences: cut at white space after '.', '!' or '?', trimmed, empty pieces dropped, numbered from 1.
WITH s AS (SELECT id, list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(31), 'g'), chr(31)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS parts FROM posts WHERE text IS NOT NULL)
SELECT id AS post_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS sentence_no, unnest(parts) AS sentence FROM s
