-- Normal forms of text (lower case, white space collapsed, trimmed) shared by two or more post ids.
WITH f AS (SELECT nullif(regexp_replace(regexp_replace(lower(text), '\s+', ' ', 'g'), '^ | $', '', 'g'), '') AS text_norm, id, "user".id AS uid FROM posts)
SELECT text_norm, count(DISTINCT id) AS posts, count(DISTINCT uid) AS users, min(id) AS first_post_id
FROM f WHERE text_norm IS NOT NULL GROUP BY text_norm HAVING count(DISTINCT id) >= 2
