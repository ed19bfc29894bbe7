-- Distinct authors and posts per location form (before the first comma, trimmed, lower case; NULL when blank).
WITH f AS (
  SELECT nullif(lower(regexp_replace(split_part("user".location, ',', 1), '^\s+|\s+$', '', 'g')), '') AS location,
         "user".id AS uid, id
  FROM posts)
SELECT location, count(DISTINCT uid) AS users, count(DISTINCT id) AS posts FROM f GROUP BY location
