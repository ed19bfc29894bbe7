-- One row per packed tag of the old posts table, hour as a whole number or NULL.
SELECT CASE WHEN regexp_matches(trim(tweethours), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(tweethours) AS INTEGER) END AS post_hour,
       tag AS hashtag
FROM legacy_posts, unnest(string_split(hashtags, '|')) AS u(tag)
WHERE hashtags IS NOT NULL AND hashtags <> '' AND tag <> ''
