-- Lower-cased word tokens (runs of letters, digits and underscore) of every posts row.
SELECT id AS post_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens FROM posts
