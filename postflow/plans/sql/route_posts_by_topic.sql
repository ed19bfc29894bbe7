-- Every posts row once for each topic of which its text has all tokens of an active phrase.
WITH ph AS (
  SELECT topic, phrase_id, list_distinct(regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+')) AS terms FROM track_phrases WHERE active),
t AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM posts WHERE text IS NOT NULL),
m AS (SELECT topic, t.* FROM t JOIN (SELECT topic, list(terms) AS phrases FROM ph WHERE len(terms) > 0 GROUP BY topic) p
      ON len(list_filter(p.phrases, lambda x: list_has_all(t.words, x))) > 0)
SELECT topic, id, created_at, text, retweet_count, hashtag_entities, "user", received_at FROM m
