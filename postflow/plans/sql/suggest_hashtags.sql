-- Per account the 5 unused hashtags with the greatest share of accounts among those of a hashtag that it uses.
WITH t AS (
  SELECT DISTINCT uid AS user_id, lower(e.text) AS tag
  FROM (SELECT "user".id AS uid, unnest(hashtag_entities) AS e FROM posts) WHERE uid IS NOT NULL AND e.text <> ''),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (
  SELECT x.tag AS a, y.tag AS b, count(*) AS both_use FROM t x JOIN t y ON x.user_id = y.user_id AND x.tag <> y.tag
  GROUP BY ALL HAVING count(*) >= 3),
s AS (
  SELECT t.user_id, p.b AS hashtag, max(p.both_use / n.n) AS score FROM t JOIN p ON p.a = t.tag JOIN n ON n.tag = p.a
  WHERE (t.user_id, p.b) NOT IN (SELECT (user_id, tag) FROM t) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, hashtag) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, hashtag, score FROM r WHERE rank <= 5
