-- Dense keys '0', '1', ... for distinct post ids in id order.
SELECT id AS post_id, CAST(dense_rank() OVER (ORDER BY id) - 1 AS VARCHAR) AS key FROM (SELECT DISTINCT id FROM posts)
