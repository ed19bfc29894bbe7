-- Runs of equal (name, location, verified, time zone) per account, in (created_at, id, received_at) order.
WITH r AS (
  SELECT "user".id AS user_id, created_at, id, received_at,
         "user".name AS name, "user".location AS location, "user".verified AS verified, "user".time_zone AS time_zone
  FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(struct_pack(name, location, verified, time_zone)) OVER w IS NOT DISTINCT FROM
                      struct_pack(name, location, verified, time_zone) THEN 0 ELSE 1 END AS new
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, received_at)),
v AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY created_at, id, received_at ROWS UNBOUNDED PRECEDING) AS version
  FROM f)
SELECT user_id, CAST(version AS INTEGER) AS version, name, location, verified, time_zone, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY user_id ORDER BY version) AS valid_to
FROM v WHERE new = 1
