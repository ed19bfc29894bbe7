-- Per account-creation (UTC year, month): distinct accounts and distinct posts.
SELECT CAST(year("user".created_at AT TIME ZONE 'UTC') AS INTEGER) AS cohort_year,
       CAST(month("user".created_at AT TIME ZONE 'UTC') AS INTEGER) AS cohort_month,
       count(DISTINCT "user".id) AS users, count(DISTINCT id) AS posts
FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL AND "user".created_at IS NOT NULL
GROUP BY ALL
