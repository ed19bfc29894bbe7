-- Tag occurrences per (UTC hour, lower-cased tag) over every posts row, repeats included.
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, lower(e.text) AS hashtag, count(*) AS occurrences
FROM posts, unnest(hashtag_entities) AS u(e) WHERE e.text IS NOT NULL AND e.text <> '' GROUP BY ALL
