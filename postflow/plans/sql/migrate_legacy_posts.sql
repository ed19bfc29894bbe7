-- The legacy 17-string rows converted to the enriched schema; unconvertible values flag the row.
WITH v AS (
  SELECT *, nullif(createdat, '') AS c_createdat, nullif(id, '') AS c_id, nullif(userid, '') AS c_userid,
         nullif(location, '') AS c_location, nullif(followerscount, '') AS c_followers, nullif(isverified, '') AS c_verified,
         nullif(timezone, '') AS c_timezone, nullif(sentiment, '') AS c_sentiment, nullif(tweethours, '') AS c_hour,
         nullif(tweetminutes, '') AS c_minute, nullif(tweetseconds, '') AS c_second, nullif(usercreatedmonth, '') AS c_month,
         nullif(usercreatedyear, '') AS c_year, nullif(hashtags, '') AS c_tags, nullif(text, '') AS c_text
  FROM legacy_posts
  WHERE coalesce(createdat, '') <> '' OR coalesce(id, '') <> '' OR coalesce(userid, '') <> '' OR coalesce(location, '') <> ''
     OR coalesce(followerscount, '') <> '' OR coalesce(isverified, '') <> '' OR coalesce(usercreatedat, '') <> ''
     OR coalesce(timezone, '') <> '' OR coalesce(sentiment, '') <> '' OR coalesce(tweethours, '') <> ''
     OR coalesce(tweetminutes, '') <> '' OR coalesce(tweetseconds, '') <> '' OR coalesce(usercreatedmonth, '') <> ''
     OR coalesce(usercreatedyear, '') <> '' OR coalesce(hashtags, '') <> '' OR coalesce(username, '') <> ''
     OR coalesce(text, '') <> ''),
t AS (
  SELECT *,
    try_strptime(substr(c_createdat, 4), '%b%d%H:%M:%SUTC%Y') AT TIME ZONE 'UTC' AS created_at,
    CASE WHEN regexp_matches(c_id, '^[+-]?[0-9]+$') THEN TRY_CAST(c_id AS BIGINT) END AS post_id,
    CASE WHEN regexp_matches(c_userid, '^[+-]?[0-9]+$') THEN TRY_CAST(c_userid AS BIGINT) END AS user_id,
    CASE WHEN regexp_matches(c_followers, '^[+-]?[0-9]+$') THEN TRY_CAST(c_followers AS INTEGER) END AS followers_count,
    CASE c_verified WHEN 'true' THEN true WHEN 'false' THEN false END AS is_verified,
    CASE WHEN regexp_matches(c_hour, '^[+-]?[0-9]+$') THEN TRY_CAST(c_hour AS INTEGER) END AS post_hour,
    CASE WHEN regexp_matches(c_minute, '^[+-]?[0-9]+$') THEN TRY_CAST(c_minute AS INTEGER) END AS post_minute,
    CASE WHEN regexp_matches(c_second, '^[+-]?[0-9]+$') THEN TRY_CAST(c_second AS INTEGER) END AS post_second,
    CASE WHEN regexp_matches(c_month, '^[+-]?[0-9]+$') THEN TRY_CAST(c_month AS INTEGER) + 1 END AS user_created_month,
    CASE WHEN regexp_matches(c_year, '^[+-]?[0-9]+$') THEN TRY_CAST(c_year AS INTEGER) + 1900 END AS user_created_year
  FROM v)
SELECT created_at, post_id, user_id,
       CASE WHEN c_location <> 'null' THEN c_location END AS location,
       followers_count, is_verified, CAST(NULL AS TIMESTAMPTZ) AS user_created_at,
       CASE WHEN c_timezone <> 'null' THEN c_timezone END AS time_zone,
       CASE c_sentiment WHEN 'Verynegative' THEN 'Very negative' WHEN 'Verypositive' THEN 'Very positive' ELSE c_sentiment END AS sentiment,
       post_hour, post_minute, post_second, user_created_month, user_created_year,
       coalesce(list_filter(string_split(c_tags, '|'), lambda x: x <> ''), []) AS hashtags,
       c_text AS user_name, CAST(NULL AS INTEGER) AS retweet_count, CAST(NULL AS VARCHAR) AS text,
       CASE WHEN (c_createdat IS NOT NULL AND created_at IS NULL) OR (c_id IS NOT NULL AND post_id IS NULL)
              OR (c_userid IS NOT NULL AND user_id IS NULL) OR (c_followers IS NOT NULL AND followers_count IS NULL)
              OR (c_verified IS NOT NULL AND is_verified IS NULL) OR (c_hour IS NOT NULL AND post_hour IS NULL)
              OR (c_minute IS NOT NULL AND post_minute IS NULL) OR (c_second IS NOT NULL AND post_second IS NULL)
              OR (c_month IS NOT NULL AND user_created_month IS NULL) OR (c_year IS NOT NULL AND user_created_year IS NULL)
            THEN concat_ws(',', coalesce(createdat, ''), coalesce(id, ''), coalesce(userid, ''), coalesce(location, ''),
                           coalesce(followerscount, ''), coalesce(isverified, ''), coalesce(usercreatedat, ''),
                           coalesce(timezone, ''), coalesce(sentiment, ''), coalesce(tweethours, ''),
                           coalesce(tweetminutes, ''), coalesce(tweetseconds, ''), coalesce(usercreatedmonth, ''),
                           coalesce(usercreatedyear, ''), coalesce(hashtags, ''), coalesce(username, ''), coalesce(text, ''))
       END AS _corrupt_record
FROM t
