-- Posts rows with user.location set to NULL where a scrub notice for the author covers the post id.
SELECT id, created_at, text, retweet_count, hashtag_entities,
       CASE WHEN "user" IS NOT NULL AND EXISTS (
              SELECT 1 FROM feed_notices n WHERE n.notice_type = 'scrub_geo' AND n.user_id = posts."user".id
                AND n.up_to_status_id >= posts.id)
            THEN struct_pack(id := "user".id, name := "user".name, location := NULL::VARCHAR,
                             followers_count := "user".followers_count, verified := "user".verified,
                             created_at := "user".created_at, time_zone := "user".time_zone)
            ELSE "user" END AS "user",
       received_at
FROM posts
