-- uses: stg_tiktok_posts, stg_instagram_posts
-- Per posting account and load day: last sighting's followers and post total, and the change
-- since the account's previous day.
WITH s AS (
  SELECT 'tiktok' AS platform, user_id AS native_user_id, username, author_followers AS followers,
         author_total_videos AS total_posts, ingested_at FROM stg_tiktok_posts
  UNION ALL
  SELECT 'instagram', user_id, author_username, author_followers, author_total_posts, ingested_at
  FROM stg_instagram_posts),
d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT platform, native_user_id, CAST(ingested_at AS DATE) AS day, username, followers, total_posts,
           row_number() OVER (PARTITION BY platform, native_user_id, CAST(ingested_at AS DATE)
                              ORDER BY ingested_at DESC, (followers IS NOT NULL) DESC, followers DESC NULLS LAST,
                                       total_posts DESC NULLS LAST, username DESC NULLS LAST) AS rn
    FROM s WHERE native_user_id IS NOT NULL)
  WHERE rn = 1)
SELECT platform, native_user_id, username, day, followers, total_posts,
       followers - lag(followers) OVER (PARTITION BY platform, native_user_id ORDER BY day) AS follower_change,
       total_posts - lag(total_posts) OVER (PARTITION BY platform, native_user_id ORDER BY day) AS total_posts_change
FROM d
