-- uses: stg_tiktok_posts, stg_tiktok_comments, stg_instagram_posts, stg_instagram_comments
-- User dimension: the most complete sighting per (platform, native user id).
SELECT md5(platform || '-' || coalesce(native_user_id, '__null__')) AS user_key,
       native_user_id, username, platform,
       followers AS author_followers, total_posts AS author_total_posts, verified AS author_is_verified,
       ingested_at AS last_seen_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, native_user_id
                               ORDER BY (followers IS NOT NULL) DESC, (total_posts IS NOT NULL) DESC,
                                        (verified IS NOT NULL) DESC, ingested_at DESC NULLS LAST,
                                        username ASC NULLS LAST, followers DESC NULLS LAST) AS rn
  FROM (
    SELECT 'tiktok' AS platform, user_id AS native_user_id, username, author_followers AS followers,
           author_total_videos AS total_posts, CAST(NULL AS BOOLEAN) AS verified, ingested_at
    FROM stg_tiktok_posts
    UNION ALL
    SELECT 'tiktok', user_id, author_username, NULL, NULL, NULL, ingested_at FROM stg_tiktok_comments
    UNION ALL
    SELECT 'instagram', user_id, author_username, author_followers, author_total_posts, author_is_verified,
           ingested_at
    FROM stg_instagram_posts
    UNION ALL
    SELECT 'instagram', user_id, author_username, NULL, NULL, author_is_verified, ingested_at
    FROM stg_instagram_comments
  )
)
WHERE rn = 1
