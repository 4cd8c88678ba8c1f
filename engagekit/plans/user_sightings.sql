-- uses: stg_tiktok_posts, stg_tiktok_comments, stg_instagram_posts, stg_instagram_comments
-- Every appearance of a user as post author or commenter.
SELECT 'tiktok' AS platform, user_id AS native_user_id, username, ingested_at FROM stg_tiktok_posts
UNION ALL SELECT 'tiktok', user_id, author_username, ingested_at FROM stg_tiktok_comments
UNION ALL SELECT 'instagram', user_id, author_username, ingested_at FROM stg_instagram_posts
UNION ALL SELECT 'instagram', user_id, author_username, ingested_at FROM stg_instagram_comments
