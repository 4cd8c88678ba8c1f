-- uses: stg_tiktok_posts, stg_instagram_posts
-- Post fact: latest version per (platform, post id).
SELECT md5(platform || '-' || coalesce(post_id, '__null__')) AS post_key,
       md5(platform || '-' || coalesce(user_id, '__null__')) AS author_user_key,
       CAST(created_at AS DATE) AS created_date_key,
       post_id AS native_post_id,
       platform, post_url, post_description, cover_image_url, view_count, like_count, comment_count,
       share_count, favorite_count, event_id, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, post_id
                               ORDER BY ingested_at DESC NULLS LAST, like_count DESC NULLS LAST,
                                        event_id ASC NULLS LAST) AS rn
  FROM (
    SELECT event_id, post_id, user_id, platform, post_url, post_description, created_at, like_count,
           comment_count, ingested_at, CAST(NULL AS VARCHAR) AS cover_image_url, view_count, share_count,
           favorite_count
    FROM stg_tiktok_posts
    UNION ALL
    SELECT event_id, post_id, user_id, platform, post_url, post_description, created_at, like_count,
           comment_count, ingested_at, cover_image_url, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
           CAST(NULL AS BIGINT)
    FROM stg_instagram_posts
  )
)
WHERE rn = 1
