-- uses: stg_tiktok_comments, stg_instagram_comments
-- Latest version of each comment of both platforms.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_key
                               ORDER BY ingested_at DESC NULLS LAST, comment_like_count DESC NULLS LAST,
                                        comment_text ASC NULLS LAST) AS rn
  FROM (
    SELECT md5('tiktok-' || coalesce(comment_id, '__null__')) AS comment_key, 'tiktok' AS platform,
           comment_id, post_id, user_id, author_username, comment_text, created_at, comment_like_count,
           reply_count, CAST(NULL AS VARCHAR) AS parent_comment_id, CAST(NULL AS BOOLEAN) AS is_pinned,
           CAST(NULL AS BOOLEAN) AS is_liked_by_post_owner, language, ingested_at
    FROM stg_tiktok_comments
    UNION ALL
    SELECT md5('instagram-' || coalesce(comment_id, '__null__')), 'instagram', comment_id, post_id, user_id,
           author_username, comment_text, created_at, comment_like_count, reply_count, parent_comment_id,
           is_pinned, is_liked_by_post_owner, CAST(NULL AS VARCHAR), ingested_at
    FROM stg_instagram_comments
  )
)
WHERE rn = 1
