-- uses: latest_comments
-- Comment fact with its cached sentiment; unscored comments kept.
SELECT c.comment_key,
       md5(c.platform || '-' || coalesce(c.post_id, '__null__')) AS post_key,
       md5(c.platform || '-' || coalesce(c.user_id, '__null__')) AS commenter_user_key,
       c.platform,
       c.comment_id AS native_comment_id,
       c.post_id AS native_post_id,
       c.user_id AS commenter_id,
       c.author_username AS commenter_username,
       c.comment_text, c.created_at,
       c.comment_like_count AS like_count,
       c.reply_count, c.parent_comment_id, c.is_pinned, c.is_liked_by_post_owner,
       s.sentiment_score, s.sentiment_label, s.sentiment_strength, s.scored_at AS sentiment_scored_at,
       c.ingested_at
FROM latest_comments c
LEFT JOIN score_cache s ON s.comment_key = c.comment_key
