-- uses: fct_social_comments
-- Comment facts that carry a sentiment label.
SELECT comment_key, post_key, platform, comment_text, created_at, like_count AS comment_like_count,
       commenter_username, sentiment_score, sentiment_label, sentiment_strength
FROM fct_social_comments
WHERE sentiment_label IS NOT NULL
