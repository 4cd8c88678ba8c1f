-- uses: fct_social_comments, filter_posts_last_30_days
-- Comments of the posts kept by the 'Last 30 Days' filter.
SELECT comment_key, post_key, created_at, sentiment_label
FROM fct_social_comments
WHERE post_key IN (SELECT post_key FROM filter_posts_last_30_days)
