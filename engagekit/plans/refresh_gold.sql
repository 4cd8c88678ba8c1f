-- uses: fct_social_posts, fct_social_comments, comment_sentiment_summary, dim_users, dim_date
-- Row count of every gold table.
SELECT 'fct_social_posts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fct_social_posts
UNION ALL SELECT 'fct_social_comments', CAST(count(*) AS BIGINT) FROM fct_social_comments
UNION ALL SELECT 'comment_sentiment_summary', CAST(count(*) AS BIGINT) FROM comment_sentiment_summary
UNION ALL SELECT 'dim_users', CAST(count(*) AS BIGINT) FROM dim_users
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
