-- uses: fct_social_posts, fct_social_comments, comment_sentiment_summary, dim_users, dim_date
-- Data tests over the five gold tables.
WITH checks AS (
  SELECT 'fct_social_posts' AS table_name, 'key_unique' AS check_name,
         (SELECT count(*) FROM (SELECT post_key FROM fct_social_posts GROUP BY ALL HAVING count(*) > 1)) AS failing
  UNION ALL SELECT 'fct_social_comments', 'key_unique',
         (SELECT count(*) FROM (SELECT comment_key FROM fct_social_comments GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'comment_sentiment_summary', 'key_unique',
         (SELECT count(*) FROM (SELECT post_key, platform, comment_date FROM comment_sentiment_summary GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_users', 'key_unique',
         (SELECT count(*) FROM (SELECT user_key FROM dim_users GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'key_unique',
         (SELECT count(*) FROM (SELECT date_day FROM dim_date GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'fct_social_posts', 'date_known',
         (SELECT count(*) FROM fct_social_posts p ANTI JOIN dim_date d ON d.date_day = p.created_date_key)
  UNION ALL SELECT 'fct_social_posts', 'author_known',
         (SELECT count(*) FROM fct_social_posts p ANTI JOIN dim_users u ON u.user_key = p.author_user_key)
  UNION ALL SELECT 'fct_social_comments', 'post_known',
         (SELECT count(*) FROM fct_social_comments c ANTI JOIN fct_social_posts p ON p.post_key = c.post_key)
  UNION ALL SELECT 'fct_social_comments', 'commenter_known',
         (SELECT count(*) FROM fct_social_comments c ANTI JOIN dim_users u ON u.user_key = c.commenter_user_key)
  UNION ALL SELECT 'fct_social_comments', 'label_fits_score',
         (SELECT count(*) FROM fct_social_comments WHERE sentiment_score IS NOT NULL AND (
            sentiment_label IS DISTINCT FROM CASE WHEN sentiment_score > 0.2 THEN 'positive' WHEN sentiment_score < -0.2 THEN 'negative' ELSE 'neutral' END
            OR sentiment_strength IS DISTINCT FROM CASE WHEN abs(sentiment_score) >= 0.6 THEN 'strong' WHEN abs(sentiment_score) >= 0.2 THEN 'moderate' ELSE 'weak' END))
  UNION ALL SELECT 'comment_sentiment_summary', 'totals_agree',
         (SELECT count(*) FROM (SELECT post_key, sum(total_comments) AS total FROM comment_sentiment_summary GROUP BY ALL) s
          FULL JOIN (SELECT post_key, count(*) AS n FROM fct_social_comments GROUP BY ALL) c USING (post_key)
          WHERE total IS DISTINCT FROM n))
SELECT *, failing = 0 AS passed FROM checks
