-- uses: fct_social_comments, fct_social_posts, dim_users
-- Per posting account, its five most active commenters.
SELECT c.author_user_key, CAST(c.rank AS INTEGER) AS rank, c.commenter_user_key, u.username AS commenter_username,
       c.comments
FROM (
  SELECT author_user_key, commenter_user_key, comments,
         row_number() OVER (PARTITION BY author_user_key ORDER BY comments DESC, commenter_user_key) AS rank
  FROM (SELECT p.author_user_key, c.commenter_user_key, CAST(count(*) AS BIGINT) AS comments
        FROM fct_social_comments c JOIN fct_social_posts p USING (post_key)
        WHERE c.commenter_id IS NOT NULL AND c.commenter_user_key <> p.author_user_key
        GROUP BY ALL)
) c LEFT JOIN dim_users u ON u.user_key = c.commenter_user_key
WHERE c.rank <= 5
