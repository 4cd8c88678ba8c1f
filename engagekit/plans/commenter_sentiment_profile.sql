-- uses: fct_social_comments, fct_social_posts, dim_users
-- Per commenter: comments, scored comments, positive and negative shares of the scored ones, and
-- the account commented on most (ties to the smallest account key; NULL accounts last).
WITH c AS (
  SELECT c.platform, c.commenter_user_key, p.author_user_key, c.sentiment_label
  FROM fct_social_comments c LEFT JOIN fct_social_posts p USING (post_key)
  WHERE c.commenter_id IS NOT NULL),
per_account AS (
  SELECT platform, commenter_user_key, author_user_key, count(*) AS n FROM c GROUP BY ALL),
top AS (
  SELECT platform, commenter_user_key, author_user_key AS top_account_key FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, commenter_user_key
                                 ORDER BY (author_user_key IS NULL), n DESC, author_user_key) AS rn
    FROM per_account)
  WHERE rn = 1),
totals AS (
  SELECT platform, commenter_user_key, CAST(count(*) AS BIGINT) AS comments,
         CAST(count(sentiment_label) AS BIGINT) AS scored_comments,
         count(*) FILTER (WHERE sentiment_label = 'positive') AS pos,
         count(*) FILTER (WHERE sentiment_label = 'negative') AS neg
  FROM c GROUP BY ALL)
SELECT t.platform, t.commenter_user_key, u.username AS commenter_username, t.comments, t.scored_comments,
       CASE WHEN t.scored_comments > 0 THEN t.pos / CAST(t.scored_comments AS DOUBLE) END AS positive_share,
       CASE WHEN t.scored_comments > 0 THEN t.neg / CAST(t.scored_comments AS DOUBLE) END AS negative_share,
       top.top_account_key
FROM totals t JOIN top USING (platform, commenter_user_key)
LEFT JOIN dim_users u ON u.user_key = t.commenter_user_key
