-- uses: fct_social_posts, fct_social_comments
-- Posts published, comments written and distinct commenters per platform and day.
WITH p AS (
  SELECT platform, created_date_key AS day, count(*) AS posts FROM fct_social_posts
  WHERE created_date_key IS NOT NULL GROUP BY ALL),
c AS (
  SELECT platform, CAST(created_at AS DATE) AS day, count(*) AS comments, count(DISTINCT commenter_id) AS distinct_commenters
  FROM fct_social_comments WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.platform, c.platform) AS platform, coalesce(p.day, c.day) AS day,
       CAST(coalesce(p.posts, 0) AS BIGINT) AS posts, CAST(coalesce(c.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(c.distinct_commenters, 0) AS BIGINT) AS distinct_commenters
FROM p FULL OUTER JOIN c ON p.platform = c.platform AND p.day = c.day
