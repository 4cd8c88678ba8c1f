-- uses: post_feed
-- Headline totals and the blended engagement rate.
SELECT total_views, total_likes, total_comments, post_count,
       CASE WHEN tt IS NULL AND ig IS NULL THEN 0.0
            ELSE (coalesce(tt, 0.0) + coalesce(ig, 0.0)) / ((tt IS NOT NULL)::INT + (ig IS NOT NULL)::INT) END
         AS blended_engagement_rate
FROM (
  SELECT CAST(coalesce(sum(coalesce(view_count, 0)), 0) AS BIGINT) AS total_views,
         CAST(coalesce(sum(coalesce(like_count, 0)), 0) AS BIGINT) AS total_likes,
         CAST(coalesce(sum(coalesce(comment_count, 0)), 0) AS BIGINT) AS total_comments,
         CAST(count(*) AS BIGINT) AS post_count,
         CASE WHEN sum(coalesce(view_count, 0)) FILTER (WHERE platform = 'tiktok') > 0 THEN
           sum(coalesce(like_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0)) FILTER (WHERE platform = 'tiktok')
           / CAST(sum(coalesce(view_count, 0)) FILTER (WHERE platform = 'tiktok') AS DOUBLE) * 100.0 END AS tt,
         CASE WHEN sum(coalesce(author_followers, 0)) FILTER (WHERE platform = 'instagram') > 0 THEN
           sum(coalesce(like_count, 0) + coalesce(comment_count, 0)) FILTER (WHERE platform = 'instagram')
           / CAST(sum(coalesce(author_followers, 0)) FILTER (WHERE platform = 'instagram') AS DOUBLE) * 100.0 END AS ig
  FROM post_feed
)
