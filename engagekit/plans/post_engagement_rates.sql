-- uses: post_feed
-- Engagement rate of every feed post.
SELECT post_key, platform,
       CASE WHEN platform = 'tiktok' THEN
              CASE WHEN coalesce(view_count, 0) > 0
                   THEN (coalesce(like_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0)) / view_count * 100.0
                   ELSE 0.0 END
            ELSE CASE WHEN coalesce(author_followers, 0) > 0
                   THEN (coalesce(like_count, 0) + coalesce(comment_count, 0)) / author_followers * 100.0
                   ELSE 0.0 END
       END AS engagement_rate
FROM post_feed
