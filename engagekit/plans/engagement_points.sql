-- uses: post_feed, post_engagement_rates
-- Scatter points of likes against engagement rate.
SELECT f.post_key, f.like_count, r.engagement_rate, f.platform, f.username,
       CASE WHEN f.post_description IS NULL THEN '—'
            WHEN length(f.post_description) > 72 THEN substr(f.post_description, 1, 72) || '…'
            ELSE f.post_description END AS preview,
       CAST(CASE WHEN f.comment_count > 0 THEN f.comment_count ELSE 1 END AS BIGINT) AS bubble_size
FROM post_feed f JOIN post_engagement_rates r USING (post_key)
