-- uses: post_feed
-- Daily likes per platform with post count and the day's top caption.
SELECT date_day, platform,
       CAST(coalesce(sum(like_count), 0) AS DOUBLE) AS metric_value,
       CAST(count(*) AS BIGINT) AS post_count,
       CASE WHEN max(like_count) IS NULL THEN '—'
            ELSE coalesce(substr(arg_min({'d': post_description}, (like_count IS NULL, -like_count, post_key)).d, 1, 60) || '…', '—')
       END AS top_post
FROM post_feed
GROUP BY date_day, platform
