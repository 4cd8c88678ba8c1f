-- uses: post_engagement_rates, stg_tiktok_posts, stg_instagram_posts
-- Feed posts and mean engagement rate per platform and UTC hour of posting.
WITH posts AS (
  SELECT md5(platform || '-' || coalesce(post_id, '__null__')) AS post_key, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, post_id
                                 ORDER BY ingested_at DESC NULLS LAST, like_count DESC NULLS LAST,
                                          event_id ASC NULLS LAST) AS rn
    FROM (SELECT event_id, post_id, platform, created_at, like_count, ingested_at FROM stg_tiktok_posts
          UNION ALL
          SELECT event_id, post_id, platform, created_at, like_count, ingested_at FROM stg_instagram_posts))
  WHERE rn = 1)
SELECT r.platform, CAST(hour(p.created_at) AS INTEGER) AS posting_hour, CAST(count(*) AS BIGINT) AS posts,
       avg(r.engagement_rate) AS mean_engagement_rate
FROM post_engagement_rates r JOIN posts p USING (post_key)
WHERE p.created_at IS NOT NULL
GROUP BY ALL
