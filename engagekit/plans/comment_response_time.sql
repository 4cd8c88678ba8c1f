-- uses: fct_social_comments, stg_tiktok_posts, stg_instagram_posts
-- Per post: hours from posting to its first, median (ceil(n/2)-th smallest) and last comment.
WITH posts AS (
  SELECT md5(platform || '-' || coalesce(post_id, '__null__')) AS post_key, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, post_id
                                 ORDER BY ingested_at DESC NULLS LAST, like_count DESC NULLS LAST,
                                          event_id ASC NULLS LAST) AS rn
    FROM (SELECT event_id, post_id, platform, created_at, like_count, ingested_at FROM stg_tiktok_posts
          UNION ALL
          SELECT event_id, post_id, platform, created_at, like_count, ingested_at FROM stg_instagram_posts))
  WHERE rn = 1),
delays AS (
  SELECT c.post_key, epoch_us(c.created_at) - epoch_us(p.created_at) AS d
  FROM fct_social_comments c JOIN posts p USING (post_key)
  WHERE c.created_at IS NOT NULL AND p.created_at IS NOT NULL),
ranked AS (
  SELECT post_key, d, row_number() OVER (PARTITION BY post_key ORDER BY d) AS r, count(*) OVER (PARTITION BY post_key) AS n
  FROM delays)
SELECT post_key, CAST(max(n) AS BIGINT) AS comments, min(d) / 3600000000.0 AS first_comment_hours,
       max(CASE WHEN r = CAST(ceil(n / 2.0) AS BIGINT) THEN d END) / 3600000000.0 AS median_comment_hours,
       max(d) / 3600000000.0 AS last_comment_hours
FROM ranked GROUP BY post_key
