-- uses: landing_items
-- Counters of every post each time it was seen, and their change since they were last known.
WITH seen AS (
  SELECT platform, CAST(raw_payload AS JSON) AS item, ingested_at AS seen_at FROM raw_social_events
  WHERE entity_type = 'post' AND platform IN ('tiktok', 'instagram')
  UNION ALL SELECT platform, item, landed_at FROM landing_items WHERE item_kind = 'post'),
typed AS (
  SELECT platform, seen_at, json_extract_string(item, '$.id') AS post_id,
         TRY_CAST(CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$.stats.playCount') END AS BIGINT) AS views,
         TRY_CAST(CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$.stats.diggCount')
                       ELSE json_extract_string(item, '$.edge_media_preview_like.count') END AS BIGINT) AS likes,
         TRY_CAST(CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$.stats.commentCount')
                       ELSE json_extract_string(item, '$.comments') END AS BIGINT) AS comments
  FROM seen WHERE CAST(json_extract(item, '$.id') AS VARCHAR) NOT IN ('null', '""', '0')),
moments AS (
  SELECT platform, post_id, seen_at, max(views) AS view_count, max(likes) AS like_count, max(comments) AS comment_count
  FROM typed GROUP BY ALL)
SELECT *, view_count - last_value(view_count IGNORE NULLS) OVER earlier AS views_gained,
       like_count - last_value(like_count IGNORE NULLS) OVER earlier AS likes_gained,
       comment_count - last_value(comment_count IGNORE NULLS) OVER earlier AS comments_gained
FROM moments
WINDOW earlier AS (PARTITION BY platform, post_id ORDER BY seen_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
