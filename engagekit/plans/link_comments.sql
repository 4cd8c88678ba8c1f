-- uses: landing_items
-- Landed comments linked to the lowest-position post of the same fetch they were collected for.
WITH posts AS (
  SELECT fetch_id, platform, position,
         json_extract_string(item, '$.id') AS post_id,
         CASE WHEN platform = 'tiktok'
              THEN CASE WHEN CAST(json_extract(item, '$.id') AS VARCHAR) NOT IN ('null', '""', '0') THEN json_extract_string(item, '$.id') END
              ELSE nullif(json_extract_string(item, '$.shortcode'), '') END AS link
  FROM landing_items WHERE item_kind = 'post'),
first_posts AS (
  SELECT fetch_id, platform, link, arg_min(post_id, position) AS post_id FROM posts WHERE link IS NOT NULL
  GROUP BY fetch_id, platform, link),
comments AS (
  SELECT fetch_id, platform, position,
         CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$.cid') ELSE json_extract_string(item, '$.id') END AS comment_id,
         CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$._related_post_id')
              ELSE json_extract_string(item, '$._related_post_shortcode') END AS link
  FROM landing_items WHERE item_kind = 'comment')
SELECT c.fetch_id, c.position, c.platform, c.comment_id, p.post_id
FROM comments c JOIN first_posts p USING (fetch_id, platform, link)
