-- uses: landing_items
-- First ten posts per fetch and first ten comments per parent tag; profiles kept.
SELECT fetch_id, item_kind, position FROM landing_items WHERE item_kind = 'user'
UNION ALL
SELECT fetch_id, item_kind, position FROM landing_items WHERE item_kind = 'post' AND position < 10
UNION ALL
SELECT fetch_id, item_kind, position FROM (
  SELECT fetch_id, item_kind, position,
         row_number() OVER (PARTITION BY fetch_id, CASE WHEN platform = 'tiktok' THEN json_extract_string(item, '$._related_post_id')
                                                        ELSE json_extract_string(item, '$._related_post_shortcode') END
                            ORDER BY position) AS rn
  FROM landing_items WHERE item_kind = 'comment')
WHERE rn <= 10
