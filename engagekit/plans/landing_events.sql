-- uses: landing_items
-- Items in the bronze envelope; items without a usable native id dropped.
WITH ids AS (
  SELECT *,
         CASE WHEN platform = 'tiktok' AND item_kind = 'user' THEN coalesce(
                CASE WHEN CAST(json_extract(item, '$.id') AS VARCHAR) NOT IN ('null', '""', '0') THEN json_extract_string(item, '$.id') END,
                CASE WHEN CAST(json_extract(item, '$.user.id') AS VARCHAR) NOT IN ('null', '""', '0') THEN json_extract_string(item, '$.user.id') END)
              ELSE (CASE WHEN CAST(json_extract(item, '$.' || CASE WHEN platform = 'tiktok' AND item_kind = 'comment' THEN 'cid'
                                                                     WHEN platform = 'instagram' AND item_kind = 'user' THEN 'pk'
                                                                     ELSE 'id' END) AS VARCHAR) NOT IN ('null', '""', '0')
                         THEN json_extract_string(item, '$.' || CASE WHEN platform = 'tiktok' AND item_kind = 'comment' THEN 'cid'
                                                                     WHEN platform = 'instagram' AND item_kind = 'user' THEN 'pk'
                                                                     ELSE 'id' END) END)
         END AS native_id,
         CASE WHEN platform = 'instagram' AND item_kind = 'post' AND profile IS NOT NULL
              THEN json_extract_string(profile, '$.username') ELSE json_extract_string(item, '$.user.username') END AS ig_user_name
  FROM landing_items)
SELECT fetch_id, item_kind, position,
       CASE WHEN platform = 'tiktok' THEN 'tiktok_' ELSE 'ig_' END || item_kind || '_' || native_id AS event_id,
       platform,
       coalesce(CASE WHEN platform = 'tiktok' THEN coalesce(
                       nullif(json_extract_string(item, '$.user.uniqueId'), ''), nullif(json_extract_string(item, '$.uniqueId'), ''),
                       nullif(json_extract_string(item, '$.author.uniqueId'), ''), nullif(json_extract_string(item, '$.user.unique_id'), ''))
                     WHEN item_kind = 'user' THEN nullif(json_extract_string(item, '$.username'), '')
                     ELSE coalesce(nullif(ig_user_name, ''), nullif(json_extract_string(item, '$.iphone_struct.user.username'), ''))
                END, 'unknown') AS username,
       item_kind AS entity_type,
       landed_at
FROM ids WHERE native_id IS NOT NULL
