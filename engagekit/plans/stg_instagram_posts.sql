-- Typed Instagram post events: one row per bronze post row.
SELECT event_id,
       json_extract_string(raw_payload, '$.id') AS post_id,
       json_extract_string(raw_payload, '$.iphone_struct.owner.pk') AS user_id,
       username,
       platform,
       'https://www.instagram.com/p/' || json_extract_string(raw_payload, '$.shortcode') AS post_url,
       json_extract_string(raw_payload, '$.caption') AS post_description,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(json_extract_string(raw_payload, '$.date') AS BIGINT)) AS created_at,
       json_extract_string(raw_payload, '$.__typename') AS post_type,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.media_type') AS BIGINT) AS media_type_code,
       json_extract_string(raw_payload, '$.iphone_struct.product_type') AS product_type,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.carousel_media_count') AS BIGINT) AS carousel_slide_count,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.is_paid_partnership') AS BOOLEAN) AS is_paid_partnership,
       TRY_CAST(json_extract_string(raw_payload, '$.edge_media_preview_like.count') AS BIGINT) AS like_count,
       TRY_CAST(json_extract_string(raw_payload, '$.comments') AS BIGINT) AS comment_count,
       json_extract_string(raw_payload, '$.iphone_struct.owner.username') AS author_username,
       json_extract_string(raw_payload, '$.user.full_name') AS author_full_name,
       TRY_CAST(json_extract_string(raw_payload, '$.user.is_verified') AS BOOLEAN) AS author_is_verified,
       TRY_CAST(json_extract_string(raw_payload, '$.user.is_private') AS BOOLEAN) AS author_is_private,
       TRY_CAST(json_extract_string(raw_payload, '$.user.edge_followed_by.count') AS BIGINT) AS author_followers,
       TRY_CAST(json_extract_string(raw_payload, '$.user.edge_follow.count') AS BIGINT) AS author_following,
       TRY_CAST(json_extract_string(raw_payload, '$.user.edge_owner_to_timeline_media.count') AS BIGINT) AS author_total_posts,
       json_extract_string(raw_payload, '$.display_url') AS cover_image_url,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.original_width') AS BIGINT) AS image_width,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.original_height') AS BIGINT) AS image_height,
       ingested_at
FROM raw_social_events
WHERE platform = 'instagram' AND entity_type = 'post'
