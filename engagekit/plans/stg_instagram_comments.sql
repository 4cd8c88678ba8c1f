-- Typed Instagram comment events: one row per bronze comment row.
SELECT json_extract_string(raw_payload, '$.id') AS comment_id,
       json_extract_string(raw_payload, '$.iphone_struct.media_id') AS post_id,
       json_extract_string(raw_payload, '$.iphone_struct.user.id') AS user_id,
       json_extract_string(raw_payload, '$.iphone_struct.user.username') AS author_username,
       json_extract_string(raw_payload, '$.text') AS comment_text,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(json_extract_string(raw_payload, '$.created_at') AS BIGINT)) AS created_at,
       TRY_CAST(json_extract_string(raw_payload, '$.edge_liked_by.count') AS BIGINT) AS comment_like_count,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.child_comment_count') AS BIGINT) AS reply_count,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.type') AS BIGINT) AS comment_type,
       json_extract_string(raw_payload, '$.iphone_struct.parent_comment_id') AS parent_comment_id,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.is_pinned') AS BOOLEAN) AS is_pinned,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.is_liked_by_media_owner') AS BOOLEAN) AS is_liked_by_post_owner,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.is_ranked_comment') AS BOOLEAN) AS is_ranked_comment,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.is_edited') AS BOOLEAN) AS is_edited,
       json_extract_string(raw_payload, '$.iphone_struct.user.full_name') AS author_full_name,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.user.is_verified') AS BOOLEAN) AS author_is_verified,
       TRY_CAST(json_extract_string(raw_payload, '$.iphone_struct.user.is_private') AS BOOLEAN) AS author_is_private,
       ingested_at
FROM raw_social_events
WHERE platform = 'instagram' AND entity_type = 'comment'
