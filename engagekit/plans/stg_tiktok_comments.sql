-- Typed TikTok comment events: one row per bronze comment row.
SELECT json_extract_string(raw_payload, '$.cid') AS comment_id,
       json_extract_string(raw_payload, '$.aweme_id') AS post_id,
       json_extract_string(raw_payload, '$.user.uid') AS user_id,
       json_extract_string(raw_payload, '$.user.unique_id') AS author_username,
       json_extract_string(raw_payload, '$.text') AS comment_text,
       json_extract_string(raw_payload, '$.comment_language') AS language,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(json_extract_string(raw_payload, '$.create_time') AS BIGINT)) AS created_at,
       TRY_CAST(json_extract_string(raw_payload, '$.digg_count') AS BIGINT) AS comment_like_count,
       TRY_CAST(json_extract_string(raw_payload, '$.reply_comment_total') AS BIGINT) AS reply_count,
       json_extract_string(raw_payload, '$.reply_id') AS parent_reply_id,
       ingested_at
FROM raw_social_events
WHERE platform = 'tiktok' AND entity_type = 'comment'
