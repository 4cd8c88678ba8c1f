-- First delivery of each comment event (earliest load, then smallest payload), with its fields.
SELECT event_id, platform, ingested_at,
       CASE WHEN platform = 'tiktok' THEN json_extract_string(raw_payload, '$.aweme_id')
            ELSE json_extract_string(raw_payload, '$.iphone_struct.media_id') END AS post_id,
       json_extract_string(raw_payload, '$.text') AS comment_text,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(CASE WHEN platform = 'tiktok'
            THEN json_extract_string(raw_payload, '$.create_time')
            ELSE json_extract_string(raw_payload, '$.created_at') END AS BIGINT)) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, raw_payload) AS rn
      FROM raw_social_events WHERE entity_type = 'comment')
WHERE rn = 1
