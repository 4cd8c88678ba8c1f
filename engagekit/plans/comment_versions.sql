-- Every delivered comment version with its key, text and times.
SELECT md5(platform || '-' || coalesce(CASE WHEN platform = 'tiktok' THEN json_extract_string(raw_payload, '$.cid')
                                            ELSE json_extract_string(raw_payload, '$.id') END, '__null__')) AS comment_key,
       platform,
       json_extract_string(raw_payload, '$.text') AS comment_text,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(CASE WHEN platform = 'tiktok'
            THEN json_extract_string(raw_payload, '$.create_time')
            ELSE json_extract_string(raw_payload, '$.created_at') END AS BIGINT)) AS created_at,
       ingested_at,
       raw_payload
FROM raw_social_events
WHERE entity_type = 'comment'
