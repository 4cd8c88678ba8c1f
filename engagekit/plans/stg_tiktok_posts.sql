-- Typed TikTok post events: one row per bronze post row.
SELECT event_id,
       json_extract_string(raw_payload, '$.id') AS post_id,
       json_extract_string(raw_payload, '$.author.id') AS user_id,
       username,
       platform,
       'https://www.tiktok.com/@' || username || '/video/' || json_extract_string(raw_payload, '$.id') AS post_url,
       json_extract_string(raw_payload, '$.desc') AS post_description,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(json_extract_string(raw_payload, '$.createTime') AS BIGINT)) AS created_at,
       json_extract_string(raw_payload, '$.textLanguage') AS language,
       TRY_CAST(json_extract_string(raw_payload, '$.stats.playCount') AS BIGINT) AS view_count,
       TRY_CAST(json_extract_string(raw_payload, '$.stats.diggCount') AS BIGINT) AS like_count,
       TRY_CAST(json_extract_string(raw_payload, '$.stats.commentCount') AS BIGINT) AS comment_count,
       TRY_CAST(json_extract_string(raw_payload, '$.stats.shareCount') AS BIGINT) AS share_count,
       TRY_CAST(json_extract_string(raw_payload, '$.stats.collectCount') AS BIGINT) AS favorite_count,
       TRY_CAST(json_extract_string(raw_payload, '$.authorStats.followerCount') AS BIGINT) AS author_followers,
       TRY_CAST(json_extract_string(raw_payload, '$.authorStats.videoCount') AS BIGINT) AS author_total_videos,
       ingested_at
FROM raw_social_events
WHERE platform = 'tiktok' AND entity_type = 'post'
