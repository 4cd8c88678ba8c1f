-- Items of loadable fetches: the profile (position 0), each post and each comment.
WITH ok AS (
  SELECT fetch_id, platform, target, landed_at, body,
         CASE WHEN json_type(body, '$.user') = 'OBJECT' THEN json_extract(body, '$.user') END AS profile
  FROM landing_fetches
  WHERE platform IN ('tiktok', 'instagram') AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
posts AS (
  SELECT ok.*, 'post' AS item_kind, CAST(i AS INTEGER) AS position, json_extract(body, '$.posts[' || i || ']') AS item
  FROM ok, range(CAST(coalesce(json_array_length(CASE WHEN json_type(body, '$.posts') = 'ARRAY' THEN json_extract(body, '$.posts') END), 0) AS BIGINT)) t(i)),
comments AS (
  SELECT ok.*, 'comment' AS item_kind, CAST(i AS INTEGER) AS position, json_extract(body, '$.comments[' || i || ']') AS item
  FROM ok, range(CAST(coalesce(json_array_length(CASE WHEN json_type(body, '$.comments') = 'ARRAY' THEN json_extract(body, '$.comments') END), 0) AS BIGINT)) t(i))
SELECT fetch_id, platform, target, landed_at, profile, 'user' AS item_kind, 0 AS position, profile AS item
FROM ok WHERE profile IS NOT NULL AND len(json_keys(profile)) > 0
UNION ALL SELECT fetch_id, platform, target, landed_at, profile, item_kind, position, item FROM posts
UNION ALL SELECT fetch_id, platform, target, landed_at, profile, item_kind, position, item FROM comments
