-- Landed fetches with the validation outcome of each.
SELECT fetch_id, platform, target, landed_at, body,
       CASE WHEN platform IS NULL OR platform NOT IN ('tiktok', 'instagram') THEN 'unsupported_platform'
            WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable_body'
            WHEN coalesce(json_array_length(CASE WHEN json_type(body, '$.posts') = 'ARRAY' THEN json_extract(body, '$.posts') END), 0) = 0
             AND coalesce(json_array_length(CASE WHEN json_type(body, '$.comments') = 'ARRAY' THEN json_extract(body, '$.comments') END), 0) = 0
             AND NOT coalesce(json_type(body, '$.user') = 'OBJECT' AND len(json_keys(json_extract(body, '$.user'))) > 0, false)
            THEN 'no_items' END AS reason
FROM landing_fetches
