-- uses: landing_items
-- Instagram posts with the fetch's profile as their user.
SELECT fetch_id, position, json_extract_string(item, '$.id') AS post_id,
       CASE WHEN profile IS NOT NULL THEN json_extract_string(profile, '$.username')
            ELSE json_extract_string(item, '$.user.username') END AS author_username,
       TRY_CAST(CASE WHEN profile IS NOT NULL THEN json_extract_string(profile, '$.edge_followed_by.count')
                     ELSE json_extract_string(item, '$.user.edge_followed_by.count') END AS BIGINT) AS author_followers
FROM landing_items WHERE platform = 'instagram' AND item_kind = 'post'
