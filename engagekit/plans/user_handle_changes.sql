-- uses: user_sightings
-- Users seen under two or more handles, per handle.
SELECT platform, native_user_id, username, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
       CAST(count(*) AS BIGINT) AS sightings
FROM user_sightings
WHERE native_user_id IS NOT NULL AND username IS NOT NULL AND username <> ''
  AND (platform, native_user_id) IN (
    SELECT platform, native_user_id FROM user_sightings
    WHERE native_user_id IS NOT NULL AND username IS NOT NULL AND username <> ''
    GROUP BY platform, native_user_id HAVING count(DISTINCT username) >= 2)
GROUP BY platform, native_user_id, username
