-- uses: comment_versions, cache_marks
-- Comment versions loaded after their platform's mark (1970-01-01 without one).
SELECT v.comment_key, v.platform, v.ingested_at, coalesce(m.mark_at, TIMESTAMP '1970-01-01 00:00:00') AS mark_at
FROM comment_versions v LEFT JOIN cache_marks m USING (platform)
WHERE v.ingested_at > coalesce(m.mark_at, TIMESTAMP '1970-01-01 00:00:00')
