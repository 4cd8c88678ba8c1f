-- uses: latest_comment_versions, cache_marks
-- Non-blank latest versions at or below the platform mark with no cache row.
SELECT v.comment_key, v.platform, v.ingested_at, coalesce(m.mark_at, TIMESTAMP '1970-01-01 00:00:00') AS mark_at
FROM latest_comment_versions v LEFT JOIN cache_marks m USING (platform)
WHERE v.comment_text IS NOT NULL AND trim(v.comment_text, ' ') <> ''
  AND v.comment_key NOT IN (SELECT comment_key FROM score_cache)
  AND v.ingested_at <= coalesce(m.mark_at, TIMESTAMP '1970-01-01 00:00:00')
