-- uses: comment_versions, cache_marks, text_scores
-- Cache after scoring versions newer than the platform marks, scored at 2025-07-12 00:00:00.
WITH cand AS (
  SELECT v.* FROM comment_versions v LEFT JOIN cache_marks m USING (platform)
  WHERE v.ingested_at > coalesce(m.mark_at, TIMESTAMP '1970-01-01 00:00:00')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_key ORDER BY ingested_at DESC, raw_payload) AS rn FROM cand)
  WHERE rn = 1 AND comment_text IS NOT NULL AND trim(comment_text, ' ') <> ''),
fresh AS (
  SELECT l.comment_key, l.platform, l.comment_text, l.created_at, l.ingested_at, s.sentiment_score,
         CASE WHEN s.sentiment_score > 0.2 THEN 'positive' WHEN s.sentiment_score < -0.2 THEN 'negative'
              ELSE 'neutral' END AS sentiment_label,
         CASE WHEN abs(s.sentiment_score) >= 0.6 THEN 'strong' WHEN abs(s.sentiment_score) >= 0.2 THEN 'moderate'
              ELSE 'weak' END AS sentiment_strength,
         TIMESTAMP '2025-07-12 00:00:00' AS scored_at
  FROM latest l JOIN text_scores s USING (comment_text))
SELECT * FROM fresh
UNION ALL
SELECT * FROM score_cache WHERE comment_key NOT IN (SELECT comment_key FROM fresh)
