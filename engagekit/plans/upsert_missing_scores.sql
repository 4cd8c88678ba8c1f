-- uses: latest_comment_versions, text_scores
-- Cache after rescoring keys without a current cache row, scored at 2025-07-12 00:00:00.
WITH need AS (
  SELECT v.* FROM latest_comment_versions v LEFT JOIN score_cache c USING (comment_key)
  WHERE v.comment_text IS NOT NULL AND trim(v.comment_text, ' ') <> ''
    AND (c.comment_key IS NULL OR c.ingested_at < v.ingested_at)),
fresh AS (
  SELECT l.comment_key, l.platform, l.comment_text, l.created_at, l.ingested_at, s.sentiment_score,
         CASE WHEN s.sentiment_score > 0.2 THEN 'positive' WHEN s.sentiment_score < -0.2 THEN 'negative'
              ELSE 'neutral' END AS sentiment_label,
         CASE WHEN abs(s.sentiment_score) >= 0.6 THEN 'strong' WHEN abs(s.sentiment_score) >= 0.2 THEN 'moderate'
              ELSE 'weak' END AS sentiment_strength,
         TIMESTAMP '2025-07-12 00:00:00' AS scored_at
  FROM need l JOIN text_scores s USING (comment_text))
SELECT * FROM fresh
UNION ALL
SELECT * FROM score_cache WHERE comment_key NOT IN (SELECT comment_key FROM fresh)
