-- uses: comment_versions, text_scores
-- Cache after replaying every load run: per key, the latest run whose first
-- version (smallest payload) is non-blank, scored at that run's time.
WITH per_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_key, ingested_at ORDER BY raw_payload) AS rn
    FROM comment_versions)
  WHERE rn = 1 AND comment_text IS NOT NULL AND trim(comment_text, ' ') <> ''),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_key ORDER BY ingested_at DESC) AS rn FROM per_run)
  WHERE rn = 1)
SELECT l.comment_key, l.platform, l.comment_text, l.created_at, l.ingested_at, s.sentiment_score,
       CASE WHEN s.sentiment_score > 0.2 THEN 'positive' WHEN s.sentiment_score < -0.2 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       CASE WHEN abs(s.sentiment_score) >= 0.6 THEN 'strong' WHEN abs(s.sentiment_score) >= 0.2 THEN 'moderate'
            ELSE 'weak' END AS sentiment_strength,
       l.ingested_at AS scored_at
FROM latest l JOIN text_scores s USING (comment_text)
