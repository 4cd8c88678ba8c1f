-- uses: latest_comment_versions, text_scores
-- Full build of the score table, scored at 2025-07-12 00:00:00.
SELECT v.comment_key, v.platform, v.comment_text, v.created_at, v.ingested_at, s.sentiment_score,
       CASE WHEN s.sentiment_score > 0.2 THEN 'positive' WHEN s.sentiment_score < -0.2 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       CASE WHEN abs(s.sentiment_score) >= 0.6 THEN 'strong' WHEN abs(s.sentiment_score) >= 0.2 THEN 'moderate'
            ELSE 'weak' END AS sentiment_strength,
       TIMESTAMP '2025-07-12 00:00:00' AS scored_at
FROM latest_comment_versions v JOIN text_scores s USING (comment_text)
WHERE trim(v.comment_text, ' ') <> ''
