-- uses: first_comment_deliveries, comment_versions, text_scores
-- Label counts per post over first deliveries with non-blank text.
SELECT f.platform, f.post_id,
       CASE WHEN s.sentiment_score > 0.2 THEN 'positive' WHEN s.sentiment_score < -0.2 THEN 'negative'
            ELSE 'neutral' END AS label,
       CAST(count(*) AS BIGINT) AS comments
FROM first_comment_deliveries f JOIN text_scores s USING (comment_text)
WHERE f.comment_text IS NOT NULL AND trim(f.comment_text, ' ') <> ''
GROUP BY ALL
