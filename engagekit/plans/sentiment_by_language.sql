-- uses: latest_comments
-- Sentiment mix of the latest comments per platform and comment language.
SELECT c.platform, coalesce(c.language, 'unknown') AS language,
       CAST(count(*) AS BIGINT) AS comments,
       CAST(count(s.sentiment_label) AS BIGINT) AS scored_comments,
       CAST(count(*) FILTER (WHERE s.sentiment_label = 'positive') AS BIGINT) AS positive_count,
       CAST(count(*) FILTER (WHERE s.sentiment_label = 'neutral') AS BIGINT) AS neutral_count,
       CAST(count(*) FILTER (WHERE s.sentiment_label = 'negative') AS BIGINT) AS negative_count,
       round(avg(s.sentiment_score) FILTER (WHERE s.sentiment_label IS NOT NULL), 4) + 0.0 AS avg_sentiment_score
FROM latest_comments c LEFT JOIN score_cache s USING (comment_key)
GROUP BY ALL
