-- uses: comment_sentiment, human_labels
-- Confusion table of lexicon labels against human majority labels.
SELECT h.human_label, c.sentiment_label AS predicted_label, CAST(count(*) AS BIGINT) AS comments,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM human_labels h JOIN comment_sentiment c USING (comment_key)
GROUP BY h.human_label, c.sentiment_label
