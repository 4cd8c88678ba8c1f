-- uses: feed_summary
-- Most frequent daily dominant label per feed post, ties to the first label.
SELECT post_key, dominant_sentiment FROM (
  SELECT post_key, dominant_sentiment,
         row_number() OVER (PARTITION BY post_key ORDER BY count(*) DESC, dominant_sentiment) AS rn
  FROM feed_summary GROUP BY post_key, dominant_sentiment)
WHERE rn = 1
