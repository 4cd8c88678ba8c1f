-- uses: scored_comments, post_feed
-- Mean score per platform (3 places, half to even) and its band.
SELECT platform, round_even(m, 3) + 0.0 AS avg_sentiment_score,
       CASE WHEN m > 0.2 THEN 'positive' WHEN m < -0.2 THEN 'negative' ELSE 'neutral' END AS band
FROM (SELECT platform, avg(sentiment_score) AS m FROM scored_comments
      WHERE post_key IN (SELECT post_key FROM post_feed) GROUP BY platform)
