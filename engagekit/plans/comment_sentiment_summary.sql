-- uses: fct_social_comments
-- Daily sentiment summary per post, platform and comment day.
SELECT post_key, platform, comment_date, total_comments, scored_comments,
       total_comments - scored_comments AS pending_score_count,
       positive_count, neutral_count, negative_count,
       CASE WHEN scored_comments > 0 THEN CAST(round(CAST(positive_count AS DECIMAL(38,10)) * 100 / scored_comments, 2) AS DOUBLE) END AS positive_pct,
       CASE WHEN scored_comments > 0 THEN CAST(round(CAST(neutral_count AS DECIMAL(38,10)) * 100 / scored_comments, 2) AS DOUBLE) END AS neutral_pct,
       CASE WHEN scored_comments > 0 THEN CAST(round(CAST(negative_count AS DECIMAL(38,10)) * 100 / scored_comments, 2) AS DOUBLE) END AS negative_pct,
       round(avg_score, 4) + 0.0 AS avg_sentiment_score,
       CASE WHEN wden <> 0 THEN round(wnum / wden, 4) + 0.0 END AS like_weighted_sentiment_score,
       strong_sentiment_count, moderate_sentiment_count, weak_sentiment_count,
       total_comment_likes, total_replies,
       CASE WHEN scored_comments = 0 THEN 'unscored'
            WHEN positive_count >= neutral_count AND positive_count >= negative_count THEN 'positive'
            WHEN negative_count > positive_count AND negative_count > neutral_count THEN 'negative'
            ELSE 'neutral' END AS dominant_sentiment
FROM (
  SELECT post_key, platform, CAST(created_at AS DATE) AS comment_date,
         CAST(count(*) AS BIGINT) AS total_comments,
         CAST(count(sentiment_label) AS BIGINT) AS scored_comments,
         CAST(count(*) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive_count,
         CAST(count(*) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral_count,
         CAST(count(*) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative_count,
         avg(sentiment_score) FILTER (WHERE sentiment_label IS NOT NULL) AS avg_score,
         sum(sentiment_score * coalesce(like_count, 0)) FILTER (WHERE sentiment_label IS NOT NULL) AS wnum,
         CAST(sum(coalesce(like_count, 0)) AS DOUBLE) AS wden,
         CAST(count(*) FILTER (WHERE sentiment_strength = 'strong') AS BIGINT) AS strong_sentiment_count,
         CAST(count(*) FILTER (WHERE sentiment_strength = 'moderate') AS BIGINT) AS moderate_sentiment_count,
         CAST(count(*) FILTER (WHERE sentiment_strength = 'weak') AS BIGINT) AS weak_sentiment_count,
         CAST(sum(like_count) AS BIGINT) AS total_comment_likes,
         CAST(sum(reply_count) AS BIGINT) AS total_replies
  FROM fct_social_comments
  GROUP BY ALL
)
