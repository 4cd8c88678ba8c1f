-- uses: post_feed, post_engagement_rates, post_sentiment_totals
-- Per account: posts, likes, mean rate and comment sentiment mix.
SELECT f.platform, f.username, CAST(count(*) AS BIGINT) AS posts,
       CAST(coalesce(sum(coalesce(f.like_count, 0)), 0) AS BIGINT) AS total_likes,
       avg(r.engagement_rate) AS mean_engagement_rate,
       CAST(coalesce(sum(t.scored), 0) AS BIGINT) AS scored_comments,
       CAST(coalesce(sum(t.positive), 0) AS BIGINT) AS positive_comments,
       CAST(coalesce(sum(t.negative), 0) AS BIGINT) AS negative_comments,
       CASE WHEN coalesce(sum(t.scored), 0) > 0 THEN sum(t.positive) / CAST(sum(t.scored) AS DOUBLE) END AS positive_share
FROM post_feed f JOIN post_engagement_rates r USING (post_key)
LEFT JOIN post_sentiment_totals t USING (post_key)
WHERE f.username IS NOT NULL
GROUP BY f.platform, f.username
