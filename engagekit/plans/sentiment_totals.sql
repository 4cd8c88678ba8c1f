-- uses: feed_summary
-- Overall scored count and label shares over feed posts.
SELECT scored, positive, neutral, negative,
       CASE WHEN scored > 0 THEN positive * 100.0 / scored ELSE 0.0 END AS positive_pct,
       CASE WHEN scored > 0 THEN neutral * 100.0 / scored ELSE 0.0 END AS neutral_pct,
       CASE WHEN scored > 0 THEN negative * 100.0 / scored ELSE 0.0 END AS negative_pct
FROM (SELECT CAST(coalesce(sum(scored_comments), 0) AS BIGINT) AS scored,
             CAST(coalesce(sum(positive_count), 0) AS BIGINT) AS positive,
             CAST(coalesce(sum(neutral_count), 0) AS BIGINT) AS neutral,
             CAST(coalesce(sum(negative_count), 0) AS BIGINT) AS negative
      FROM feed_summary)
