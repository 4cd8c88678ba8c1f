-- uses: feed_summary
-- Daily label counts over feed posts.
SELECT comment_date, CAST(sum(positive_count) AS BIGINT) AS positive, CAST(sum(neutral_count) AS BIGINT) AS neutral,
       CAST(sum(negative_count) AS BIGINT) AS negative
FROM feed_summary WHERE comment_date IS NOT NULL GROUP BY comment_date
