-- uses: feed_summary
-- Label and scored counts per feed post.
SELECT post_key, CAST(sum(positive_count) AS BIGINT) AS positive, CAST(sum(neutral_count) AS BIGINT) AS neutral,
       CAST(sum(negative_count) AS BIGINT) AS negative, CAST(sum(scored_comments) AS BIGINT) AS scored
FROM feed_summary GROUP BY post_key
