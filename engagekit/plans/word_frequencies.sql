-- uses: feed_comment_tokens
-- Occurrences of every cleaned word in scored comments on feed posts.
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(tokens) AS word FROM feed_comment_tokens)
GROUP BY word
