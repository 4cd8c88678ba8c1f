-- uses: comment_sentiment_summary, post_feed
-- Summary rows of feed posts.
SELECT * FROM comment_sentiment_summary WHERE post_key IN (SELECT post_key FROM post_feed)
