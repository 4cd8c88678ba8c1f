-- uses: comment_tokens, scored_comments, post_feed
-- Tokens of non-NULL texts of scored comments on feed posts, with their label.
SELECT t.comment_key, s.sentiment_label AS label, t.tokens
FROM comment_tokens t JOIN scored_comments s USING (comment_key)
WHERE s.comment_text IS NOT NULL AND s.post_key IN (SELECT post_key FROM post_feed)
