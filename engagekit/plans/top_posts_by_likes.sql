-- uses: post_feed, post_dominant_sentiment
-- The ten feed posts with the most likes, ranked.
SELECT CAST(rank AS INTEGER) AS rank, post_key, platform, username, like_count,
       CAST(coalesce(comment_count, 0) AS BIGINT) AS comment_count, view_count,
       coalesce(d.dominant_sentiment, 'unscored') AS dominant_sentiment,
       CASE WHEN post_description IS NULL THEN '—'
            ELSE replace(substr(post_description, 1, 200), chr(10), ' ') END AS preview
FROM (SELECT *, row_number() OVER (ORDER BY like_count DESC, post_key) AS rank
      FROM post_feed WHERE like_count IS NOT NULL) f
LEFT JOIN post_dominant_sentiment d USING (post_key)
WHERE rank <= 10
