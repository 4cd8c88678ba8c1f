-- uses: post_sentiment_totals, post_feed
-- Per label, the feed post with the most comments of that label.
SELECT w.label, w.post_key, w.label_count, w.label_count * 100.0 / w.scored AS label_pct,
       f.platform, f.post_url, f.cover_image_url,
       CASE WHEN f.post_description IS NULL THEN '—'
            ELSE replace(substr(f.post_description, 1, 150), chr(10), ' ') END AS preview
FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY label_count DESC, post_key) AS rn
  FROM (SELECT post_key, 'positive' AS label, positive AS label_count, scored FROM post_sentiment_totals
        UNION ALL SELECT post_key, 'neutral', neutral, scored FROM post_sentiment_totals
        UNION ALL SELECT post_key, 'negative', negative, scored FROM post_sentiment_totals)
  WHERE label_count > 0
) w JOIN post_feed f USING (post_key)
WHERE w.rn = 1
