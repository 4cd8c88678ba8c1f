-- uses: post_feed, post_engagement_rates
-- Posts, total likes and mean engagement rate per lower-cased caption hashtag.
WITH tagged AS (
  SELECT DISTINCT f.post_key, lower(t.tag) AS hashtag, f.like_count, r.engagement_rate
  FROM post_feed f JOIN post_engagement_rates r USING (post_key),
       unnest(regexp_extract_all(coalesce(f.post_description, ''), '#([\p{L}\p{N}_]+)', 1)) t(tag))
SELECT hashtag, CAST(count(*) AS BIGINT) AS posts, CAST(coalesce(sum(coalesce(like_count, 0)), 0) AS BIGINT) AS total_likes,
       avg(engagement_rate) AS mean_engagement_rate
FROM tagged GROUP BY hashtag
