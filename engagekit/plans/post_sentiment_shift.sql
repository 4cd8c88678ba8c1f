-- uses: fct_social_comments
-- Per post: mean score on the first scored comment day versus all later days, and the shift.
WITH daily AS (
  SELECT post_key, CAST(created_at AS DATE) AS day, sum(sentiment_score) AS s, count(*) AS n
  FROM fct_social_comments WHERE sentiment_label IS NOT NULL AND created_at IS NOT NULL
  GROUP BY ALL),
marked AS (
  SELECT *, day = min(day) OVER (PARTITION BY post_key) AS is_first FROM daily)
SELECT post_key, min(day) AS first_day,
       sum(s) FILTER (WHERE is_first) / sum(n) FILTER (WHERE is_first) AS first_day_mean,
       CAST(sum(n) FILTER (WHERE is_first) AS BIGINT) AS first_day_scored,
       sum(s) FILTER (WHERE NOT is_first) / sum(n) FILTER (WHERE NOT is_first) AS later_mean,
       CAST(sum(n) FILTER (WHERE NOT is_first) AS BIGINT) AS later_scored,
       sum(s) FILTER (WHERE NOT is_first) / sum(n) FILTER (WHERE NOT is_first)
         - sum(s) FILTER (WHERE is_first) / sum(n) FILTER (WHERE is_first) AS shift
FROM marked GROUP BY post_key
HAVING sum(n) FILTER (WHERE NOT is_first) > 0
