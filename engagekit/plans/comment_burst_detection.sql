-- uses: fct_social_comments
-- Hours in which a post drew more than 3 times its typical hourly comment count (the
-- ceil(n/2)-th smallest count over its n active hours).
WITH hourly AS (
  SELECT post_key, date_trunc('hour', created_at) AS hour_start, CAST(count(*) AS BIGINT) AS comments
  FROM fct_social_comments WHERE created_at IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_key ORDER BY comments, hour_start) AS r,
         count(*) OVER (PARTITION BY post_key) AS n
  FROM hourly),
typical AS (
  SELECT post_key, comments AS typical_hourly_comments FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT h.post_key, h.hour_start, h.comments, t.typical_hourly_comments,
       h.comments / CAST(t.typical_hourly_comments AS DOUBLE) AS ratio
FROM hourly h JOIN typical t USING (post_key)
WHERE h.comments > 3 * t.typical_hourly_comments
