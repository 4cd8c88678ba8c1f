-- uses: post_engagement_rates
-- Mean engagement rate per platform, its share and the mean of platform means.
SELECT platform, metric_value,
       CASE WHEN sum(metric_value) OVER () <> 0 THEN metric_value * 100.0 / sum(metric_value) OVER () END AS share_pct,
       avg(metric_value) OVER () AS overall_value
FROM (SELECT platform, avg(engagement_rate) AS metric_value FROM post_engagement_rates GROUP BY platform)
