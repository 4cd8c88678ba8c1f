-- uses: first_comment_deliveries
-- Comments per post per hour of writing over first deliveries.
SELECT platform, post_id, date_trunc('hour', created_at) AS hour_start, CAST(count(*) AS BIGINT) AS comments
FROM first_comment_deliveries WHERE created_at IS NOT NULL
GROUP BY ALL
