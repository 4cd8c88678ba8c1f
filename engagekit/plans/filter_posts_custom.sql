-- uses: post_feed
-- Feed posts in 2024-08-01..2025-03-31 on tiktok by the account sendok.lumba22.
SELECT post_key, date_day, platform, username
FROM post_feed
WHERE date_day BETWEEN DATE '2024-08-01' AND DATE '2025-03-31'
  AND platform IN ('tiktok') AND username IN ('sendok.lumba22')
