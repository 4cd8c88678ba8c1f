-- uses: post_feed
-- Feed posts of the 31 dates ending at the newest post's date.
SELECT post_key, date_day, platform, username
FROM post_feed
WHERE date_day BETWEEN (SELECT max(date_day) FROM post_feed) - INTERVAL 30 DAY AND (SELECT max(date_day) FROM post_feed)
  AND username IS NOT NULL AND platform IS NOT NULL
