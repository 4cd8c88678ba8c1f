-- uses: post_feed
-- Feed posts from 1 January of the newest post's year to its date.
SELECT post_key, date_day, platform, username
FROM post_feed
WHERE date_day BETWEEN date_trunc('year', (SELECT max(date_day) FROM post_feed)) AND (SELECT max(date_day) FROM post_feed)
  AND username IS NOT NULL AND platform IS NOT NULL
