-- uses: post_feed
-- Date bounds and sorted distinct platforms and accounts of the feed.
SELECT min(date_day) AS min_date, max(date_day) AS max_date,
       list_sort(list_distinct(list(platform))) AS platforms,
       list_sort(list_distinct(list(username))) AS accounts
FROM post_feed
