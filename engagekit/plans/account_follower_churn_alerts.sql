-- uses: account_daily_growth
-- Account-days whose followers fell by more than 5% of the previous day's count.
SELECT platform, native_user_id, username, day, followers - follower_change AS previous_followers, followers,
       follower_change, -follower_change / CAST(followers - follower_change AS DOUBLE) AS drop_share
FROM account_daily_growth
WHERE follower_change < 0 AND followers - follower_change > 0
  AND -follower_change / CAST(followers - follower_change AS DOUBLE) > 0.05
